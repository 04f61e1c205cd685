"""Login analytics on Spark: cleaning, windowed counts, dashboards, audits and alerts."""

__version__ = "0.1.0"
