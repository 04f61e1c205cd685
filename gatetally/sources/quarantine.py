"""Quarantine (dead-letter) storage for messages that jobs cannot process."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatetally.sources.tables import AppendTable, Batch
from gatetally.sources.topics import ENVELOPE, ENVELOPE_SCHEMA


def rejection_struct(reason: Column) -> Column:
    """Return a struct of the envelope and ``reason``, or null where ``reason`` is null.

    This way, a batch cached for two outputs holds raw bytes only for rejected messages.
    """
    return F.when(reason.isNotNull(), F.struct(*ENVELOPE, reason.alias("reason")))


class Quarantine:
    """A table of rejected messages with their original bytes and rejection ``reason``."""

    def __init__(self, spark: SparkSession, location: str):
        self._table = AppendTable(spark, location)

    def add(self, messages: DataFrame, batch: Batch) -> None:
        """Append the batch's messages with a non-null ``reason``; skip the write if there are none."""
        rejected_df = messages.filter(F.col("reason").isNotNull()).select(
            *ENVELOPE, "reason"
        )
        if not rejected_df.isEmpty():
            self._table.append(rejected_df, batch)

    def read(self) -> DataFrame:
        """Read all quarantined messages."""
        return self._table.read(f"{ENVELOPE_SCHEMA}, reason string")

    def count(self, batch: Batch) -> int:
        """Count the messages quarantined in ``batch``."""
        return self._table.read_batch("reason string", batch).count()
