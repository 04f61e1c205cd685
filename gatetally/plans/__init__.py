"""Predefined queries over a data directory: functions from ``(spark, data_dir)`` to a DataFrame.

A plan either applies operators to the stored tables or runs a pipeline job over them, writing to
scratch storage. Where an equivalent DuckDB query exists, it is defined next to the plan.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gatetally.plans import (
    audience,
    dashboard,
    estimates,
    flow,
    lake,
    predictions,
    security,
    sizing,
    steps,
    tracing,
    windowing,
)

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    flow,
    steps,
    windowing,
    sizing,
    dashboard,
    lake,
    tracing,
    audience,
    estimates,
    security,
    predictions,
)


def all_plans() -> dict[str, Plan]:
    """Return all plans, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
