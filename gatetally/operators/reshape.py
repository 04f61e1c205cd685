"""Reshape aggregates into reports with a fixed set of rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F


def aggregate_and_unpivot(
    grouped: GroupedData, row_specs: Sequence[Mapping[str, Column]]
) -> DataFrame:
    """Compute all aggregates in ``row_specs`` in one pass and emit one row per spec and group.

    The input is not duplicated per spec, and a spec yields a row even if no input rows match it.
    """
    structs = [
        F.struct(*(value.alias(name) for name, value in spec.items()))
        for spec in row_specs
    ]
    aggregated = grouped.agg(F.array(*structs).alias("_lines"))
    return aggregated.select("*", F.inline("_lines")).drop("_lines")
