"""Aggregation helpers for counts, ratios and approximate distinct counts."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_RELATIVE_ERROR = 0.05

_MIN_FIXED_SIZE_ERROR = 0.03
_MERGE_SALT_BUCKETS = 512


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def sum_or_zero(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value``, optionally over rows matching ``where``, returning 0 instead of null."""
    value = F.col(value) if isinstance(value, str) else value
    return zero_if_null(F.sum(value if where is None else F.when(where, value)))


def distinct_sketch(value: Column, precision_bits: int) -> Column:
    """Build a mergeable HyperLogLog sketch of non-null values with ``2 ** precision_bits`` buckets.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), precision_bits
    )


def sketch_merge_salt() -> Column:
    """Return a salt key for two-stage sketch aggregation over low-cardinality grouping keys.

    Without salting, a single task would merge the partial sketches from every scan task.
    """
    return (F.spark_partition_id() % _MERGE_SALT_BUCKETS).alias("merge_group")


def estimate_sketch_union(sketch: Column | str) -> Column:
    """Estimate the distinct count from the union of a group's :func:`distinct_sketch` rows."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))


def estimate_distinct_count(
    value: Column, relative_error: float = DEFAULT_RELATIVE_ERROR
) -> Column:
    """Estimate the number of distinct non-null values at a given relative standard error.

    ``approx_count_distinct`` allocates its full buffer for every group (13 KB at 1%), so higher
    precisions use a sketch that starts small and grows to its maximum size.
    """
    if relative_error >= _MIN_FIXED_SIZE_ERROR:
        return F.approx_count_distinct(value, relative_error)
    precision_bits = math.ceil(2 * math.log2(1.04 / relative_error))
    return F.hll_sketch_estimate(distinct_sketch(value, precision_bits))
