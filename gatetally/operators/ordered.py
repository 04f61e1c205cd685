"""Skew-resistant window operations over preceding rows.

``lag`` or a running sum over ``partitionBy(key)`` sorts all rows of the key in a single task,
and a shared account or a busy partition can hold a third of the table. These operators can split
the sort order into *range buckets*, process the buckets in parallel, and pass only one or two rows
per bucket to the step that combines them.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatetally.functions.measures import zero_if_null
from gatetally.operators.joins import HotKeys
from gatetally.session import get_shuffle_partitions
from gatetally.sources.scratch import materialize

RANGE_BUCKET = "stretch"


@dataclass(frozen=True)
class Ordering:
    """A window ordering: partition by ``keys``, which must not be null, and sort on ``by``.

    If ``in_stretches`` is set, rows must have a ``RANGE_BUCKET`` column that is non-decreasing in
    the sort order.
    """

    keys: Sequence[str]
    by: Sequence[str]
    in_stretches: bool = False

    @property
    def groups(self) -> list[str]:
        """The window partition columns, including the range bucket if used."""
        return [*self.keys, RANGE_BUCKET] if self.in_stretches else list(self.keys)

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` into a fixed number of partitions if range buckets are used.

        Sorted rows of one key compress so well that adaptive query execution, which sizes
        partitions in bytes, would coalesce the buckets back into a few tasks.
        """
        if not self.in_stretches:
            return df
        return df.repartition(get_shuffle_partitions(df.sparkSession), *self.groups)


def assign_range_buckets(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``RANGE_BUCKET``, splitting n sorted rows into about sqrt(n) buckets of similar size.

    A distributed sort balances any distribution, even when most rows share a timestamp. The
    generated ids are nondeterministic, so the result is materialized.
    """
    numbered = materialize(
        df.orderBy(*order_by).withColumn(RANGE_BUCKET, F.monotonically_increasing_id())
    )
    return numbered.withColumn(
        RANGE_BUCKET, F.shiftright(RANGE_BUCKET, numbered.count().bit_length() // 2)
    )


def apply_per_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    hot_keys: HotKeys,
    work: Callable[[DataFrame, Ordering], DataFrame],
) -> DataFrame:
    """Apply the ``work`` transform per key, splitting ``hot_keys`` into range buckets."""
    unbucketed = Ordering([key], order_by)
    bucketed = Ordering([key], order_by, in_stretches=True)
    if not hot_keys.hashes:
        return work(df, unbucketed)
    if not hot_keys.is_complete:
        return work(assign_range_buckets(df, [key, *order_by]), bucketed).drop(
            RANGE_BUCKET
        )
    hot_result = work(
        assign_range_buckets(df.filter(hot_keys.include(key)), [key, *order_by]),
        bucketed,
    )
    return work(df.filter(~hot_keys.include(key)), unbucketed).unionByName(
        hot_result.drop(RANGE_BUCKET)
    )


def with_previous_row(df: DataFrame, ordering: Ordering, *columns: str) -> DataFrame:
    """Add ``previous``: a struct of ``columns`` from the key's preceding row, or null if none.

    The sort columns must uniquely identify each row within a key.
    """
    previous = F.lag(F.struct(*columns))
    window = Window.partitionBy(*ordering.groups).orderBy(*ordering.by)
    if not ordering.in_stretches:
        return df.withColumn("previous", previous.over(window))

    lagged = ordering.spread(df).withColumns(
        {
            "previous": previous.over(window),
            "_last": F.lead(F.lit(False), default=True).over(window),
        }
    )
    is_first = F.col("previous").isNull()
    first_rows = (
        lagged.filter(is_first | F.col("_last"))
        .withColumn("_first", is_first)
        .withColumn("previous", previous.over(window.partitionBy(*ordering.keys)))
        .filter("_first")
    )
    return lagged.filter(~is_first).unionByName(first_rows.drop("_first")).drop("_last")


def with_preceding_sums(
    df: DataFrame, ordering: Ordering, **values: Column
) -> DataFrame:
    """Add a running sum of each of ``values`` over the key's preceding rows; 0 if none."""
    summed = _aggregate_preceding(
        df, ordering, values, F.sum, lambda a, b: zero_if_null(a) + zero_if_null(b)
    )
    return summed.fillna(0, list(values))


def with_preceding_max(
    df: DataFrame, ordering: Ordering, **values: Column
) -> DataFrame:
    """Add a running maximum of each of ``values`` over the key's preceding rows; null if none."""
    return _aggregate_preceding(df, ordering, values, F.max, F.greatest)


def _aggregate_preceding(
    df: DataFrame,
    ordering: Ordering,
    values: Mapping[str, Column],
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    preceding_frame = Window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_rows = preceding_frame.partitionBy(*ordering.groups).orderBy(*ordering.by)
    local_aggregates = ordering.spread(df).withColumns(
        {name: aggregate(value).over(preceding_rows) for name, value in values.items()}
    )
    if not ordering.in_stretches:
        return local_aggregates

    prefix_names = {name: f"_carried_{name}" for name in values}
    preceding_buckets = preceding_frame.partitionBy(*ordering.keys).orderBy(
        RANGE_BUCKET
    )
    prefix_aggregates = (
        df.groupBy(*ordering.groups)
        .agg(
            *(
                aggregate(value).alias(prefix_names[name])
                for name, value in values.items()
            )
        )
        .withColumns(
            {
                c: aggregate(F.col(c)).over(preceding_buckets)
                for c in prefix_names.values()
            }
        )
    )
    return local_aggregates.join(prefix_aggregates, ordering.groups).select(
        *df.columns,
        *(
            combine(F.col(name), F.col(prefix_names[name])).alias(name)
            for name in values
        ),
    )
