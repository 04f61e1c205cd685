"""Represent sliding windows as index ranges to avoid exploding a login into one row per window.

Window n starts n slides after the epoch, and a login falls in a range of consecutive windows. Ranges
are encoded as bitmasks in blocks of 64 windows and merged per id with a bitwise OR. The deduplication
shuffle then carries each id roughly once, regardless of how much the windows overlap.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatetally.functions.times import floor_div, period_index
from gatetally.operators.windows import COUNTED_FIELDS, WindowConfig

_BLOCK_BITS = 6
_BLOCK_SIZE = 1 << _BLOCK_BITS


def last_window_ended_by(time: Column, windowing: WindowConfig) -> Column:
    """Return the index of the latest window that ends at or before ``time``."""
    return floor_div(
        F.unix_micros(time) - windowing.duration_micros, windowing.slide_micros
    )


def with_window_range(logins: DataFrame, windowing: WindowConfig) -> DataFrame:
    """Add ``first_window`` and ``last_window``, the index range of windows containing each login."""
    login_time = F.col("login_time")
    return logins.withColumns(
        {
            "first_window": last_window_ended_by(login_time, windowing) + 1,
            "last_window": period_index(login_time, windowing.slide_micros),
        }
    )


def window_block(window_index: Column) -> Column:
    """Return the index of the bitmask block that contains a window."""
    return F.shiftright(window_index, _BLOCK_BITS)


def explode_window_blocks(ranges: DataFrame) -> DataFrame:
    """Explode each range into one row per ``block`` it overlaps, with a ``windows`` bitmask.

    ``low_bit`` and ``high_bit`` are the lowest and highest set bits. Empty ranges produce no rows.
    """
    first = F.col("first_window")
    last = F.col("last_window")
    block_start = F.col("block") * _BLOCK_SIZE

    def build_mask_from(bit_col: str) -> Column:
        return F.call_function("shiftleft", F.lit(-1).cast("bigint"), F.col(bit_col))

    above_range_mask = F.shiftleft(build_mask_from("high_bit"), 1)
    return (
        ranges.filter(first <= last)
        .withColumn(
            "block", F.explode(F.sequence(window_block(first), window_block(last)))
        )
        .withColumn("low_bit", F.greatest(first - block_start, F.lit(0)).cast("int"))
        .withColumn(
            "high_bit", F.least(last - block_start, F.lit(_BLOCK_SIZE - 1)).cast("int")
        )
        .withColumn("windows", build_mask_from("low_bit").bitwiseXOR(above_range_mask))
    )


def count_distinct_per_window(ranges: DataFrame, windowing: WindowConfig) -> DataFrame:
    """Count distinct non-null users and devices per locale and window covered by ``ranges``."""
    ids = F.posexplode(F.array(*COUNTED_FIELDS.values())).alias("field_no", "id")
    id_bitmasks = (
        explode_window_blocks(ranges)
        .select("*", ids)
        .groupBy("locale", "block", "field_no", "id")
        .agg(
            F.bit_or("windows").alias("windows"),
            F.sequence(F.min("low_bit"), F.max("high_bit")).alias("candidates"),
        )
    )
    count_exprs = [
        F.count(F.when(F.col("field_no") == field_no, F.col("id"))).alias(measure)
        for field_no, measure in enumerate(COUNTED_FIELDS)
    ]
    start_micros = F.col("window_no") * windowing.slide_micros
    return (
        id_bitmasks.withColumn("bit", F.explode("candidates"))
        .filter(F.bit_get("windows", "bit") == 1)
        .groupBy(
            (F.col("block") * _BLOCK_SIZE + F.col("bit")).alias("window_no"), "locale"
        )
        .agg(*count_exprs)
        .select(
            F.timestamp_micros(start_micros).alias("window_start"),
            F.timestamp_micros(start_micros + windowing.duration_micros).alias(
                "window_end"
            ),
            "locale",
            *COUNTED_FIELDS,
        )
    )
