"""Join helpers that keep partitions balanced when join keys are skewed."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatetally.session import clamp_partition_count, get_shuffle_partitions
from gatetally.sources.scratch import cached, materialize
from gatetally.sources.tables import create_local_df

MAX_BROADCAST_ROWS = 500_000
ROWS_PER_SHARD = 25_000
MAX_HOT_KEYS = 1_000
MAX_SHARDS = 4_096


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Count ``df`` and add a broadcast hint if it is within ``max_rows``. Assumes narrow rows."""
    return F.broadcast(df) if df.count() <= max_rows else df


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on identically named columns."""
    right_aliases = {name: f"_other_{name}" for name in on}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def prune_lookup(lookup: DataFrame, rows: DataFrame, on: Sequence[str]) -> DataFrame:
    """Filter a large lookup table to the join keys present in ``rows``.

    An outer or anti join would shuffle the whole table for every micro-batch. This semi join lets
    Spark broadcast the batch's keys instead, provided they are under the broadcast threshold.
    """
    return lookup.join(rows.select(*on).distinct(), list(on), "left_semi")


class CachedLookupTable:
    """A large lookup table that is read and shuffled once and reused across micro-batches.

    It stays cached on the executors, partitioned and sorted by ``key``, so a join on that key
    shuffles only the batch. Partitions lost with an executor are recomputed from the source files.
    """

    def __init__(
        self, rows: DataFrame, key: Sequence[str], partitions: int | None = None
    ):
        partitions = partitions or get_shuffle_partitions(rows.sparkSession)
        self._rows = rows.repartition(partitions, *key).sortWithinPartitions(*key)

    def rows(self) -> DataFrame:
        """Return the table, which is cached lazily by the first action."""
        return self._rows if self._rows.storageLevel.useMemory else self._rows.persist()

    def release(self) -> None:
        """Unpersist the cached table."""
        self._rows.unpersist()


def filter_frequent_keys(
    rows: DataFrame, key: Sequence[str], min_rows: int
) -> DataFrame:
    """Keep rows whose key occurs at least ``min_rows`` times, plus any rare hash collisions."""
    hashed = rows.withColumn("_key", F.xxhash64(*key))
    frequent_keys = materialize(
        hashed.groupBy("_key").count().filter(F.col("count") >= min_rows)
    )
    hot = HotKeys.among(frequent_keys.withColumn("hash", F.xxhash64("_key")))
    return lookup_join(hashed, frequent_keys, ["_key"], "left_semi", hot).drop("_key")


@dataclass(frozen=True)
class HotKeys:
    """Hashes and shard counts of keys that have too many rows for a single task.

    Adaptive query execution never splits window partitions, and splits a skewed join only when both
    sides come directly from a shuffle, which an aggregated lookup table does not. The choice of hot
    keys affects load balancing, never results: all other keys are processed without skew handling.

    Attributes:
        hashes: Hashes of the hottest keys, up to ``MAX_HOT_KEYS``.
        shards: Number of shards needed for the hottest key.
        table: Maps each hot key's ``_hash`` to its ``_shards``. It is capped at a broadcastable
            size; any key beyond the cap accounts for under two millionths of the rows.
    """

    hashes: tuple[int, ...] = ()
    shards: int = 1
    table: DataFrame | None = field(default=None, compare=False)

    @classmethod
    def of(cls, rows: DataFrame, *key: str) -> "HotKeys":
        """Detect hot keys by counting ``rows`` per ``key``."""
        return cls.of_each(rows, [key])

    @classmethod
    def of_each(cls, rows: DataFrame, keys: Sequence[Sequence[str]]) -> "HotKeys":
        """Detect hot keys for several join keys in one pass, for use in joins on any of them."""
        hashes = F.explode(F.array(*(F.xxhash64(*key) for key in keys))).alias("hash")
        return cls.among(rows.select(hashes).groupBy("hash").count())

    @classmethod
    def among(cls, key_counts: DataFrame) -> "HotKeys":
        """Detect hot keys from a precomputed ``count`` per key ``hash``."""
        shard_count = F.least(
            F.ceil(F.col("count") / ROWS_PER_SHARD), F.lit(MAX_SHARDS)
        ).cast("int")
        hot_keys = key_counts.filter(F.col("count") > ROWS_PER_SHARD).orderBy(
            F.desc("count")
        )
        hot_keys = hot_keys.select(
            F.col("hash").alias("_hash"), shard_count.alias("_shards")
        )
        top_keys = hot_keys.take(MAX_HOT_KEYS)
        if not top_keys:
            return cls()
        if len(top_keys) < MAX_HOT_KEYS:
            table = create_local_df(
                key_counts.sparkSession,
                [row.asDict() for row in top_keys],
                hot_keys.schema,
            )
        else:
            table = materialize(hot_keys.limit(MAX_BROADCAST_ROWS))
        return cls(
            tuple(row["_hash"] for row in top_keys), top_keys[0]["_shards"], table
        )

    @property
    def is_complete(self) -> bool:
        """Whether ``hashes`` is known to cover every hot key."""
        return len(self.hashes) < MAX_HOT_KEYS

    def include(self, *key: str) -> Column:
        """Return a predicate that is true when a row's key hash is in ``hashes``."""
        return F.xxhash64(*key).isin(*self.hashes)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key (inner, left, semi or anti).

    Hot keys are salted across shards, and only their lookup rows are replicated to each shard.
    The salt is a hash of the row's values and partition id, so it also spreads duplicate rows and
    is deterministic across task retries. Detecting hot keys requires a scan of ``rows``; pass
    ``hot`` to reuse an earlier result.
    """
    hot = hot or HotKeys.of(rows, *on)
    return _join_salted(_salt_hot_keys(rows, on, hot), lookup, on, how, hot)


@contextmanager
def repeated_lookups(
    rows: DataFrame, key: str, counted_in: DataFrame | None = None
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable inner :func:`lookup_join` that shuffles and sorts ``rows`` only once.

    The rows are cached with their lineage intact, so lost partitions can be recomputed.
    ``counted_in`` is an optional table with the same keys that is cheaper to scan for counts.
    """
    counted_in = rows if counted_in is None else counted_in
    hot = HotKeys.of(counted_in, key)
    join_keys = _salted_join_keys([key], hot)
    num_partitions = clamp_partition_count(
        rows.sparkSession, counted_in.count() / ROWS_PER_SHARD
    )
    partitioned = (
        _salt_hot_keys(rows, [key], hot)
        .repartition(num_partitions, *join_keys)
        .sortWithinPartitions(*join_keys)
    )
    with cached(partitioned):
        yield lambda lookup: _join_salted(partitioned, lookup, [key], "inner", hot)


def _salted_join_keys(on: Sequence[str], hot: HotKeys) -> list[str]:
    return [*on, "_shard"] if hot.hashes else list(on)


def _with_shard_counts(rows: DataFrame, on: Sequence[str], hot: HotKeys) -> DataFrame:
    joined = rows.join(
        F.broadcast(hot.table), F.xxhash64(*on) == F.col("_hash"), "left"
    )
    return joined.drop("_hash").fillna(1, ["_shards"])


def _salt_hot_keys(rows: DataFrame, on: Sequence[str], hot: HotKeys) -> DataFrame:
    if not hot.hashes:
        return rows
    salt = F.pmod(F.hash(F.spark_partition_id(), *rows.columns), "_shards")
    return _with_shard_counts(rows, on, hot).withColumn("_shard", salt).drop("_shards")


def _join_salted(
    salted_rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str, hot: HotKeys
) -> DataFrame:
    if hot.hashes:
        salts = F.explode(F.sequence(F.lit(0), F.col("_shards") - 1))
        lookup = (
            _with_shard_counts(lookup, on, hot)
            .withColumn("_shard", salts)
            .drop("_shards")
        )
    return salted_rows.join(lookup, _salted_join_keys(on, hot), how).drop("_shard")
