"""Exact substring deduplication using log-structured suffix arrays.

Documents are indexed in batches. Each batch gets a suffix array, which is merge-joined against the
arrays of earlier batches to find long matches and then added as a new level. Two levels with the
same batch count are merged, like the carries of a binary counter (Bentley and Saxe,
"Decomposable Searching Problems I", 1980). After n batches there are about log n levels, no suffix
has been rewritten more than log n times, and no earlier text has been re-read.

The arrays are sparse: they only hold suffixes that start at minimizers (Grabowski and Raniszewski,
"Sampled Suffix Array with Minimizers", 2017). Every long repeat has a minimizer at the same offset
in all its occurrences. Suffixes are stored and sorted by their first ``depth`` bytes, so scans and
merges do not need the text. Suffixes with the same prefix are aggregated into one entry with a
count, so frequent passages do not cause shard skew. All levels use the same bucketing, which lets
Spark scan and merge them shard by shard without a shuffle.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatetally.functions.measures import zero_if_null
from gatetally.llm.repeats import (
    SEED_FIELDS,
    CoreRanges,
    SeedingStrategy,
    find_seeds,
    find_repeated_spans,
    with_spans,
)
from gatetally.llm.rows import restore
from gatetally.llm.storage import (
    COMPRESSION,
    releasing_shuffles,
    materialise_table,
    workspace,
)
from gatetally.llm.words import GOLDEN_GAMMA, run_start_mask, sliding_uint64
from gatetally.session import get_shuffle_partitions
from gatetally.sources import files
from gatetally.sources.scratch import create_scratch_folder, scratch_scope

# ``name`` holds the suffix's leading bytes, and ``core_start`` is its offset in the document.
_SUFFIX_SCHEMA = f"name binary, {SEED_FIELDS}"


@dataclass(frozen=True)
class MinimizerSeeding(SeedingStrategy):
    """Seeding strategy where a byte window's core is the ``depth`` bytes at its minimizer."""

    depth: int
    unit_bytes = 1
    name_type = "binary"

    @property
    def reach(self) -> int:
        return self.length - self.depth + 1

    def units(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return np.frombuffer(b"".join(texts), np.uint8), np.cumsum(
            [0, *map(len, texts)]
        )

    def cores(self, units: np.ndarray) -> CoreRanges:
        suffixes = sliding_window_view(units, self.depth)
        # Rank positions by a packed key: prefix hash in the high 32 bits, position in the low 32.
        min_keys = sliding_uint64(units.tobytes())[: len(suffixes)] << 8 * max(
            8 - self.depth, 0
        )
        min_keys *= GOLDEN_GAMMA
        min_keys &= 0xFFFFFFFF << 32
        min_keys |= np.arange(len(suffixes), dtype=np.uint64)
        window_size = 1
        while step := min(window_size, self.reach - window_size):
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            window_size += step

        first_windows = np.flatnonzero(run_start_mask(min_keys))
        starts = (min_keys[first_windows] & 0xFFFFFFFF).view(np.int64)
        buffers = [None, pa.py_buffer(suffixes[starts].tobytes())]
        prefixes = pa.Array.from_buffers(pa.binary(self.depth), len(starts), buffers)
        return CoreRanges(
            first_windows, starts, starts + self.depth, prefixes.cast(pa.binary())
        )


class SuffixIndex:
    """Suffix arrays stored under ``location``, for finding repeats of at least ``length`` bytes.

    An existing index is reopened with its original parameters. Each batch is committed by writing
    one small manifest file, so a failed ``add`` leaves the index unchanged. ``shards`` defaults to
    the session's shuffle partition count and should be chosen for the index's eventual size.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        length: int = 400,
        depth: int = 64,
        shards: int | None = None,
    ):
        if min(length, depth) < 1:
            raise ValueError("length and depth are at least one byte")
        self._spark = spark
        self._location = files.qualify_path(spark, location)
        self._own_folders: dict[str, files.OwnPath] = {}
        if latest := files.get_last_matching_name(
            spark, f"{self._location}/batch-*.json"
        ):
            self._state = json.loads(
                files.read_text(spark, f"{self._location}/{latest}")
            )
        else:
            self._state = {
                "length": length,
                "depth": min(depth, (length + 1) // 2),
                "shards": shards or get_shuffle_partitions(spark),
                "levels": [],
                "matches": [],
            }
        self.seeding = MinimizerSeeding(self._state["length"], self._state["depth"])

    def levels(self) -> list[tuple[int, DataFrame]]:
        """Return each level's batch count and suffix array, oldest (and largest) first."""
        return [
            (n_batches, self._open(folder))
            for n_batches, folder in self._state["levels"]
        ]

    def add(self, docs: DataFrame) -> None:
        """Index a batch of documents. A document added twice counts as a duplicate of itself."""
        with scratch_scope():
            self.add_suffixes(materialise_table(find_seeds(docs, self.seeding)))

    def add_suffixes(self, suffixes: DataFrame) -> None:
        """Index a batch whose suffixes are already sampled and materialised."""
        folder = self._write(
            _aggregate_suffixes(suffixes).repartition(self._state["shards"], "name")
        )
        matches_folder = self._new_folder("matches")
        with scratch_scope():
            matches = self._scan(suffixes, self._open(folder)).withColumn(
                "name", F.xxhash64("name")
            )
            materialise_table(matches, f"{self._location}/{matches_folder}")

        levels = list(self._state["levels"])
        n_batches = 1
        superseded = []
        while levels and levels[-1][0] == n_batches:
            superseded += [levels.pop()[1], folder]
            folder = self._write(_merge_levels(*map(self._open, superseded[-2:])))
            n_batches *= 2
        self._commit(
            [*levels, (n_batches, folder)], [*self._state["matches"], matches_folder]
        )
        for name in self._own_folders.keys() & superseded:
            self._own_folders.pop(name).remove()

    def matches(self) -> DataFrame:
        """Return all suffixes whose ``depth``-byte prefix is duplicated, keyed by prefix hash."""
        paths = [f"{self._location}/{folder}" for folder in self._state["matches"]]
        return self._spark.read.schema(f"name bigint, {SEED_FIELDS}").parquet(*paths)

    def spans(self, docs: DataFrame) -> DataFrame:
        """Extend the matches to exact spans. ``docs`` must be all the documents indexed so far."""
        return find_repeated_spans(docs, self.matches(), self.seeding)

    def _scan(self, suffixes: DataFrame, new_level: DataFrame) -> DataFrame:
        """Return the batch's matching suffixes, plus older ones matched for the first time."""
        duplicates = new_level.filter("copies > 1").select("name")
        scans = [
            level.join(new_level.hint("merge"), "name", "left_semi")
            for _, level in self.levels()
        ]
        if not scans:
            return suffixes.join(materialise_table(duplicates), "name", "left_semi")
        hits = materialise_table(
            _aggregate_suffixes(reduce(DataFrame.unionByName, scans))
        )
        matched = suffixes.join(
            duplicates.union(hits.select("name")), "name", "left_semi"
        )
        return matched.unionByName(hits.filter("copies = 1"))

    def _commit(self, levels: list[tuple[int, str]], match_folders: list[str]) -> None:
        state = self._state | {"levels": levels, "matches": match_folders}
        path = f"{self._location}/batch-{len(match_folders):010}.json"
        files.create_text(self._spark, path, json.dumps(state))
        self._state = state

    def _new_folder(self, prefix: str) -> str:
        folder = files.unique_folder_path(self._spark, f"{self._location}/{prefix}-")
        name = folder.path.rpartition("/")[2]
        self._own_folders[name] = folder
        return name

    def _write(self, entries: DataFrame) -> str:
        folder = self._new_folder("level")
        writer = entries.write.bucketBy(self._state["shards"], "name").sortBy("name")
        with self._table_name() as table, releasing_shuffles(self._spark):
            path = f"{self._location}/{folder}"
            writer.saveAsTable(table, "parquet", path=path, compression=COMPRESSION)
        return folder

    def _open(self, folder: str) -> DataFrame:
        with self._table_name() as table:
            self._spark.sql(
                f"CREATE TABLE {table} ({_SUFFIX_SCHEMA}) USING parquet CLUSTERED BY (name) "
                f"SORTED BY (name) INTO {self._state['shards']} BUCKETS LOCATION :path",
                {"path": f"{self._location}/{folder}"},
            )
            return self._spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary external table name, as Spark only reads bucketing from its catalog."""
        table = f"suffix_array_{files.generate_unique_name()}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")


def _position_columns(entries: DataFrame) -> list[str]:
    return [column for column in entries.columns if column not in ("name", "copies")]


def _aggregate_suffixes(suffixes: DataFrame) -> DataFrame:
    """Return one row per ``name``, with its occurrence count and one arbitrary position."""
    position_cols = (
        F.first(column).alias(column) for column in _position_columns(suffixes)
    )
    return suffixes.groupBy("name").agg(*position_cols, F.sum("copies").alias("copies"))


def _merge_levels(older: DataFrame, newer: DataFrame) -> DataFrame:
    position_cols = (
        F.coalesce(older[column], newer[column]).alias(column)
        for column in _position_columns(older)
    )
    copies = zero_if_null(older["copies"]) + zero_if_null(newer["copies"])
    joined = older.join(newer.hint("merge"), "name", "full")
    return joined.select("name", *position_cols, copies.alias("copies"))


def remove_repeated_bytes(
    docs: DataFrame, length: int = 400, batches: int = 4
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that occurs more than once.

    Documents are added to a temporary :class:`SuffixIndex` in ``batches`` batches. The batch count
    does not affect the output, which is described in :func:`remove_byte_spans`. Matches never cross
    document boundaries. All occurrences are removed, including overlapping ones and those within
    one document, so a duplicate row loses all its bytes unless it is shorter than ``length``.
    """
    if batches < 1:
        raise ValueError("there must be at least one batch")
    with workspace(docs.sparkSession) as persist_result:
        spans = persist_result(
            find_repeated_spans(docs, *_find_long_matches(docs, length, batches))
        )
    return remove_byte_spans(docs, spans)


def _find_long_matches(
    docs: DataFrame, length: int, batches: int
) -> tuple[DataFrame, SeedingStrategy]:
    """Find matches with a temporary index, deleting its levels before any text is shuffled."""
    spark = docs.sparkSession
    with workspace(spark) as persist_result:
        index = SuffixIndex(spark, create_scratch_folder(spark), length)
        suffixes = find_seeds(docs, index.seeding)
        suffixes = materialise_table(
            suffixes.withColumn("batch", F.pmod("doc_hash", batches)), by="batch"
        )
        for batch in range(batches):
            index.add_suffixes(suffixes.filter(F.col("batch") == batch).drop("batch"))
        return persist_result(index.matches()), index.seeding


def remove_byte_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add ``removed_spans``, ``n_removed`` and ``kept_bytes``, the text outside the spans.

    Spans are UTF-8 byte ranges from ``start`` (inclusive) to ``end`` (exclusive). ``kept_bytes``
    is binary because a span may end inside a character, and is empty for null text.
    """

    @F.arrow_udf("binary")
    def remove_spans(texts: pa.Array, removed_spans: pa.Array) -> pa.Array:
        kept_bytes = (
            _bytes_outside_spans(text.as_py(), spans.as_py())
            for text, spans in zip(texts, removed_spans)
        )
        return pa.array(kept_bytes, pa.binary())

    affected_text = F.when(F.col("n_removed") > 0, F.col("text"))
    kept_bytes = F.coalesce(remove_spans(affected_text, "removed_spans"), "text")
    return restore(
        with_spans(docs, spans), "removed_spans", "n_removed", kept_bytes=kept_bytes
    )


def _bytes_outside_spans(text: bytes | None, spans: list[dict]) -> bytes | None:
    if text is None:
        return None
    bounds = [
        0,
        *(span[field] for span in spans for field in ("start", "end")),
        len(text),
    ]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
