"""Resolve candidate repeats into the exact spans of text that occur more than once.

A *window* is a fixed number of consecutive units (bytes or words) in one document. Shuffling a
fingerprint of every window would move many times the corpus size. Instead, a
:class:`SeedingStrategy` selects a *core* inside each window based only on the window's content, so
equal windows select the same core at the same offset. Adjacent windows usually select the same core
and are represented by a single row, a *seed*. The text they cover together is the seed's *hull*.

A seed with a unique core contains no repeats. All other seeds are candidates, which
:func:`find_repeated_spans` verifies by grouping on the core:

* If a core occurs once, its windows are unique.
* If all seeds that share a core have the same hull, all their windows are repeats.
* Otherwise the core is *contested*, which only happens near the boundaries of a repeat. Its windows
  are split into smaller blocks with longer cores and regrouped, down to single windows.

Groups are only counted, never collected or compared pairwise, so a passage shared by a third of the
documents costs the same per document as any other. Cores are compared by 128-bit digests.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from gatetally.llm.rows import DOC_KEY, with_row_struct, key_columns, text_bytes
from gatetally.llm.storage import materialise_table
from gatetally.llm.words import run_start_mask, iter_text_chunks, sorted_unique

# Periodic text produces runs of identical seeds. Each run is collapsed into one row, where
# ``copies`` is the run length and ``until`` is the last window of the run.
SEED_FIELDS = (
    "doc_no bigint, doc_hash bigint, first_window int, last_window int, until int, "
    "core_start int, core_end int, hull bigint, copies bigint"
)
SPANS_TYPE = "array<struct<start:int,end:int>>"

# Longer texts are seeded in overlapping chunks of this many windows to bound task memory.
WINDOWS_PER_CHUNK = 1 << 20
_FAN_OUT = 7
_DIGEST_COLUMNS = ["digest_a", "digest_b"]


class CoreRanges(NamedTuple):
    """Selected cores: the run of windows beginning at ``since`` selects units ``[start, end)``."""

    since: np.ndarray
    start: np.ndarray
    end: np.ndarray
    name: pa.Array


@dataclass(frozen=True)
class SeedingStrategy(ABC):
    """Strategy for selecting cores in windows of ``length`` units. Equal cores get equal names."""

    length: int
    unit_bytes: ClassVar[int]
    name_type: ClassVar[str]

    @property
    def reach(self) -> int:
        """The maximum number of windows that can select the same core."""
        return self.length

    @abstractmethod
    def units(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated units of ``texts``, and their start offsets plus the final end."""

    @abstractmethod
    def cores(self, units: np.ndarray) -> CoreRanges:
        """Select a core for every window of ``units``, which must contain at least one window."""


def find_seeds(docs: DataFrame, seeding: SeedingStrategy) -> DataFrame:
    """Return the seeds of all documents, with the ``SEED_FIELDS`` and the core's ``name``."""

    def generate_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_offset, texts in iter_text_chunks(batch["text"]):
                units, bounds = seeding.units(texts)
                for start in range(
                    0, len(units) - seeding.length + 1, WINDOWS_PER_CHUNK
                ):
                    chunk = units[
                        start : start + WINDOWS_PER_CHUNK + seeding.length - 1
                    ]
                    yield _build_seed_batch(
                        chunk, bounds - start, batch.slice(row_offset), seeding
                    )

    schema = f"{SEED_FIELDS}, name {seeding.name_type}"
    return docs.select(*key_columns(), text_bytes()).mapInArrow(generate_seeds, schema)


def _build_seed_batch(
    units: np.ndarray,
    bounds: np.ndarray,
    docs: pa.RecordBatch,
    seeding: SeedingStrategy,
) -> pa.RecordBatch:
    length = seeding.length
    cores = seeding.cores(units)
    splits = np.concatenate([cores.since, bounds, bounds - length + 1])
    splits = sorted_unique(splits.clip(0, len(units) - length + 1))
    doc_idx = np.searchsorted(bounds, splits[:-1], "right") - 1
    within_doc = splits[:-1] + length <= bounds[doc_idx + 1]
    doc_idx, first, last = (
        doc_idx[within_doc],
        splits[:-1][within_doc],
        splits[1:][within_doc] - 1,
    )
    hulls = _iter_byte_slices(units, first, last + length)
    hull_hashes = np.fromiter(map(xxh3_64_intdigest, hulls), np.uint64, len(first))

    run_starts = np.flatnonzero(run_start_mask(hull_hashes) | run_start_mask(doc_idx))
    copies = np.diff(run_starts, append=len(hull_hashes))
    doc_idx, core_idx = (
        doc_idx[run_starts],
        np.searchsorted(cores.since, first[run_starts], "right") - 1,
    )
    offsets = {
        "first_window": first[run_starts],
        "last_window": last[run_starts],
        "until": last[run_starts + copies - 1],
        "core_start": cores.start[core_idx],
        "core_end": cores.end[core_idx],
    }
    return pa.record_batch(
        {name: docs[name].take(doc_idx) for name in DOC_KEY}
        | {
            name: (offset - bounds[doc_idx]).astype(np.int32)
            for name, offset in offsets.items()
        }
        | {
            "hull": hull_hashes[run_starts].view(np.int64),
            "copies": copies,
            "name": cores.name.take(core_idx),
        }
    )


def _iter_byte_slices(
    units: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[bytes]:
    data, width = units.tobytes(), units.itemsize
    return (
        data[a:b] for a, b in zip((starts * width).tolist(), (ends * width).tolist())
    )


def find_repeated_spans(
    docs: DataFrame, candidates: DataFrame, seeding: SeedingStrategy
) -> DataFrame:
    """Return the maximal repeated ``spans`` of each document with repeats, keyed by ``DOC_KEY``.

    ``candidates`` must be a materialised table containing every seed with a shared core name
    exactly once.
    """
    contested = candidates.groupBy("name").agg(_hulls_differ()).filter("contested")
    seeds = candidates.join(materialise_table(contested), "name", "left_semi").drop(
        "name"
    )
    blocks = _with_digest_and_context(seeds, docs, seeding)
    deltas = [_ranges_to_deltas(candidates, "until", 1)]
    for size in _block_sizes(seeding.reach):
        blocks = _split_blocks(materialise_table(blocks), size, seeding)
        classified = materialise_table(_classify_cores(blocks))
        deltas.append(
            _ranges_to_deltas(classified.filter("not contested"), "last_window", -1)
        )
        blocks = blocks.join(
            classified.filter("contested"), _DIGEST_COLUMNS, "left_semi"
        )
    return _merge_covered_windows(reduce(DataFrame.unionByName, deltas), seeding.length)


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Pack ``docs`` into a row struct and add binary ``text``, ``removed_spans`` and ``n_removed``."""
    removed_spans = F.coalesce("spans", F.array().cast(SPANS_TYPE))
    n_removed = F.aggregate(
        removed_spans,
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span.end - span.start,
    )
    joined = with_row_struct(docs, *key_columns()).join(
        _hint_shuffle_hash(spans), DOC_KEY, "left"
    )
    text = F.coalesce("row.text", F.lit("")).cast("binary")
    return joined.withColumns(
        {"text": text, "removed_spans": removed_spans, "n_removed": n_removed}
    )


def _hint_shuffle_hash(results: DataFrame) -> DataFrame:
    """Request a shuffle hash join between texts and their per-document results.

    This avoids sorting the texts and prevents broadcasting the results, which grow with the corpus
    and are many times larger in memory than on disk.
    """
    return results.hint("shuffle_hash")


def _block_sizes(max_windows: int) -> list[int]:
    sizes = [1]
    while sizes[-1] * _FAN_OUT < max_windows:
        sizes.append(sizes[-1] * _FAN_OUT)
    return sizes[::-1]


def _hulls_differ() -> Column:
    return (F.min("hull") != F.max("hull")).alias("contested")


def _slice_units(
    units_col: str,
    offset_col: str,
    start: Column,
    end: Column,
    seeding: SeedingStrategy,
) -> Column:
    """Slice positions ``[start, end)`` from ``units_col``, whose first unit is at ``offset_col``."""
    width = seeding.unit_bytes
    return F.substring(
        units_col, (start - F.col(offset_col)) * width + 1, (end - start) * width
    )


def _with_digest_and_context(
    seeds: DataFrame, docs: DataFrame, seeding: SeedingStrategy
) -> DataFrame:
    """Add each seed's core digest and the hull units ``before`` and ``after`` the core."""

    def add_hulls(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_offset, texts in iter_text_chunks(batch["text"]):
                units, bounds = seeding.units(texts)
                seed_lists = batch["seeds"].slice(row_offset, len(texts))
                flat_seeds = pa.RecordBatch.from_struct_array(seed_lists.flatten())
                doc_offsets = np.repeat(bounds[:-1], seed_lists.value_lengths())
                starts = doc_offsets + flat_seeds["first_window"].to_numpy()
                ends = (
                    doc_offsets + flat_seeds["last_window"].to_numpy() + seeding.length
                )
                hulls = pa.array(_iter_byte_slices(units, starts, ends), pa.binary())
                yield flat_seeds.append_column("units", hulls)

    # Duplicate rows share a key and seeds. Aggregate them so text length bounds each seed list.
    seeds = seeds.groupBy(seeds.drop("copies").columns).agg(
        F.sum("copies").alias("copies")
    )
    seeds_by_doc = materialise_table(
        seeds.groupBy(*DOC_KEY).agg(F.collect_list(F.struct("*")).alias("seeds"))
    )
    texts = docs.select(*key_columns(), text_bytes()).join(
        _hint_shuffle_hash(seeds_by_doc), DOC_KEY
    )
    first = F.col("first_window")
    start = F.col("core_start")
    end = F.col("core_end")
    hull_end = F.col("last_window") + seeding.length
    core = _slice_units("units", "first_window", start, end, seeding)
    return (
        texts.mapInArrow(add_hulls, f"{seeds.schema.toDDL()}, units binary")
        .withColumns({name: F.xxhash64(F.lit(name), core) for name in _DIGEST_COLUMNS})
        .withColumn(
            "before", _slice_units("units", "first_window", first, start, seeding)
        )
        .withColumn(
            "after", _slice_units("units", "first_window", end, hull_end, seeding)
        )
        .drop("units", "hull", "until")
    )


def _split_blocks(blocks: DataFrame, size: int, seeding: SeedingStrategy) -> DataFrame:
    """Split blocks into parts of ``size`` windows, aligned to the core so duplicates match."""
    first = F.col("first_window")
    last = F.col("last_window")
    start = F.col("core_start")
    end = F.col("core_end")
    length = seeding.length
    parts = F.sequence(
        *(((start - window) / size).cast("int") for window in (last, first))
    )
    new_start = start - F.col("part") * size
    new_end = F.greatest(new_start - size + 1 + length, end)
    new_first = F.greatest(first, new_end - length)
    new_last = F.least(last, new_start)
    core_extensions = [
        _slice_units("before", "first_window", new_start, start, seeding),
        _slice_units("after", "core_end", end, new_end, seeding),
    ]
    updates = {
        name: F.xxhash64(name, "part", *core_extensions) for name in _DIGEST_COLUMNS
    } | {
        "before": _slice_units("before", "first_window", new_first, new_start, seeding),
        "after": _slice_units("after", "core_end", new_end, new_last + length, seeding),
        "first_window": new_first,
        "last_window": new_last,
        "core_start": new_start,
        "core_end": new_end,
    }
    return blocks.withColumn("part", F.explode(parts)).withColumns(updates).drop("part")


def _classify_cores(blocks: DataFrame) -> DataFrame:
    """Return the ``contested`` cores, plus the unique cores with the windows they rule out."""
    location_aggs = [
        F.first(name).alias(name) for name in (*DOC_KEY, "first_window", "last_window")
    ]
    return (
        blocks.withColumn("hull", F.xxhash64("before", "after"))
        .groupBy(*_DIGEST_COLUMNS)
        .agg(F.sum("copies").alias("copies"), _hulls_differ(), *location_aggs)
        .filter("contested or copies = 1")
    )


def _ranges_to_deltas(ranges: DataFrame, last_col: str, weight: int) -> DataFrame:
    """Encode each window range as ``+weight`` at its start and ``-weight`` just past its end."""
    deltas = F.stack(
        F.lit(2), "first_window", F.lit(weight), F.col(last_col) + 1, F.lit(-weight)
    )
    return ranges.select(*DOC_KEY, deltas.alias("start", "step"))


def _merge_covered_windows(deltas: DataFrame, length: int) -> DataFrame:
    """Subtract unique windows from the candidates and merge overlapping or adjacent ones."""
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("start")
    is_span_start = F.col("start") > F.lag("end", default=-1).over(doc_window)
    return (
        deltas.groupBy(*DOC_KEY, "start")
        .agg(F.sum("step").alias("step"))
        .filter("step != 0")
        .withColumn("end", F.lead("start").over(doc_window) + length - 1)
        .filter("step > 0")
        .withColumn("span", F.count_if(is_span_start).over(doc_window))
        .groupBy(*DOC_KEY, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*DOC_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )
