"""Remove repeated word sequences, detected by recompression.

Recompression (Jez, "Recompression: a simple and powerful technique for word equations", 2016)
compresses a text in phases. Each phase replaces every run of one symbol with a new symbol, then
splits the alphabet into left and right symbols and replaces every left-right pair. Equal substrings
are therefore parsed into the same symbols, except near their boundaries.

A new symbol is named by a hash of what it replaces, and one bit of that hash determines its side.
Names are thus consistent across tasks without a global dictionary, which would require shuffling
the corpus in every phase. Each symbol also tracks its *context*, the words that determine it:
wherever those words occur, so does the symbol. Every window selects the longest top-level symbol
whose context it contains, so a repeated window always produces a shared symbol.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatetally.llm.repeats import (
    CoreRanges,
    SeedingStrategy,
    find_seeds,
    find_repeated_spans,
    with_spans,
)
from gatetally.llm.rows import restore
from gatetally.llm.storage import materialise_table, workspace
from gatetally.llm.words import (
    GOLDEN_GAMMA,
    WHITESPACE_TABLE,
    run_start_mask,
    mix64,
    find_word_boundaries,
    hash_words,
)
from gatetally.operators.codec import with_column_once


class Symbols(NamedTuple):
    """One level of a parse. Symbol i covers the word range ``[edges[i], edges[i + 1])``.

    Its context is the word range ``[since[i], until[i])``. If additional text could change the
    symbol, that range extends past the bounds of the text.
    """

    names: np.ndarray
    edges: np.ndarray
    since: np.ndarray
    until: np.ndarray

    def merged(
        self,
        hashes: np.ndarray,
        starts: np.ndarray,
        context_first: np.ndarray,
        context_last: np.ndarray,
    ) -> "Symbols":
        """Build the next level from each new symbol's start and context indices in this level."""
        context_start = np.append(self.since, -1)[context_first]
        context_end = np.append(self.until, self.edges[-1] + 1)[context_last]
        return Symbols(
            hashes,
            np.append(self.edges[starts], self.edges[-1]),
            context_start,
            context_end,
        )


def compress_runs(symbols: Symbols) -> Symbols:
    """Replace each maximal run with one symbol, whose context includes both bounding neighbours."""
    starts = np.flatnonzero(run_start_mask(symbols.names))
    run_lengths = np.diff(starts, append=len(symbols.names))
    hashes = symbols.names[starts]
    runs = np.flatnonzero(run_lengths > 1)
    hashes[runs] = mix64(
        hashes[runs] + run_lengths[runs].view(np.uint64) * GOLDEN_GAMMA
    )
    return symbols.merged(hashes, starts, starts - 1, starts + run_lengths)


def compress_pairs(symbols: Symbols, phase: int) -> Symbols:
    """Replace each adjacent left-right pair of symbols with one symbol."""
    is_left = (symbols.names & np.uint64(1 << phase % 64)) != 0
    is_second = np.concatenate([[False], is_left[:-1] & ~is_left[1:], [False]])
    starts = np.flatnonzero(~is_second[:-1])
    hashes = symbols.names[starts]
    pairs = np.flatnonzero(is_second[starts + 1])
    hashes[pairs] = mix64(
        hashes[pairs] * GOLDEN_GAMMA + symbols.names[starts[pairs] + 1]
    )
    # Pairing depends on the successor for a left symbol, and on the predecessor for a right symbol.
    context_last = starts + is_left[starts]
    return symbols.merged(hashes, starts, context_last - 1, context_last)


def recompress(words: np.ndarray, phases: int) -> list[Symbols]:
    """Return all parse levels: the input words, followed by the result of each phase."""
    edges = np.arange(len(words) + 1)
    levels = [Symbols(words, edges, edges[:-1], edges[1:])]
    for phase in range(phases):
        levels.append(compress_pairs(compress_runs(levels[-1]), phase))
    return levels


@dataclass(frozen=True)
class RecompressionSeeding(SeedingStrategy):
    """Seeding strategy for word windows that uses a high-level symbol's context as the core."""

    unit_bytes = 8
    name_type = "bigint"

    @property
    def phases(self) -> int:
        """The maximum number of phases that keeps a typical symbol's context under half a window.

        Each phase makes symbols a third longer and extends the context by three symbols.
        """
        phases, context_size = 0, 1.0
        while (context_size := context_size + 3 * (4 / 3) ** phases) < self.length / 2:
            phases += 1
        return phases

    def units(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return hash_words(texts, WHITESPACE_TABLE)

    def cores(self, units: np.ndarray) -> CoreRanges:
        n_windows = len(units) - self.length + 1
        start, end = np.empty((2, n_windows), np.int64)
        symbol = np.empty(n_windows, np.uint64)
        # Only windows inside a long run have no top-level symbol and fall back to a lower level.
        pending = np.arange(n_windows)
        for level in reversed(recompress(units, self.phases)):
            lower = np.searchsorted(level.since, pending)
            upper = np.searchsorted(level.until, pending + self.length, "right")
            has_symbol = lower < upper
            if has_symbol.any():
                resolved = pending[has_symbol]
                selected = _find_longest_symbols(
                    level, lower[has_symbol], upper[has_symbol]
                )
                start[resolved], end[resolved] = (
                    level.since[selected],
                    level.until[selected],
                )
                symbol[resolved] = level.names[selected]
                pending = pending[~has_symbol]

        first_windows = np.flatnonzero(
            run_start_mask(start) | run_start_mask(end) | run_start_mask(symbol)
        )
        start = start[first_windows]
        end = end[first_windows]
        # Include the context words in the hash, as short symbols alone often match by chance.
        prefix_sums = np.cumulative_sum(units, include_initial=True)
        core_hashes = (
            mix64(symbol[first_windows]) + prefix_sums[end] - prefix_sums[start]
        )
        return CoreRanges(
            first_windows, start, end, pa.array(core_hashes.view(np.int64))
        )


def _find_longest_symbols(
    level: Symbols, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the index of the longest symbol per range, breaking ties by hash, then last index."""
    sizes = np.minimum(np.diff(level.edges), 0xFF).view(np.uint64)
    ranks = (
        (sizes << 56)
        | (level.names >> 40 << 32)
        | np.arange(len(sizes), dtype=np.uint64)
    )
    ranges = np.stack([starts, ends], axis=1).ravel()
    max_ranks = np.maximum.reduceat(np.append(ranks, np.uint64(0)), ranges)[::2]
    return (max_ranks & 0xFFFFFFFF).view(np.int64)


def remove_repeated_passages(docs: DataFrame, length: int = 35) -> DataFrame:
    """Remove from ``text`` every sequence of ``length`` words that occurs more than once.

    Words are split on ASCII whitespace and compared without normalisation. All occurrences are
    removed, including overlapping ones and those within one document, so a duplicated row loses all
    its words unless it has fewer than ``length``. The remaining text keeps its formatting, and
    texts without repeats, including null and empty ones, are unchanged. Adds ``n_words`` (before
    removal), ``n_removed``, and ``removed_spans`` as zero-based ``[start, end)`` word ranges.
    """
    if length < 1:
        raise ValueError("a passage has at least one word")
    seeding = RecompressionSeeding(length)
    with workspace(docs.sparkSession) as save_result:
        spans = save_result(
            find_repeated_spans(docs, _find_shared_symbols(docs, seeding), seeding)
        )

    @F.arrow_udf("n_words bigint, kept binary")
    def remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = (
            _remove_word_spans(text.as_py(), spans.as_py())
            for text, spans in zip(texts, span_lists)
        )
        return pa.array(rows, pa.struct({"n_words": pa.int64(), "kept": pa.binary()}))

    return restore(
        with_column_once(
            with_spans(docs, spans), "cut", remove_spans("text", "removed_spans")
        ),
        text=F.coalesce(F.col("cut.kept").cast("string"), "row.text"),
        n_words=F.col("cut.n_words"),
        n_removed=F.col("n_removed"),
        removed_spans=F.col("removed_spans"),
    )


def _find_shared_symbols(docs: DataFrame, seeding: RecompressionSeeding) -> DataFrame:
    with workspace(docs.sparkSession) as save_result:
        seeds = materialise_table(find_seeds(docs, seeding))
        shared = (
            seeds.groupBy("name")
            .agg(F.sum("copies").alias("copies"))
            .filter("copies > 1")
        )
        return save_result(
            seeds.join(materialise_table(shared.select("name")), "name", "left_semi")
        )


def _remove_word_spans(text: bytes, spans: list[dict]) -> tuple[int, bytes | None]:
    """Remove each span and its trailing whitespace from ``text``.

    Return the original word count and the remaining text, which is None if there are no spans.
    """
    starts, _ = find_word_boundaries(text.translate(WHITESPACE_TABLE))
    if not spans:
        return len(starts), None
    offsets = np.append(starts, len(text))
    bounds = [
        0,
        *(offsets[span[field]] for span in spans for field in ("start", "end")),
        len(text),
    ]
    remaining = b"".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
    return len(starts), (
        remaining.rstrip() if spans[-1]["end"] == len(starts) else remaining
    )
