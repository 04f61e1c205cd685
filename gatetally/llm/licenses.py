"""Detect short license notices with fuzzy matching.

A notice that allows k edits is split into k + 1 seeds, so any match contains at least one seed
unchanged. An Aho-Corasick automaton finds all seeds in a single pass over a text, and fuzzy
matching runs only on a small window around each. The scan needs no shuffle.

Texts and notices are normalised by joining their words with single spaces and lowercasing A-Z. A
word is a run of ASCII letters, digits and non-ASCII characters. Matches align with word boundaries.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from gatetally.llm.rows import with_row_struct, restore, text_bytes
from gatetally.llm.words import ALPHANUMERIC_LOWER_TABLE, find_word_boundaries


class LicenseNotice(NamedTuple):
    """A phrase to search for and the label of the license it indicates."""

    label: str
    phrase: str


# Standard phrases from common licenses, plus the "all rights reserved" notice.
LICENSE_NOTICES = (
    LicenseNotice("agpl", "affero general public license"),
    LicenseNotice("apache", "apache license version 2.0"),
    LicenseNotice("apache", "under the apache license"),
    LicenseNotice("bsd", "redistribution and use in source and binary forms"),
    LicenseNotice("cc-by", "cc by"),
    LicenseNotice("cc-by", "creative commons attribution"),
    LicenseNotice("cc-by-nc", "cc by nc"),
    LicenseNotice("cc-by-nd", "cc by nd"),
    LicenseNotice("cc-by-sa", "cc by sa"),
    LicenseNotice("cc0", "cc0 1.0 universal"),
    LicenseNotice("gfdl", "gnu free documentation license"),
    LicenseNotice("gpl", "general public license"),
    LicenseNotice("lgpl", "lesser general public license"),
    LicenseNotice("mit", "permission is hereby granted, free of charge"),
    LicenseNotice("mit", "under the mit license"),
    LicenseNotice("mpl", "mozilla public license"),
    LicenseNotice("public-domain", "released into the public domain"),
    LicenseNotice("reserved", "all rights reserved"),
)

_MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "phrase": pa.string(),
        "word": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "edits": pa.int32(),
        "similarity": pa.float64(),
    }
)
_SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "notices": pa.list_(_MATCH_TYPE)})


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[LicenseNotice] = LICENSE_NOTICES,
    error_rate: float = 0.12,
) -> DataFrame:
    """Add ``n_words``, the matched ``notices``, their sorted ``labels`` and the best ``score``.

    A match may have ``error_rate`` edits per character of its phrase, rounded down. Each match has
    a ``label`` and ``phrase``, the index of its first ``word``, the character offsets ``start`` and
    exclusive ``end`` (all zero-based), its ``edits`` and a ``similarity`` of one minus the edits
    per character. Every exact match is reported. A fuzzy match is dropped if it overlaps a better
    match of the same phrase, or an equally good earlier one. A null or empty text has no notices
    and scores 0.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("the error rate must be at least 0 and below 1")
    if not notices or not all(
        _normalise_text(notice.phrase.encode()) for notice in notices
    ):
        raise ValueError("there must be notices, each with at least one word")

    @F.arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _LicenseScanner(notices, error_rate)
        for texts in batches:
            yield pa.array(
                [scanner.scan(text.as_py()) for text in texts], _SCAN_RESULT_TYPE
            )

    matches = F.col("scan.notices")
    return restore(
        with_row_struct(docs, scan(text_bytes()).alias("scan")),
        n_words=F.col("scan.n_words"),
        notices=matches,
        labels=F.array_sort(F.array_distinct(matches["label"])),
        score=F.coalesce(F.array_max(matches["similarity"]), F.lit(0.0)),
    )


def _normalise_text(text: bytes) -> str:
    return b" ".join(text.translate(ALPHANUMERIC_LOWER_TABLE).split()).decode(
        errors="replace"
    )


class _CompiledNotice:
    """A notice compiled for searching normalised text that begins and ends with a space."""

    def __init__(self, notice: LicenseNotice, error_rate: float):
        self.notice = notice
        self.wording = _normalise_text(notice.phrase.encode())
        self.max_edits = int(error_rate * len(self.wording))
        self.patterns = {
            edits: regex.compile(f" (?:{regex.escape(self.wording)}){{e<={edits}}} ")
            for edits in range(1, self.max_edits + 1)
        }

    def seeds(self) -> list[tuple[str, int]]:
        """Split the normalised phrase into seeds, each with the offset of its last character."""
        n_seeds = self.max_edits + 1
        boundaries = [len(self.wording) * i // n_seeds for i in range(n_seeds + 1)]
        return [
            (self.wording[start:end], end - 1) for start, end in pairwise(boundaries)
        ]

    def matches(
        self, text: str, candidate_starts: Iterable[int]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(edits, start, end)`` for the matches near the candidate start offsets."""
        covered = bytearray(len(text))
        verified = {self._verify(text, start) for start in candidate_starts} - {None}
        for edits, start, end in sorted(verified):
            if edits == 0 or not any(covered[start:end]):
                covered[start:end] = b"\1" * (end - start)
                yield edits, start, end

    def _verify(self, text: str, start: int) -> tuple[int, int, int] | None:
        end = start + len(self.wording)
        if start > 0 and text.startswith(f" {self.wording} ", start - 1):
            return 0, start, end
        margin = self.max_edits + 1
        for edits, pattern in self.patterns.items():
            if match := pattern.search(text, max(start - margin, 0), end + margin):
                return edits, match.start() + 1, match.end() - 1
        return None


class _LicenseScanner:
    """Scans for all notices using a single Aho-Corasick automaton over their seeds."""

    def __init__(self, notices: Sequence[LicenseNotice], error_rate: float):
        notices_by_seed = defaultdict(list)
        for compiled in (
            _CompiledNotice(notice, error_rate) for notice in dict.fromkeys(notices)
        ):
            for seed, offset in compiled.seeds():
                notices_by_seed[seed].append((compiled, offset))
        self.automaton = ahocorasick.Automaton()
        for seed, entries in notices_by_seed.items():
            self.automaton.add_word(seed, entries)
        self.automaton.make_automaton()

    def scan(self, raw_text: bytes) -> dict:
        """Return the word count and the matched notices for one text."""
        normalised = _normalise_text(raw_text)
        text = f" {normalised} "
        candidate_starts = defaultdict(set)
        for seed_end, entries in self.automaton.iter(text):
            for compiled, offset in entries:
                candidate_starts[compiled].add(seed_end - offset)
        matches = [
            (compiled, *match)
            for compiled, starts in candidate_starts.items()
            for match in compiled.matches(text, starts)
        ]
        return {
            "n_words": normalised.count(" ") + bool(normalised),
            "notices": _map_match_offsets(matches, text, raw_text) if matches else [],
        }


def _map_match_offsets(
    matches: list[tuple[_CompiledNotice, int, int, int]], text: str, raw_text: bytes
) -> list[dict]:
    """Convert matches in the normalised ``text`` to records with offsets into ``raw_text``."""

    def find_word_char_offsets(spaced_text: str) -> tuple[np.ndarray, np.ndarray]:
        return find_word_boundaries(spaced_text.encode("ascii", "replace"))

    word_starts, _ = find_word_char_offsets(text)
    raw_starts, raw_ends = find_word_char_offsets(
        raw_text.translate(ALPHANUMERIC_LOWER_TABLE).decode(errors="replace")
    )
    records = []
    for compiled, edits, start, end in matches:
        first_word, next_word = np.searchsorted(word_starts, (start, end))
        position = {
            "word": first_word,
            "start": raw_starts[first_word],
            "end": raw_ends[next_word - 1],
        }
        quality = {"edits": edits, "similarity": 1 - edits / len(compiled.wording)}
        records.append(compiled.notice._asdict() | position | quality)
    return sorted(
        records, key=lambda match: (match["start"], match["label"], match["phrase"])
    )
