"""Test passage and substring deduplication against a brute-force count of all windows."""

import random
from collections import defaultdict
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest

from gatetally.llm.recompression import (
    RecompressionSeeding,
    recompress,
    remove_repeated_passages,
)
from gatetally.llm.repeats import WINDOWS_PER_CHUNK, find_seeds
from gatetally.llm.suffix_index import (
    MinimizerSeeding,
    SuffixIndex,
    remove_byte_spans,
    remove_repeated_bytes,
)
from gatetally.llm.words import WHITESPACE_TABLE, hash_words
from tests.llm.brute_force import (
    assert_same_rows,
    mark_repeated_windows,
    mask_to_spans,
    split_words,
)
from tests.llm.support import (
    make_corpus_df,
    make_documents,
    generate_text,
    collect_checked_rows,
    with_edge_case_rows,
    words,
)


def generate_overlapping_texts(rng: random.Random) -> list[str]:
    """Generate overlapping excerpts, near-duplicates, runs, and periodic and two-symbol texts."""
    source = words(rng, 400)
    texts = []
    for _ in range(60):
        start = rng.randrange(300)
        excerpt = source[start : start + rng.randrange(1, 100)]
        if rng.random() < 0.5:
            excerpt[rng.randrange(len(excerpt))] = "Edited"
        tokens = words(rng, rng.randrange(40)) + excerpt + words(rng, rng.randrange(40))
        texts.append(rng.choice([" ", " ", " ", "\n", "\t "]).join(tokens))
    for size in (34, 35, 36):
        shared = generate_text(rng, size)
        texts += [f"A{size} {shared} B", f" C{size} {shared} D\n", f"r{size} " * size]
    for size in (399, 400, 401):
        shared = rng.randbytes(size).hex()[:size]
        texts += [f"<{shared}>", f"[{shared}]", "XYZ"[size % 3] * size]
    for period in (2, 3, 7, 20, 50):
        texts += [
            f"{generate_text(rng, 20)} "
            + f"{generate_text(rng, period)} " * (120 // period + 1)
        ]
    binary_tokens = [rng.choice("xxy") for _ in range(600)]
    return texts + [
        " ".join(binary_tokens[start : start + 260]) for start in (0, 30, 215, 340)
    ]


def brute_force_remove_passages(rows: list[dict], length: int) -> list[dict]:
    texts = [tuple(split_words(row["text"])) for row in rows]
    return [
        row
        | {
            "text": [word for word, removed in zip(text, mask) if not removed],
            "n_words": len(text),
        }
        | {"n_removed": sum(mask), "removed_spans": mask_to_spans(mask)}
        for row, text, mask in zip(rows, texts, mark_repeated_windows(texts, length))
    ]


def brute_force_remove_substrings(rows: list[dict], length: int) -> list[dict]:
    texts = [(row["text"] or "").encode() for row in rows]
    return [
        row
        | {
            "kept_bytes": bytes(
                byte for byte, removed in zip(text, mask) if not removed
            )
        }
        | {"n_removed": sum(mask), "removed_spans": mask_to_spans(mask)}
        for row, text, mask in zip(rows, texts, mark_repeated_windows(texts, length))
    ]


def test_word_hashes_are_equal_iff_words_are_equal():
    tokens = [
        b"a",
        b"a\0",
        b"\0a",
        b"12345678",
        b"123456789",
        b"12345678" * 2,
        b"x" * 999,
        b"a",
    ]
    hashes, bounds = hash_words(
        [b"", b"\n".join(tokens), b" \t", b"\x0c".join(tokens)], WHITESPACE_TABLE
    )
    assert bounds.tolist() == [0, 0, 8, 8, 16]
    assert len(set(hashes)) == len(set(zip(hashes, tokens * 2))) == 7
    assert hash_words([b" "], WHITESPACE_TABLE)[0].size == 0


@pytest.mark.parametrize("letters", [2, 3, 200])
@pytest.mark.parametrize(
    "seeding",
    [
        *map(RecompressionSeeding, (1, 9, 35, 80)),
        MinimizerSeeding(40, 3),
        MinimizerSeeding(60, 16),
    ],
    ids=repr,
)
def test_identical_windows_select_same_core_within_window_bounds(seeding, letters):
    rng = np.random.default_rng(letters)
    source = np.repeat(
        rng.integers(0, letters, 300), rng.choice([1] * 30 + [2, 50], 300)
    )
    text = np.concatenate(
        [source[start : start + 150] for start in rng.integers(0, 300, 60)]
    )
    data = (
        " ".join(map(str, text)).encode()
        if seeding.unit_bytes > 1
        else bytes(text.tolist())
    )
    units, _ = seeding.units([data])
    cores = seeding.cores(units)
    cores_by_window = defaultdict(set)
    for offset in range(len(units) - seeding.length + 1):
        core_idx = np.searchsorted(cores.since, offset, "right") - 1
        start, end = cores.start[core_idx] - offset, cores.end[core_idx] - offset
        assert 0 <= start < end <= seeding.length
        cores_by_window[units[offset : offset + seeding.length].tobytes()].add(
            (start, end, cores.name[core_idx].as_py())
        )
    assert len(cores_by_window) < len(units) - 1000
    assert {len(selected) for selected in cores_by_window.values()} == {1}


def test_recompression_shrinks_each_level_without_hash_collisions():
    units, _ = hash_words(
        [generate_text(random.Random(1), 5000).encode() + b" z" * 99], WHITESPACE_TABLE
    )
    levels = recompress(units, 5)
    phrases_by_hash = defaultdict(set)
    assert all(
        len(next_level.names) < 0.9 * len(level.names)
        for level, next_level in pairwise(levels)
    )
    for level in levels:
        for phrase_hash, (start, end) in zip(level.names, pairwise(level.edges)):
            phrases_by_hash[phrase_hash].add(units[start:end].tobytes())
    assert {len(phrases) for phrases in phrases_by_hash.values()} == {1}


@pytest.mark.parametrize("length", [35, 3])
def test_passage_dedup_matches_brute_force(spark, work, length):
    rows = with_edge_case_rows(
        make_documents(generate_overlapping_texts(random.Random(length)))
    )
    rows += rows[1:60:9] * 3
    actual = collect_checked_rows(
        remove_repeated_passages(make_corpus_df(work, rows, "n_removed"), length)
    )
    assert {row["text"] for row in actual if not row["n_removed"]} <= {
        row["text"] for row in rows
    }
    tokenized_rows = [row | {"text": split_words(row["text"])} for row in actual]
    assert_same_rows(tokenized_rows, brute_force_remove_passages(rows, length))


def test_passage_dedup_evaluates_udf_once_and_preserves_whitespace(spark, work):
    rows = make_documents(["Title\n\na b\tc  end.\n", "a\nb c", "  x  y a b c \n"])
    deduped_df = (
        remove_repeated_passages(make_corpus_df(work, rows), 3)
        .filter("n_words > 0")
        .orderBy("doc_id")
    )
    assert (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert [row["text"] for row in collect_checked_rows(deduped_df)] == [
        "Title\n\nend.\n",
        "",
        "  x  y",
    ]


@pytest.mark.parametrize(("length", "batches"), [(400, 4), (30, 1)])
def test_substring_dedup_matches_brute_force(spark, work, length, batches):
    rows = with_edge_case_rows(
        make_documents(generate_overlapping_texts(random.Random(length)))
    )
    actual = collect_checked_rows(
        remove_repeated_bytes(make_corpus_df(work, rows, "kept_bytes"), length, batches)
    )
    assert_same_rows(actual, brute_force_remove_substrings(rows, length))


@pytest.mark.parametrize(
    ("remove", "separator"),
    [(remove_repeated_bytes, ""), (remove_repeated_passages, " ")],
)
def test_finds_repeats_across_chunk_boundaries(spark, work, remove, separator):
    units = random.Random(2).randbytes(WINDOWS_PER_CHUNK // 2 + 2000).hex()
    start = WINDOWS_PER_CHUNK - 450
    end = WINDOWS_PER_CHUNK + 450
    texts = [separator.join(text) for text in (units, units[start:end], "z" * 300_000)]
    actual = collect_checked_rows(
        remove(make_corpus_df(work, make_documents(texts))).orderBy("doc_id")
    )
    spans = [[tuple(span.values()) for span in row["removed_spans"]] for row in actual]
    assert spans == [[(start, end)], [(0, 900)], [(0, 300_000)]]


@pytest.mark.parametrize(
    "seeding", [RecompressionSeeding(35), MinimizerSeeding(400, 64)], ids=repr
)
def test_seeds_are_sparse_even_in_periodic_text(spark, work, seeding):
    texts = [generate_text(random.Random(3), 20_000), "a " * 20_000, "a b c " * 7000]
    seeds_df = find_seeds(make_corpus_df(work, make_documents(texts)), seeding)
    counts = dict(seeds_df.groupBy("doc_no").count().collect())
    assert counts[0] < 2500 and counts[1] < 10 and counts[2] < 100


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
def test_empty_input_returns_no_rows(spark, work, remove):
    assert collect_checked_rows(remove(make_corpus_df(work, []))) == []


def test_suffix_index_merges_equal_size_levels_and_can_be_reopened(spark, work):
    rows = make_documents(generate_overlapping_texts(random.Random(4)))
    index, level_sizes = (
        SuffixIndex(spark, work.path("index"), length=100, shards=3),
        [],
    )
    for batch in range(5):
        index.add(make_corpus_df(work, rows[batch::5]))
        level_sizes.append([num_batches for num_batches, _ in index.levels()])
        if batch == 2:
            index = SuffixIndex(spark, work.path("index"))
    assert level_sizes == [[1], [2], [2, 1], [4], [4, 1]]
    # The reopened index must not delete the two levels written by the first instance.
    assert len(list(Path(work.path("index")).glob("level-*"))) == 4

    docs_df = make_corpus_df(work, rows)
    assert_same_rows(
        collect_checked_rows(remove_byte_spans(docs_df, index.spans(docs_df))),
        brute_force_remove_substrings(rows, 100),
    )

    (_, large_df), (_, small_df) = index.levels()
    joined_df = large_df.join(small_df.hint("merge"), "name", "left_semi")
    assert "Exchange" not in joined_df._jdf.queryExecution().executedPlan().toString()
    assert len(large_df.inputFiles()) == 3
    for file in large_df.inputFiles():
        entries = spark.read.parquet(file).collect()
        suffixes = [
            rows[entry.doc_no]["text"].encode()[entry.core_start :] for entry in entries
        ]
        assert suffixes == sorted(suffixes)
