"""Test the Feistel permutation and verify shards by reading back the written files."""

from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from gatetally.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.brute_force import assert_same_rows
from tests.llm.support import (
    make_corpus_df,
    make_documents,
    collect_checked_rows,
    with_edge_case_rows,
)


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 65_537])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, seed=-3)
    indices = np.arange(size)
    positions = permutation.forward(indices)
    assert np.array_equal(np.sort(positions), indices)
    assert np.array_equal(permutation.backward(positions), indices)


def test_permutation_shuffles_large_domain_by_seed_and_checks_bounds():
    indices = np.arange(10_000)
    positions_a, positions_b = (
        FeistelPermutation(10**12, seed).forward(indices) for seed in (0, 1)
    )
    correlations = np.corrcoef(
        [indices, positions_a, positions_b, np.roll(positions_a, 1)]
    )
    assert np.abs(correlations - np.eye(4)).max() < 0.04
    assert positions_a.mean() == pytest.approx(5e11, rel=0.03)
    with pytest.raises(ValueError):
        FeistelPermutation(5).forward([5])


def test_shard_assignment_is_deterministic_and_balanced(spark, work):
    rows = with_edge_case_rows(make_documents(["x" * 2_000_000, *map(str, range(300))]))
    rows += [rows[7]] * 100
    docs_df = make_corpus_df(work, rows, "shard", "row_no")
    actual = collect_checked_rows(
        write_shards(assign_shards(docs_df, 7, seed=5), work.path("shards"))
    )
    assert_same_rows(actual, rows)

    positions = [row["slot"] * 7 + row["shard"] for row in actual]
    assert sorted(positions) == list(range(len(rows)))
    row_numbers = FeistelPermutation(len(rows), seed=5).backward(positions)
    assert row_numbers.tolist() == [row["row_no"] for row in actual]
    doc_ids = [
        row["doc_id"] or 0 for row in sorted(actual, key=lambda row: row["row_no"])
    ]
    assert doc_ids == sorted(doc_ids)
    assert_same_rows(
        collect_checked_rows(assign_shards(docs_df.repartition(5), 7, seed=5)), actual
    )

    for shard, size in Counter(row["shard"] for row in actual).items():
        files = sorted(Path(work.path("shards"), f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(size))


def test_empty_input_produces_no_shards(spark, work):
    assert (
        collect_checked_rows(
            write_shards(
                assign_shards(make_corpus_df(work, []), 3), work.path("shards")
            )
        )
        == []
    )
