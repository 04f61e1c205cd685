"""Test the bit-sliced search against brute-force dot products."""

import math
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gatetally.llm.bit_slices import choose_batch_count, build_index, quantise, search
from tests.llm.support import stored

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
    | dict.fromkeys(
        ["values", "block", "batch", "score", "rank", "query_id"], pa.string()
    )
)
INVALID_EMBEDDINGS = [
    None,
    [1.0, None],
    [math.nan, 0.0],
    [math.inf],
    [-math.inf, 1.0],
    [1e30],
]


def collect_neighbours(work, rows, k, block_rows=8192, block_queries=256):
    vectors = quantise(
        stored(work, [{"vec_id": i, "embedding": v} for i, v in rows], SCHEMA)
    )
    index = build_index(vectors, block_rows)
    neighbours = search(
        index, vectors.filter(F.col("vec_id") % 20 == 0), k, block_queries
    )
    return sorted(map(tuple, neighbours.collect()))


def brute_force_neighbours(rows, k):
    vectors = {
        vec_id: [math.floor(1024 * x) for x in vector] for vec_id, vector in rows
    }
    hits = []
    for query_id in sorted(vec_id for vec_id in vectors if vec_id % 20 == 0):
        scores = {
            i: sum(a * b for a, b in zip(vectors[query_id], v))
            for i, v in vectors.items()
        }
        top_k = sorted(scores.keys() - {query_id}, key=lambda i: (-scores[i], i))[:k]
        hits += [(query_id, rank, i, scores[i]) for rank, i in enumerate(top_k, 1)]
    return hits


@pytest.mark.parametrize("blocks", [(), (70, 8)], ids=["whole", "in blocks"])
def test_search_is_exact_with_ties_and_edge_case_vectors(spark, work, blocks):
    rng = random.Random(1)
    vectors = [[rng.gauss(0, 0.3) for _ in range(12)] for _ in range(600)]
    vectors[::3] = [vectors[0]] * 200
    vectors[20:140:20] = [
        [],
        [0.0] * 12,
        [-1e-9],
        [2e6, -5e5],
        [0.5] * 30,
        [-0.25] * 12,
    ]
    rows = list(enumerate(vectors, -100))
    ignored = [
        *zip(range(1000, 2000, 20), INVALID_EMBEDDINGS),
        (None, vectors[1]),
        rows[0],
        (0, [9.0]),
    ]
    assert collect_neighbours(
        work, rows + ignored, 10, *blocks
    ) == brute_force_neighbours(rows, 10)


def test_returns_all_neighbours_when_fewer_than_k(spark, work):
    rows = [(0, [1.0]), (1, [-1.0]), (2, [-1.0])]
    assert collect_neighbours(work, rows, 10) == [
        (0, 1, 1, -(2**20)),
        (0, 2, 2, -(2**20)),
    ]


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0])], [(1, [1.0])]], ids=["empty", "alone", "no query"]
)
def test_returns_no_rows_without_queries_or_candidates(spark, work, rows):
    assert collect_neighbours(work, rows, 10) == []


def test_index_is_replicated_only_as_needed_for_memory_or_parallelism():
    assert (
        choose_batch_count(100_000, n_blocks=50_000, tasks=4000, block_queries=8192)
        == 13
    )
    assert (
        choose_batch_count(100_000, n_blocks=100, tasks=4000, block_queries=8192) == 80
    )
    assert choose_batch_count(300, n_blocks=1, tasks=4000, block_queries=8192) == 2
    assert choose_batch_count(0, n_blocks=1, tasks=4000, block_queries=8192) == 1
