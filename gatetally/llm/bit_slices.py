"""Exact top-k inner product search using a bit-sliced index.

For each block of quantised vectors, the index stores one bitmap per component and bit position,
with one bit per row. A query's scores for a block are a sum of shifted slices, computed for all
rows at once with bitwise adders (AND, OR and XOR). The sum is also bit-sliced, so the top rows are
selected by scanning from the most significant slice down, without decoding any other row's score
(Rinfret, O'Neil and O'Neil, "Bit-Sliced Index Arithmetic", 2001).

Tasks process one tile (an index block and a query batch) at a time, so neither the full index nor
the full query set has to fit in memory.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatetally.llm.storage import materialise_table, workspace
from gatetally.session import clamp_partition_count, get_shuffle_partitions

_INDEX_SCHEMA = "block bigint, ids array<bigint>, lowest array<bigint>, digits bigint, slices binary"
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)
# With fewer queries per batch, shuffling a block would cost about as much as searching it.
_MIN_BATCH_SIZE = 256


class BitSlicedComponent(NamedTuple):
    """One component's bitmaps for a block, least significant first, and their complements."""

    slices: list[int]
    inverted: list[int]


def quantise(vectors: DataFrame, scale: float = 1024) -> DataFrame:
    """Quantise each valid ``embedding`` as floor(scale * x), returning ``vec_id`` and ``values``.

    Drops null ids, null vectors, vectors with a null or non-finite component, and vectors whose
    scaled L2 norm exceeds 2^31, as their scores could overflow 64 bits. Rows are deduplicated by
    id, keeping the lexicographically smallest vector.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    return (
        vectors.filter(F.col("vec_id").isNotNull() & (squared_norm <= 2.0**62))
        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.min(F.transform(scaled, lambda x: F.floor(x))).alias("values"))
    )


def build_index(quantised: DataFrame, block_rows: int = 8192) -> DataFrame:
    """Build and materialise the index, with one row per block of about ``block_rows`` vectors.

    Each block holds its ``ids`` in ascending order, the per-component minimums (``lowest``), the
    bit ``slices`` of the offsets from those minimums, and their bit width (``digits``).
    """
    with workspace(quantised.sparkSession) as persist_result:
        rows = materialise_table(quantised)
        rows = rows.withColumn(
            "block", _hash_bucket(max(1, math.ceil(rows.count() / block_rows)))
        )
        return persist_result(
            rows.groupBy("block").applyInArrow(_build_index_block, _INDEX_SCHEMA)
        )


def search(
    index: DataFrame, queries: DataFrame, k: int = 10, block_queries: int = 8192
) -> DataFrame:
    """Find up to ``k`` rows with the highest inner product for each quantised query.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Ties go to the smaller id,
    and the row with the query's own id is excluded. Shorter vectors are treated as zero-padded.
    A task holds one block and up to about ``block_queries`` queries at a time.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark, queries = index.sparkSession, materialise_table(queries)
    n_blocks = (index.agg(F.max("block")).first()[0] or 0) + 1
    n_batches = choose_batch_count(
        queries.count(), n_blocks, get_shuffle_partitions(spark), block_queries
    )
    queries = queries.withColumn("batch", _hash_bucket(n_batches))
    # Tiles are small but CPU-bound, so set the partition count explicitly to prevent coalescing.
    n_partitions = clamp_partition_count(spark, n_blocks * n_batches)
    blocks, batches = (
        df.withColumn(column, _explode_range(n_copies)).repartition(
            n_partitions, "block", "batch"
        )
        for df, column, n_copies in (
            (index, "batch", n_batches),
            (queries, "block", n_blocks),
        )
    )
    tiles = blocks.groupBy("block", "batch").cogroup(batches.groupBy("block", "batch"))
    hits = tiles.applyInArrow(
        lambda block, batch: _search_tile(block, batch, k),
        "query_id bigint, vec_id bigint, score bigint",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def choose_batch_count(
    n_queries: int, n_blocks: int, tasks: int, block_queries: int
) -> int:
    """Return the number of batches to split the queries into.

    Each batch shuffles a full copy of the index, so use only as many as are needed to fit in task
    memory, or to give every task two tiles when the index has few blocks.
    """
    batches_for_parallelism = min(
        math.ceil(2 * tasks / n_blocks), math.ceil(n_queries / _MIN_BATCH_SIZE)
    )
    return max(1, math.ceil(n_queries / block_queries), batches_for_parallelism)


def _hash_bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), n_buckets)


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1)))


def _build_index_block(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("vec_id")
    vectors = rows["values"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    values = np.zeros((len(rows), max(lengths.max(), 1)), np.int64)
    values[np.arange(values.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    minimums = values.min(axis=0)
    offsets = np.pad(values - minimums, ((0, -len(rows) % 64), (0, 0))).T
    bit_width = max(int(offsets.max()).bit_length(), 1)
    slices = [
        np.packbits(offsets >> bit & 1, axis=1, bitorder="little")
        for bit in range(bit_width)
    ]
    return pa.table(
        {
            "block": rows["block"][:1],
            "ids": [rows["vec_id"].to_numpy()],
            "lowest": [minimums],
            "digits": [bit_width],
            "slices": [np.stack(slices, axis=1).tobytes()],
        }
    )


def _decode_components(block: dict) -> Iterator[BitSlicedComponent]:
    all_rows_mask = (1 << len(block["ids"])) - 1
    packed = np.frombuffer(block["slices"], np.uint8)
    for bitmaps in packed.reshape(len(block["lowest"]), block["digits"], -1):
        slices = [int.from_bytes(bitmap.tobytes(), "little") for bitmap in bitmaps]
        yield BitSlicedComponent(slices, [bitmap ^ all_rows_mask for bitmap in slices])


def _search_tile(blocks: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    hits = []
    for block in blocks.to_pylist():
        ids, components = block["ids"], list(_decode_components(block))
        row_by_id = {vec_id: row for row, vec_id in enumerate(ids)}
        for query_id, values in zip(queries["vec_id"].to_pylist(), queries["values"]):
            weights = values.as_py()
            sum_slices, bias = bit_sliced_weighted_sum(components, weights)
            # The bit-sliced sum differs from the true score by the same offset for the whole block.
            score_offset = (
                sum(
                    weight * minimum
                    for weight, minimum in zip(weights, block["lowest"])
                )
                - bias
            )
            self_mask = 1 << row_by_id[query_id] if query_id in row_by_id else 0
            for row in select_top_k_rows(
                sum_slices, ((1 << len(ids)) - 1) ^ self_mask, k
            ):
                score = score_offset + sum(
                    (bitmap >> row & 1) << bit for bit, bitmap in enumerate(sum_slices)
                )
                hits.append({"query_id": query_id, "vec_id": ids[row], "score": score})
    return pa.Table.from_pylist(hits, _HITS_SCHEMA)


def bit_sliced_weighted_sum(
    components: Sequence[BitSlicedComponent], weights: Sequence[int]
) -> tuple[list[int], int]:
    """Return the bit slices of each row's weighted sum and the constant bias to subtract from it.

    A component is subtracted by adding its inverted slices, which negates it up to a constant.
    """
    addends, bias = defaultdict(list), 0
    for (slices, inverted), weight in zip(components, weights):
        for shift, is_negative in _signed_digits(weight):
            for bit, bitmap in enumerate(inverted if is_negative else slices, shift):
                addends[bit].append(bitmap)
            if is_negative:
                bias += (2 ** len(slices) - 1) << shift

    sum_slices, carries = [], []
    while addends or carries:
        bitmaps = addends.pop(len(sum_slices), []) + carries
        carries = []
        partial_sum = bitmaps.pop() if len(bitmaps) % 2 else 0
        for a, b in zip(bitmaps[::2], bitmaps[1::2]):
            a_xor_b = a ^ b
            carries.append(a & b | partial_sum & a_xor_b)
            partial_sum ^= a_xor_b
        sum_slices.append(partial_sum)
    return sum_slices, bias


def _signed_digits(weight: int) -> Iterator[tuple[int, bool]]:
    """Decompose ``weight`` into the fewest signed powers of two, as ``(exponent, is_negative)``."""
    while weight:
        lowest_set_bit = weight & -weight
        is_negative = bool(weight & lowest_set_bit << 1)
        yield lowest_set_bit.bit_length() - 1, is_negative
        weight += lowest_set_bit if is_negative else -lowest_set_bit


def select_top_k_rows(sum_slices: list[int], candidates: int, k: int) -> list[int]:
    """Return the ``k`` rows in the ``candidates`` bitmap with the largest sums in ``sum_slices``.

    Rows still tied after the last slice have exactly equal sums, and ties are broken by lowest
    row index.
    """
    selected, tied = 0, candidates
    for bitmap in reversed(sum_slices):
        tied_with_bit_set = tied & bitmap
        if (selected | tied_with_bit_set).bit_count() > k:
            tied = tied_with_bit_set
        else:
            selected = selected | tied_with_bit_set
            tied = tied ^ tied_with_bit_set
    return [
        *_iter_set_bits(selected),
        *islice(_iter_set_bits(tied), k - selected.bit_count()),
    ]


def _iter_set_bits(bitmap: int) -> Iterator[int]:
    while bitmap:
        lowest_set_bit = bitmap & -bitmap
        yield lowest_set_bit.bit_length() - 1
        bitmap ^= lowest_set_bit
