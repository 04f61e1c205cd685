"""Pack sequences into batches under a token budget, using length buckets that minimise padding.

All sequences in a bucket are padded to the same length, so a trainer compiles only one shape per
bucket. The optimal lengths depend on the corpus and are found by dynamic programming over the
histogram of sequence lengths.
"""

from bisect import bisect_left
from collections.abc import Mapping
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatetally.llm.rows import long_array, assign_row_numbers
from gatetally.llm.storage import materialise_table
from gatetally.llm.tokens import Tokenizer, tokenize_documents, unpack_token_ids


def find_bucket_boundaries(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return at most ``n_buckets`` ascending bucket lengths that minimise total padding.

    ``histogram`` maps each length to its sequence count. Ties favour the shorter boundaries.
    """
    lengths = sorted(histogram)
    cum_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    # cost[end]: the minimum token count, including padding, for the ``end`` shortest lengths.
    cost = cum_counts * np.array([0, *lengths])
    backpointers = [np.zeros(len(cost), int)]
    for _ in range(1, min(n_buckets, len(lengths))):
        next_cost = cost.copy()
        best_start = np.zeros(len(cost), int)
        for end, length in enumerate(lengths, 1):
            candidate_costs = cost[:end] + (cum_counts[end] - cum_counts[:end]) * length
            best_start[end] = candidate_costs.argmin()
            next_cost[end] = candidate_costs[best_start[end]]
        cost = next_cost
        backpointers.append(best_start)

    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(lengths[end - 1])
        end = backpointers.pop()[end]
    return boundaries[::-1]


def pack_batches(
    docs: DataFrame,
    tokenizer: Tokenizer,
    max_length: int = 2048,
    n_buckets: int = 16,
    token_budget: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Return one row per token sequence with its batch assignment, dropping other input columns.

    A text over ``max_length`` tokens is split into several sequences, so no token is lost. A null
    or empty text yields only the end-of-text token. The output has ``doc_id``, ``piece_no``,
    ``n_tokens``, ``token_ids`` and ``padded_length``, plus ``bucket``, ``batch_id`` and ``slot``,
    which are numbered consecutively from 0. A batch holds as many padded sequences from one bucket
    as fit in ``token_budget``; only a bucket's last batch may have fewer. The order within a bucket
    is pseudo-random and independent of the input partitioning. Duplicate rows are shuffled
    independently, and each gets its own slot.
    """
    if n_buckets < 1 or not 1 <= max_length <= token_budget:
        raise ValueError(
            "there must be a bucket, and room in a batch for the longest sequence"
        )
    sequences = tokenize_documents(docs, tokenizer, max_length).withColumns(
        {
            "sequence_id": F.monotonically_increasing_id(),
            "content": F.xxhash64("tokens"),
        }
    )
    sequences = materialise_table(sequences)
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    boundaries = find_bucket_boundaries(histogram, n_buckets) or [max_length]

    bucket_sizes = [0] * len(boundaries)
    for length, count in histogram.items():
        bucket_sizes[bisect_left(boundaries, length)] += count
    capacities = [token_budget // length for length in boundaries]
    batch_counts = [
        -(-size // capacity) for size, capacity in zip(bucket_sizes, capacities)
    ]
    bucket_lookups = {
        "padded_length": boundaries,
        "capacity": capacities,
        "first_row": [0, *accumulate(bucket_sizes)],
        "first_batch": [0, *accumulate(batch_counts)],
    }

    # The first numbering distinguishes duplicate rows, and the second shuffles each bucket. Both are
    # distributed sorts of a few numbers per sequence, so no bucket is forced through a single task.
    numbered, _ = assign_row_numbers(
        sequences.drop("tokens"), "content", "doc_id", "piece_no"
    )
    bucket = F.size(
        F.filter(long_array(boundaries), lambda length: length < F.col("n_tokens"))
    )
    bucketed = numbered.select("sequence_id", "row_no", bucket.alias("bucket"))
    positions, _ = assign_row_numbers(
        bucketed, "bucket", F.xxhash64(F.lit(seed), "row_no"), "row_no"
    )
    positions = positions.withColumns(
        {
            name: long_array(values)[F.col("bucket")]
            for name, values in bucket_lookups.items()
        }
    )
    return sequences.join(positions.hint("shuffle_hash"), "sequence_id").select(
        "doc_id",
        "piece_no",
        "n_tokens",
        "bucket",
        F.col("padded_length").cast("int"),
        F.expr("first_batch + (row_no - first_row) div capacity").alias("batch_id"),
        F.expr("int((row_no - first_row) % capacity)").alias("slot"),
        unpack_token_ids(F.col("tokens"), tokenizer).alias("token_ids"),
    )


def build_padded_batches(packed: DataFrame, pad_id: int) -> DataFrame:
    """Return one row per batch: ``doc_ids``, ``lengths`` and padded ``input_ids`` in slot order."""
    padding = F.array_repeat(F.lit(pad_id), F.col("padded_length") - F.col("n_tokens"))
    row = F.struct(
        "slot", "doc_id", "n_tokens", F.concat("token_ids", padding).alias("ids")
    )
    return (
        packed.groupBy("batch_id", "padded_length")
        .agg(F.sort_array(F.collect_list(row)).alias("rows"))
        .selectExpr(
            "batch_id",
            "padded_length",
            "rows.doc_id as doc_ids",
            "rows.n_tokens as lengths",
            "rows.ids as input_ids",
        )
    )
