"""Shuffle rows into shards reproducibly, using a Feistel permutation of the global row numbers.

The permutation needs no lookup table: the row count and the seed are enough to compute a row's
shard and slot, or the row at a given shard and slot.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatetally.llm.rows import (
    DOC_KEY,
    with_row_struct,
    key_columns,
    assign_row_numbers,
    restore,
)
from gatetally.llm.storage import materialise_table
from gatetally.llm.words import GOLDEN_GAMMA, mix64


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random permutation of ``range(size)``.

    A Feistel network permutes a domain with an even bit width, at most four times ``size``.
    Cycle walking reapplies it to out-of-range results until they are in range (Black and Rogaway,
    "Ciphers with Arbitrary Finite Domains", 2002).
    """

    size: int
    seed: int = 0
    passes: int = 8

    def forward(self, row_numbers: np.ndarray) -> np.ndarray:
        """Return the shuffled position of each row number."""
        return self._walk(row_numbers, self._keys())

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Return the row number at each shuffled position."""
        return self._walk(positions, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        seeds = mix64(np.full(self.passes, self.seed % 2**64, np.uint64))
        return mix64(
            seeds + np.arange(1, self.passes + 1, dtype=np.uint64) * GOLDEN_GAMMA
        )

    def _walk(self, numbers: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(numbers).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only numbers from 0 to {self.size - 1} are permuted")
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = (1 << half_bits) - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (mix64(right + key) & mask)
            values[pending] = (right << half_bits) | left
            pending = pending[values[pending] >= self.size]
        return values.view(np.int64)


def assign_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add ``row_no``, ``shard`` and ``slot``. Shard sizes differ by at most one row.

    Rows are numbered by ID (treating null as 0) and then by a hash of the text, so the result
    is independent of input order and partitioning. Row r gets the position
    p = ``FeistelPermutation(n_rows, seed).forward(r)``, which is slot p // n_shards of shard
    p % n_shards. Every row gets its own slot, including duplicates and rows without text.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    numbered_df, n_rows = assign_row_numbers(
        with_row_struct(docs, *key_columns()), *DOC_KEY
    )
    permutation = FeistelPermutation(n_rows, seed)

    @F.arrow_udf("bigint")
    def permute(row_no: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_no.to_numpy()))

    return restore(
        numbered_df.withColumn("position", permute("row_no")),
        "row_no",
        shard=(F.col("position") % n_shards).cast("int"),
        slot=F.expr(f"position div {n_shards}"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write Parquet partitioned by shard to the new directory ``path``, and read it back.

    Multiple tasks write each shard. Reading its files in name order yields the rows in slot order.
    """
    return materialise_table(sharded_df.orderBy("shard", "slot"), path, by="shard")
