"""Helpers for document join keys, row numbering, and avoiding column name collisions."""

import uuid
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatetally.llm.storage import materialise_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
DOC_KEY = ["doc_no", "doc_hash"]
ROW_STRUCT_COLUMN = "row"

# ``monotonically_increasing_id`` stores the partition ID above a row counter of this many bits.
_COUNTER_BITS = 33


def key_columns(*extra_columns: str) -> list[Column]:
    """Build the two non-null ``DOC_KEY`` columns from the ID, text and ``extra_columns``.

    Results are joined back to documents on this key, so IDs may be null or duplicated.
    """
    extra_json = [F.to_json(F.struct(*extra_columns))] if extra_columns else []
    return [
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)).alias("doc_no"),
        F.xxhash64(F.col("doc_id").cast("bigint"), text_or_empty(), *extra_json).alias(
            "doc_hash"
        ),
    ]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit("")).alias("text")


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary").alias("text")


def with_row_struct(docs: DataFrame, *working_columns: Column | str) -> DataFrame:
    """Pack all input columns into ``ROW_STRUCT_COLUMN`` and select it with ``working_columns``."""
    return docs.select(F.struct("*").alias(ROW_STRUCT_COLUMN), *working_columns)


def restore(packed_df: DataFrame, *names: str, **results: Column) -> DataFrame:
    """Undo :func:`with_row_struct`, keeping the working columns ``names`` and adding ``results``."""
    results = {name: F.col(name) for name in names} | results
    aliases = {name: f"result_{uuid.uuid4().hex}" for name in results}
    return (
        packed_df.select(
            f"{ROW_STRUCT_COLUMN}.*",
            *(results[name].alias(aliases[name]) for name in results),
        )
        .withColumns({name: F.col(alias) for name, alias in aliases.items()})
        .drop(*aliases.values())
    )


def alias_extra_columns(docs: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Return ``docs`` with extra columns aliased, and a projection that restores the originals.

    This is for callers that use an operator's results but return only their input columns.
    """
    original_names = {
        name if name.lower() in DOCUMENT_COLUMNS else f"extra_{i}": name
        for i, name in enumerate(docs.columns)
    }
    return docs.toDF(*original_names), [
        F.col(alias).alias(name) for alias, name in original_names.items()
    ]


def assign_row_numbers(df: DataFrame, *order_by: Column | str) -> tuple[DataFrame, int]:
    """Return ``df`` with a consecutive, zero-based ``row_no`` by ``order_by``, and the row count.

    Rows are numbered within each partition after a distributed sort, and only one count per
    partition is collected. Ties are broken by input partition ID to spread them across tasks.
    """
    sorted_df = df.orderBy(*order_by, F.spark_partition_id())
    indexed_df = materialise_table(
        sorted_df.withColumn("row_no", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("row_no", _COUNTER_BITS).cast("int")
    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)),
    ]
    row_no = long_array(offsets)[partition_id] + F.col("row_no") % (1 << _COUNTER_BITS)
    return indexed_df.withColumn("row_no", row_no), offsets[-1]


def long_array(values: list[int]) -> Column:
    """Build a bigint array literal with a single JVM call, regardless of its length."""
    return F.expr(f"array({', '.join(map(str, values))})").cast("array<bigint>")
