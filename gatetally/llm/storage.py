"""Intermediate tables for the corpus operators, stored in the shared checkpoint directory.

Every step is materialised, so losing an executor only recomputes part of one step. Tables and
shuffle files are comparable in size to the corpus, so they are deleted once no longer needed.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gatetally.sources.scratch import create_scratch_folder, scratch_scope

COMPRESSION = "zstd"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when an action finishes rather than on garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialise_table(
    df: DataFrame, path: str | None = None, by: str | None = None
) -> DataFrame:
    """Write ``df`` to a new Parquet table, optionally partitioned on ``by``, and read it back."""
    spark = df.sparkSession
    path = path or f"{create_scratch_folder(spark)}/rows"
    with releasing_shuffles(spark):
        df.write.parquet(path, partitionBy=by, compression=COMPRESSION)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the block's scratch tables on exit, except one result saved by the yielded function."""
    result_path = f"{create_scratch_folder(spark)}/rows"
    with scratch_scope():
        yield lambda df: materialise_table(df, result_path)
