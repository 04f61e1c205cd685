"""Scratch space in the cluster's shared checkpoint folder."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from gatetally.sources import files

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset. On a cluster, a machine's own temporary folder would
    be invisible to the other machines and lost with its executor.
    """
    configured_folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder := configured_folder or spark.sparkContext.getCheckpointDir():
        return folder
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder, deleted when its ``scratch_scope`` or the application ends; return its URI."""
    folder = files.unique_folder_path(spark, f"{get_shared_folder(spark)}/gatetally-")
    files.make_folder(spark, folder.path)
    if scope := _scope.get():
        scope.callback(folder.remove)
    else:
        folder.remove_on_exit()
    return files.qualify_path(spark, folder.path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in the ``with`` block on exit. Intended for repeated work."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to a new Parquet table, in scratch space by default, and read it back.

    This truncates the lineage in a way that survives executor loss, and lets Spark plan later
    joins from the table's actual size instead of an estimate.
    """
    spark = rows.sparkSession
    path = path or f"{create_scratch_folder(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Keep ``rows`` cached for the actions inside the ``with`` block."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
