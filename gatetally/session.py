"""Helpers for creating a Spark session and choosing partition counts."""

import math
from collections.abc import Mapping

from pyspark.sql import SparkSession

# Applied on top of the ``spark-submit`` config; resource sizing is left to the cluster.
_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Unlike the default INT96, this type has statistics, enabling data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the Python call site of every column slows down plan building in each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# For checkpoints on a local disk. Without Hadoop's native library, the default rename spawns
# several processes per checkpoint file, which takes a quarter of a small batch's run time.
LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session in the UTC time zone, with any additional Spark ``settings``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before any coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def clamp_partition_count(spark: SparkSession, target_count: float) -> int:
    """Round ``target_count`` up and clamp it between 1 and the shuffle partition count.

    Intended for streaming state and cached tables, which Spark does not coalesce at run time.
    """
    return max(1, min(math.ceil(target_count), get_shuffle_partitions(spark)))
