"""Helpers for running a job once on a data folder, writing all output to scratch space."""

from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from gatetally import schemas
from gatetally.operators.logins import logins_from_archive
from gatetally.operators.windows import WindowConfig
from gatetally.session import LOCAL_CHECKPOINT_SETTINGS
from gatetally.sources import files
from gatetally.sources.datasets import read_archive, table_path
from gatetally.sources.replay import Replay
from gatetally.sources.scratch import create_scratch_folder
from gatetally.sources.topics import FolderTopic
from gatetally.streaming.carry_over import StatefulStreamJob
from gatetally.streaming.cleaning import CleanLogins
from gatetally.streaming.job import StreamJob
from gatetally.streaming.window_counts import PublishWindowCounts

# Arrival-time interval per batch, used when results depend on batch boundaries.
BATCH_INTERVAL = "10 minutes"

# How far a device's clock may be ahead of the broker's before its login is quarantined.
ALLOWED_CLOCK_LEAD = "1 minute"

# Session config key for these jobs' ``state_partitions``; defaults to one partition per core.
STATE_PARTITIONS = "spark.gatetally.statePartitions"

Job = TypeVar("Job", bound=StreamJob)


def read_archived_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the logins from a data folder's archive."""
    return logins_from_archive(read_archive(spark, data_dir))


class StoredRun:
    """Configures jobs to read from a data folder and write to a new scratch folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = files.qualify_path(spark, data_dir)
        self.folder = create_scratch_folder(spark)
        self._jobs = 0

    def input(self, name: str) -> str:
        """Return the path of an input table in the data folder."""
        return table_path(self.data_dir, name)

    def output(self, name: str) -> str:
        """Return an output path in the scratch folder."""
        return f"{self.folder}/{name}"

    def by_interval(self, name: str) -> Replay:
        """Create a replay of a stored topic with one batch per ``BATCH_INTERVAL`` of arrivals."""
        return Replay.by_interval(
            FolderTopic(self.input(name)).read(self.spark), BATCH_INTERVAL
        )

    def in_halves(self, name: str) -> Replay:
        """Create a replay of a stored topic, split at the midpoint of its arrival time range."""
        return Replay.in_halves(FolderTopic(self.input(name)).read(self.spark))

    def job(self, job_type: type[Job], topic_in: str, **settings) -> Job:
        """Create a streaming job with its own checkpoint location."""
        self._jobs += 1
        default_parallelism = str(self.spark.sparkContext.defaultParallelism)
        return job_type(
            bootstrap_server=self.output("topics"),
            topic_in=topic_in,
            checkpoint_location=self.output(f"checkpoints/{self._jobs}"),
            state_partitions=int(
                self.spark.conf.get(STATE_PARTITIONS, default_parallelism)
            ),
            spark_settings=(
                LOCAL_CHECKPOINT_SETTINGS if self.folder.startswith("file:") else {}
            ),
            **settings,
        )

    def results_of(
        self, job_type: type[StatefulStreamJob], name: str, **settings
    ) -> DataFrame:
        """Run a job on a stored topic as a single batch and return its results."""
        job = self.job(
            job_type, self.input(name), table_location=self.output("rows"), **settings
        )
        job.run_once(self.spark)
        return job.results(self.spark)

    def cleaning_job(self, topic_in: str, **settings) -> CleanLogins:
        """Create a job that cleans raw logins and publishes them to the ``clean`` topic."""
        base_settings = {"topic_out": "clean", "schema_location": schemas.RAW_LOGIN}
        return self.job(CleanLogins, topic_in, **base_settings, **settings)

    def window_job(
        self,
        topic_in: str,
        job_type: type[Job] = PublishWindowCounts,
        windowing: WindowConfig = WindowConfig(),
        **settings,
    ) -> Job:
        """Create a job that counts clean logins in the windows defined by ``windowing``."""
        return self.job(
            job_type,
            topic_in,
            schema_location=schemas.CLEAN_LOGIN,
            window_duration=windowing.duration,
            slide_duration=windowing.slide,
            watermark_duration=windowing.delay,
            **settings,
        )
