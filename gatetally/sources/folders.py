"""Plain Parquet tables with partition overwrite, for data that external consumers read directly."""

import json
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gatetally.sources import files
from gatetally.sources.tables import create_local_df, write_partitioned


class FolderTable:
    """A table with Hive-style partitioning on ``partition_by``, readable by any Parquet reader.

    New partitions are staged outside the table, under ``PATH-withdrawn``, and then swapped with
    the old ones by renaming. An interrupted swap is completed on the next use. Replaced partitions
    written by this instance are deleted; all others are retained under ``PATH-withdrawn``, hidden
    from the table's readers, and :meth:`unused_folders` lists them for cleanup.
    Other contents of the table folder are not modified.

    Attributes:
        schema: The schema to use when the table is empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str,
        schema: StructType | str,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by
        self.schema = schema
        self._aside = f"{self.path}-withdrawn"
        self._own_partitions: dict[str, files.OwnPath] = {}
        if files.exists(spark, f"{self.path}/_spark_metadata"):
            raise ValueError(
                f"{path} belongs to a streaming job; use a compacted copy of it"
            )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, optionally restricted to ``partitions``."""
        self._exchange()
        selected = [
            p
            for p in self._partitions(self.path)
            if partitions is None or p in partitions
        ]
        if not selected:
            return create_local_df(self.spark, [], self.schema)
        reader = self.spark.read.option("basePath", self.path)
        return reader.parquet(
            *(self._folder(self.path, partition) for partition in selected)
        )

    def replace_partitions(
        self, rows: DataFrame, outdated: Callable[[str], bool]
    ) -> None:
        """Overwrite the partitions present in ``rows`` and drop any others matching ``outdated``."""
        self._replace(
            lambda path: write_partitioned(rows, path, self.partition_by), outdated
        )

    def replace_whole(self, rows: DataFrame, partition: str) -> None:
        """Overwrite a single partition with ``rows``, even if ``rows`` is empty."""
        self._replace(
            lambda path: rows.write.parquet(self._folder(path, partition)),
            lambda _: False,
        )

    def discard_own_leftovers(self) -> None:
        """Do nothing: partitions written by this instance are deleted when they are replaced."""

    def unused_folders(self) -> list[str]:
        """List folders with replaced or uncommitted data, safe to delete while no job is running."""
        self._exchange()
        names = files.list_matching_names(self.spark, f"{self._aside}/*")
        folders = (f"{self._aside}/{name}" for name in names)
        data_glob = f"*/{{{self.partition_by}=*,_temporary}}"
        return [
            f
            for f in folders
            if files.list_matching_names(self.spark, f"{f}/{data_glob}")
        ]

    def _folder(self, parent: str, partition: str) -> str:
        return f"{parent}/{self.partition_by}={partition}"

    def _partitions(self, parent: str) -> list[str]:
        names = files.list_matching_names(self.spark, self._folder(parent, "*"))
        return [name.partition("=")[2] for name in names]

    def _replace(
        self, write_fn: Callable[[str], None], outdated: Callable[[str], bool]
    ) -> None:
        self._exchange()
        staging_path = files.unique_folder_path(
            self.spark, f"{self._aside}/draft-"
        ).path
        write_fn(f"{staging_path}/new")
        staged = self._partitions(f"{staging_path}/new")
        to_drop = [
            p for p in self._partitions(self.path) if outdated(p) and p not in staged
        ]
        files.create_text(
            self.spark, f"{staging_path}/emptied.json", json.dumps(to_drop)
        )
        files.publish(self.spark, staging_path, f"{self._aside}/pending")
        self._exchange()
        for partition in staged:
            partition_path = self._folder(self.path, partition)
            self._own_partitions[partition] = files.OwnPath(self.spark, partition_path)

    def _exchange(self) -> None:
        pending = f"{self._aside}/pending"
        if not files.exists(self.spark, pending):
            return
        staged = self._partitions(f"{pending}/new")
        to_drop = json.loads(files.read_text(self.spark, f"{pending}/emptied.json"))
        for parent in (self.path, f"{pending}/old"):
            files.make_folder(self.spark, parent)
        for partition in (*staged, *to_drop):
            partition_path = self._folder(self.path, partition)
            if owned_path := self._own_partitions.pop(partition, None):
                owned_path.remove()
            elif files.exists(self.spark, partition_path):
                files.publish(
                    self.spark,
                    partition_path,
                    self._folder(f"{pending}/old", partition),
                )
            if partition in staged:
                files.publish(
                    self.spark,
                    self._folder(f"{pending}/new", partition),
                    partition_path,
                )
        files.publish(
            self.spark,
            pending,
            f"{self._aside}/exchange-{files.generate_unique_name()}",
        )
