"""Parquet tables with atomic, idempotent writes.

Overwriting a folder in place loses the table if the job fails mid-write, and Spark replays a
micro-batch to its sink after a crash. Both table classes write to a new folder, commit it with a
single rename, and skip batches that are already committed. Like Spark's own checkpoints, they
require a file system with atomic renames and a single writer per table.
"""

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gatetally.sources import files
from gatetally.sources.scratch import cached, materialize

_RETAINED_VERSION_FILES = 10


@dataclass(frozen=True)
class Batch:
    """Identifies a micro-batch across restarts. Batch numbers reset with each new checkpoint."""

    stream_id: str
    number: int

    def __str__(self) -> str:
        return f"{self.stream_id}_{self.number}"

    def follows(self, other: "Batch | None") -> bool:
        """Return whether this is a later batch of the same stream."""
        return (
            bool(other)
            and other.stream_id == self.stream_id
            and other.number < self.number
        )


def create_local_df(
    spark: SparkSession, rows: Sequence[dict], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame that has size statistics and needs no Python worker to read."""
    struct = _as_struct(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct)), struct
    )


def read_folder(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet folder, or return an empty DataFrame if it does not exist yet."""
    if not files.exists(spark, path):
        return create_local_df(spark, [], schema)
    return spark.read.schema(schema).parquet(path)


def get_partition_names(rows: DataFrame, column: Column | str) -> set[str]:
    """Return the distinct values of the partition ``column`` in ``rows``, as strings."""
    column = F.col(column) if isinstance(column, str) else column
    return {row[0] for row in rows.select(column.cast("string")).distinct().collect()}


def _as_struct(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _write_noop(rows: DataFrame) -> None:
    """Execute a replayed batch without writing it, so that the stream still commits its state."""
    rows.write.format("noop").mode("append").save()


class AppendTable:
    """An append-only Parquet table with one numbered subfolder per non-empty write.

    A writer lists the folder only on its first write, so batches stay fast as the table grows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._writes: int | None = None
        self._last_batch: Batch | None = None

    def writes(self) -> int:
        """Return the count of committed writes, which is also the next write number."""
        if self._writes is not None:
            return self._writes
        last_folder = files.get_last_matching_name(self.spark, f"{self.path}/write=*")
        return (
            int(last_folder.removeprefix("write=").split("_")[0]) + 1
            if last_folder
            else 0
        )

    def append(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Append ``rows``, unless ``batch`` is already committed."""
        write_id = batch or files.generate_unique_name()
        may_be_replay = batch and not batch.follows(self._last_batch)
        if may_be_replay and files.list_matching_names(
            self.spark, f"{self.path}/write=*_{write_id}"
        ):
            _write_noop(rows)
            return
        staging = files.unique_folder_path(self.spark, f"{self.path}/_draft-")
        if materialize(rows, staging.path).isEmpty():
            staging.remove()
            return
        write_no = self.writes()
        files.publish(
            self.spark, staging.path, f"{self.path}/write={write_no:010d}_{write_id}"
        )
        self._writes, self._last_batch = write_no + 1, batch

    def read(self, schema: StructType | str, first_write: int = 0) -> DataFrame:
        """Read all rows from ``first_write`` onwards. An unwritten table reads as empty."""
        if not first_write:
            return read_folder(self.spark, self.path, schema).drop("write")
        return self._read_writes(schema, "*", first_write)

    def read_batch(self, schema: StructType | str, batch: Batch) -> DataFrame:
        """Read the rows appended by one micro-batch."""
        return self._read_writes(schema, f"*_{batch}")

    def _read_writes(
        self, schema: StructType | str, pattern: str, first_write: int = 0
    ) -> DataFrame:
        names = files.list_matching_names(self.spark, f"{self.path}/write={pattern}")
        if paths := [
            f"{self.path}/{name}"
            for name in names
            if name >= f"write={first_write:010d}"
        ]:
            return self.spark.read.schema(schema).parquet(*paths)
        return create_local_df(self.spark, [], schema)


@dataclass
class _Version:
    number: int = 0
    schema: dict = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    last_batches: dict[str, int] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


class VersionedTable:
    """A table made up of the Parquet folders listed in its latest version file.

    Partitions are identified by their string value. Folders written by this instance are deleted
    once they are two versions out of date. Folders from earlier runs are never deleted;
    :meth:`unused_folders` lists them for cleanup.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self._data = f"{path}/data"
        self._own_writes: dict[str, files.OwnPath] = {}
        self._own_versions: list[files.OwnPath] = []

    def exists(self) -> bool:
        """Return whether the table has been created or written to."""
        return self._current().number > 0

    def notes(self) -> dict:
        """Return the metadata committed with the last write, such as the input position."""
        return self._current().notes

    def folders(self) -> list[str]:
        """Return the paths of the Parquet folders in the current version."""
        return [f"{self._data}/{folder}" for folder in self._current().folders]

    def has_taken(self, batch: Batch | None) -> bool:
        """Return whether ``batch`` is already committed."""
        if batch is None:
            return False
        return batch.number <= self._current().last_batches.get(batch.stream_id, -1)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current version, optionally pruned to ``partitions``."""
        version = self._current()
        if not version.number:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        schema = StructType.fromJson(version.schema)
        paths = [
            f"{self._data}/{folder}"
            for folder in version.folders
            if partitions is None or _parse_partition_value(folder) in partitions
        ]
        if not paths:
            return create_local_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self._data)
        return reader.parquet(*paths).select(*schema.names)

    def create(self, schema: StructType | str) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._commit(_Version(number=1, schema=_as_struct(schema).jsonValue()))

    def replace(self, rows: DataFrame, batch: Batch | None = None, **notes) -> None:
        """Overwrite the whole table with ``rows``."""
        self._write(rows, batch, notes, outdated=lambda partition: True)

    def replace_partitions(
        self,
        rows: DataFrame,
        outdated: Callable[[str], bool],
        batch: Batch | None = None,
        **notes,
    ) -> None:
        """Append ``rows`` and drop the existing partitions matching the ``outdated`` predicate."""
        self._write(rows, batch, notes, outdated)

    def append(self, rows: DataFrame, batch: Batch | None = None, **notes) -> None:
        """Append ``rows`` to the table."""
        self._write(rows, batch, notes, outdated=lambda partition: False)

    def upsert(
        self,
        changes: DataFrame,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
        batch: Batch | None = None,
    ) -> None:
        """Rewrite the partitions affected by ``changes`` as ``merge(stored, changes)``.

        Other partitions are neither read nor written. An empty table is replaced with ``changes``.
        """
        if not self.folders():
            self.replace(changes, batch)
            return
        with cached(changes):
            if affected := get_partition_names(changes, self.partition_by):
                merged = merge(self.read(affected), changes)
                self._write(
                    merged, batch, {}, outdated=lambda partition: partition in affected
                )

    def partitions(self) -> set[str]:
        """Return the non-empty partitions."""
        return {_parse_partition_value(folder) for folder in self._current().folders}

    def last_written_partitions(self) -> set[str]:
        """Return the partitions produced by the most recent write."""
        version = self._current()
        prefix = f"write={version.number:010d}_"
        return {
            _parse_partition_value(folder)
            for folder in version.folders
            if folder.startswith(prefix)
        }

    def unused_folders(self) -> list[str]:
        """List folders of superseded or failed writes. They are safe to delete when no job runs."""
        referenced = {folder.split("/")[0] for folder in self._current().folders}
        names = files.list_matching_names(self.spark, f"{self._data}/write=*")
        return [f"{self._data}/{name}" for name in names if name not in referenced]

    def discard_own_leftovers(self) -> None:
        """Immediately delete this instance's superseded folders, even if they are being read."""
        self._remove_own_writes_but(self._current().folders)

    def _remove_own_writes_but(self, retained: list[str]) -> None:
        for name in self._own_writes.keys() - {
            folder.split("/")[0] for folder in retained
        }:
            self._own_writes.pop(name).remove()

    def _current(self) -> _Version:
        name = files.get_last_matching_name(self.spark, f"{self.path}/versions/*.json")
        if name is None:
            return _Version()
        return _Version(
            **json.loads(files.read_text(self.spark, f"{self.path}/versions/{name}"))
        )

    def _commit(self, version: _Version) -> None:
        path = f"{self.path}/versions/{version.number:010d}.json"
        self._own_versions.append(
            files.create_text(self.spark, path, json.dumps(asdict(version)))
        )
        if len(self._own_versions) > _RETAINED_VERSION_FILES:
            self._own_versions.pop(0).remove()

    def _write(
        self,
        rows: DataFrame,
        batch: Batch | None,
        notes: dict,
        outdated: Callable[[str], bool],
    ) -> None:
        if self.has_taken(batch):
            _write_noop(rows)
            return
        current = self._current()
        retained = [
            folder
            for folder in current.folders
            if not outdated(_parse_partition_value(folder))
        ]
        new_version = _Version(
            number=current.number + 1,
            schema=rows.schema.jsonValue(),
            folders=retained + self._write_folders(rows, current.number + 1),
            last_batches=current.last_batches
            | ({batch.stream_id: batch.number} if batch else {}),
            notes=notes,
        )
        self._commit(new_version)
        self._remove_own_writes_but(current.folders + new_version.folders)

    def _write_folders(self, rows: DataFrame, version_no: int) -> list[str]:
        target = files.unique_folder_path(
            self.spark, f"{self._data}/write={version_no:010d}_"
        )
        name = target.path.rpartition("/")[2]
        self._own_writes[name] = target
        if self.partition_by is None:
            rows.write.parquet(target.path)
            return [name]
        write_partitioned(rows, target.path, self.partition_by)
        partitions = files.list_matching_names(
            self.spark, f"{target.path}/{self.partition_by}=*"
        )
        return [f"{name}/{partition}" for partition in partitions]


def write_partitioned(
    rows: DataFrame,
    path: str,
    column: str,
    sort_by: Sequence[str] = (),
    append: bool = False,
) -> None:
    """Write Parquet partitioned by ``column`` to a new folder, or ``append`` to an existing one.

    Rebalancing compacts each partition into a few large files and splits skewed partitions.
    """
    rebalanced = rows.hint("rebalance", F.col(column)).sortWithinPartitions(
        column, *sort_by
    )
    rebalanced.write.partitionBy(column).parquet(
        path, mode="append" if append else None
    )
