"""Hadoop file system helpers for operations that the DataFrame API does not provide."""

import posixpath
import uuid
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def generate_unique_name() -> str:
    """Generate a random name to avoid collisions between runs."""
    return uuid.uuid4().hex[:16]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a folder's contents."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """List the names of the entries that match a glob pattern, in ascending order."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or []]


def get_last_matching_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last name that matches a glob pattern, or ``None``."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().getName() if matches else None


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Atomically rename the staged file or folder ``draft`` to ``path``, which must not exist."""
    fs, target_path = _get_fs_and_path(spark, path)
    if fs.exists(target_path):
        raise FileExistsError(f"{path} exists already; is a second writer running?")
    if not fs.rename(_get_fs_and_path(spark, draft)[1], target_path):
        raise OSError(f"could not rename {draft} to {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> "OwnPath":
    """Create a small UTF-8 file atomically, so readers never see a partial write."""
    staging_path = f"{posixpath.dirname(path)}/_draft-{generate_unique_name()}"
    fs, hadoop_path = _get_fs_and_path(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    publish(spark, staging_path, path)
    return OwnPath(spark, path)


def unique_folder_path(spark: SparkSession, prefix: str) -> "OwnPath":
    """Return a path made of ``prefix`` and a unique suffix, without creating the folder."""
    return OwnPath(spark, prefix + generate_unique_name())


@dataclass(frozen=True)
class OwnPath:
    """A file or folder created by this process. The library never deletes any other path."""

    spark: SparkSession
    path: str

    def remove(self) -> None:
        """Delete the path recursively."""
        fs, hadoop_path = _get_fs_and_path(self.spark, self.path)
        fs.delete(hadoop_path, True)

    def remove_on_exit(self) -> None:
        """Mark the path for deletion when the application exits."""
        fs, hadoop_path = _get_fs_and_path(self.spark, self.path)
        fs.deleteOnExit(hadoop_path)
