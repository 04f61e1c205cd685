"""Tests for table and scratch storage under failed, retried and overwriting writes."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from gatetally.sources import files
from gatetally.sources.folders import FolderTable
from gatetally.sources.scratch import materialize, scratch_scope, get_shared_folder
from gatetally.sources.tables import AppendTable, Batch, VersionedTable


def collect_ids(df):
    return sorted(row["id"] for row in df.collect())


def make_failing_df(spark):
    return spark.range(0, 4, numPartitions=2).filter(
        F.assert_true(F.col("id") < 3).isNull()
    )


def test_batch_append_is_idempotent_per_stream(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"))
    assert collect_ids(table.read("id bigint")) == []
    for row_id, stream in enumerate(["first", "first", "second"]):
        table.append(spark.range(row_id, row_id + 1), Batch(stream, 0))
    assert collect_ids(table.read("id bigint")) == [0, 2]


def test_empty_batch_leaves_no_files(spark, tmp_path):
    AppendTable(spark, str(tmp_path)).append(spark.range(0), Batch("stream", 0))
    assert not list(tmp_path.iterdir())


def test_failed_append_commits_no_rows_and_can_be_retried(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    with pytest.raises(Exception, match="is not true"):
        table.append(make_failing_df(spark), Batch("stream", 0))
    assert collect_ids(table.read("id bigint")) == []
    table.append(spark.range(2), Batch("stream", 0))
    assert collect_ids(table.read("id bigint")) == [0, 1]


def test_failed_replace_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(7, 8), position=1)
    with pytest.raises(Exception, match="is not true"):
        table.replace(make_failing_df(spark), position=2)
    assert (collect_ids(table.read()), table.notes()) == ([7], {"position": 1})


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    def make_range_df(*bounds):
        return spark.range(*bounds).withColumn("parity", F.col("id") % 2)

    table = VersionedTable(spark, str(tmp_path), partition_by="parity")
    table.replace(make_range_df(4))
    odd_partition_files = table.read({"1"}).inputFiles()
    for row_id, batch_id in [(4, 0), (4, 0), (6, 1), (8, 2)]:
        table.upsert(
            make_range_df(row_id, row_id + 1),
            lambda a, b: a.union(b),
            Batch("stream", batch_id),
        )
    assert collect_ids(table.read()) == [0, 1, 2, 3, 4, 6, 8]
    assert table.read({"1"}).inputFiles() == odd_partition_files


def test_cleanup_deletes_only_files_written_by_same_instance(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not the table's")
    VersionedTable(spark, str(tmp_path)).replace(spark.range(1))
    [previous_run_dir] = (tmp_path / "data").iterdir()

    table = VersionedTable(spark, str(tmp_path))
    for row_count in (2, 3, 4):
        previous_version_df = table.read()
        table.replace(spark.range(row_count))
    assert collect_ids(previous_version_df) == [0, 1, 2]
    assert len(list((tmp_path / "data").iterdir())) == 3
    assert str(previous_run_dir) in table.unused_folders()
    assert (tmp_path / "notes.txt").exists()


def test_interrupted_partition_swap_is_rolled_forward(spark, tmp_path, monkeypatch):
    def open_table():
        return FolderTable(
            spark, str(tmp_path / "table"), "rest", "id bigint, rest int"
        )

    def make_range_df(*bounds):
        return spark.range(*bounds).withColumn("rest", F.col("id") % 3)

    def failing_publish(session, staging_path, path):
        if path.endswith("table/rest=1"):
            raise OSError("the job died here")
        original_publish(session, staging_path, path)

    open_table().replace_partitions(make_range_df(6), lambda partition_value: True)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        original_publish = files.publish
        patch.setattr(files, "publish", failing_publish)
        open_table().replace_partitions(
            make_range_df(6, 8), lambda partition_value: True
        )
    assert collect_ids(open_table().read()) == [6, 7]
    [unused_dir] = open_table().unused_folders()
    assert collect_ids(spark.read.parquet(f"{unused_dir}/old")) == list(range(6))


def test_materialize_writes_to_shared_folder(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    materialized_df = materialize(session.range(3))
    assert collect_ids(materialized_df) == [0, 1, 2]
    assert all(
        file.startswith(tmp_path.as_uri()) for file in materialized_df.inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def data_file_exists(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    with scratch_scope():
        scoped_df = materialize(spark.range(1))
        assert data_file_exists(scoped_df)
    unscoped_df = materialize(spark.range(1))
    with scratch_scope():
        assert not data_file_exists(scoped_df)
    assert data_file_exists(unscoped_df)


def session_without_shared_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=context)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_shared_folder(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session_without_shared_folder(master))


def test_local_session_falls_back_to_temp_folder():
    folder = get_shared_folder(session_without_shared_folder("local[2]"))
    assert Path(folder.removeprefix("file://")).is_dir()
