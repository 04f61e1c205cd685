"""Tests for Kafka topics, using a file-backed fake of Spark's Kafka connector."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import datasource

from gatetally import schemas
from gatetally.sources.topics import ENVELOPE, FolderTopic, KafkaTopic, open_topic
from gatetally.streaming.cleaning import CleanLogins
from gatetally.streaming.job import stopping
from tests.support import collect_sorted_tuples

SERVER = "broker.example:9092"


def stand_in(output_dir: str):
    """Return a fake Kafka data source, defined locally so Spark pickles its classes by value."""
    record = (b"k", b'{"device_type":" WEB "}', "raw", 2, 7, None, 0)

    def append_rows(rows):
        with open(f"{output_dir}/written", "a") as file:
            file.writelines(
                f"{bytes(r.key).decode()} {bytes(r.value).decode()}" for r in rows
            )
        return datasource.WriterCommitMessage()

    class Reader(datasource.DataSourceReader):
        def read(self, partition):
            yield record

    class StreamReader(datasource.SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            return iter([record][start["next"] :]), {"next": 1}

        def readBetweenOffsets(self, start, end):
            return iter([record][start["next"] : end["next"]])

    class Writer(datasource.DataSourceWriter):
        def write(self, rows):
            return append_rows(rows)

    class StreamWriter(datasource.DataSourceStreamWriter):
        def write(self, rows):
            return append_rows(rows)

    class FakeKafkaDataSource(datasource.DataSource):
        @classmethod
        def name(cls):
            return "stand_in"

        def schema(self):
            return (
                "key binary, value binary, topic string, partition int, offset bigint, "
                "timestamp timestamp, timestampType int"
            )

        def noting(self, role, result):
            Path(output_dir, role).write_text(json.dumps(dict(self.options)))
            return result

        def reader(self, schema):
            return self.noting("source", Reader())

        def simpleStreamReader(self, schema):
            return self.noting("source", StreamReader())

        def writer(self, schema, overwrite):
            return self.noting("sink", Writer())

        def streamWriter(self, schema, overwrite):
            return self.noting("sink", StreamWriter())

    return FakeKafkaDataSource


@pytest.fixture
def session(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("gatetally.sources.topics.KAFKA_FORMAT", "stand_in")
    spark.dataSource.register(stand_in(str(tmp_path)))
    return spark


def options(tmp_path, role):
    return json.loads((tmp_path / role).read_text())


def test_job_reads_and_writes_kafka_with_configured_options(session, tmp_path):
    job = CleanLogins(
        bootstrap_server=SERVER,
        topic_in="raw",
        topic_out="clean",
        schema_location=schemas.RAW_LOGIN,
        checkpoint_location=str(tmp_path / "checkpoint"),
        max_per_batch=500,
        kafka_options={"minPartitions": "16"},
    )
    with stopping(job.start(session)) as query:
        query.processAllAvailable()

    assert (
        tmp_path / "written"
    ).read_text() == 'k {"key":"k","device_type":"web","locale":"UNK"}'
    common_options = {"kafka.bootstrap.servers": SERVER, "minpartitions": "16"}
    source_options = common_options | {
        "subscribe": "raw",
        "maxoffsetspertrigger": "500",
    }
    assert options(tmp_path, "source") == source_options
    assert (
        options(tmp_path, "sink").items()
        >= (common_options | {"topic": "clean"}).items()
    )


def test_batch_read_starts_at_earliest_offset_without_consumer_group(session, tmp_path):
    messages_df = KafkaTopic(SERVER, "raw").read(session)
    assert tuple(messages_df.columns) == ENVELOPE
    assert collect_sorted_tuples(
        messages_df, "partition_no", "msg_offset", "msg_key"
    ) == [(2, 7, b"k")]
    expected = {"subscribe": "raw", "startingoffsets": "earliest"}
    assert options(tmp_path, "source") == {"kafka.bootstrap.servers": SERVER} | expected

    KafkaTopic(SERVER, "copy").publish(messages_df)
    assert (tmp_path / "written").read_text() == 'k {"device_type":" WEB "}'


def test_backlog_sums_offset_lag_across_partitions():
    progress = SimpleNamespace(
        endOffset='{"raw":{"0":10,"1":20}}',
        latestOffset='{"raw":{"0":15,"1":20,"2":3}}',
    )
    assert KafkaTopic(SERVER, "raw").backlogs(None, None, [progress]) == [8]


@pytest.mark.parametrize(
    ("server", "name", "expected"),
    [
        ("a:9092,b:9092", "raw", KafkaTopic("a:9092,b:9092", "raw")),
        ("SASL_SSL://a:9093", "raw", KafkaTopic("SASL_SSL://a:9093", "raw")),
        ("hdfs://a:8020/topics/", "raw", FolderTopic("hdfs://a:8020/topics/raw")),
        ("a:9092", "/lake/raw", FolderTopic("/lake/raw")),
    ],
)
def test_open_topic_selects_kafka_or_folder_by_address(server, name, expected):
    assert open_topic(server, name) == expected
