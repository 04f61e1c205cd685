"""Security alerts on the clean topic."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gatetally.functions.times import utc_date
from gatetally.models import anomaly
from gatetally.operators.graph import build_user_device_edges
from gatetally.operators.joins import (
    HotKeys,
    CachedLookupTable,
    lookup_join,
    prune_lookup,
)
from gatetally.operators.logins import (
    read_login_archive,
    logins_from_archive,
    logins_from_clean,
    filter_has_user,
)
from gatetally.operators.windows import (
    DEVICES,
    LOGINS,
    USERS,
    CountConfig,
    WindowConfig,
    flatten_window,
    compute_window_stats,
)
from gatetally.settings import require_positive
from gatetally.sources.scratch import cached
from gatetally.sources.tables import AppendTable, Batch, VersionedTable, read_folder
from gatetally.sources.topics import POSITION_COLUMNS, for_each_batch
from gatetally.streaming.job import StreamJob

_USER_DEVICE_KEYS = ["user_id", "device_id"]


@dataclass(frozen=True, kw_only=True)
class AddressBurstAlerts(StreamJob):
    """Alert on each window in which ``min_users`` or more accounts log in from one IP address."""

    table_location: str
    min_users: int = 10
    window_duration: str = WindowConfig.duration
    slide_duration: str = WindowConfig.slide
    watermark_duration: str = WindowConfig.delay

    def __post_init__(self):
        super().__post_init__()
        require_positive("min_users", self.min_users)
        self._windowing()

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        logins = logins_from_clean(messages, ["ip", *_USER_DEVICE_KEYS]).filter(
            F.col("ip").isNotNull()
        )
        count_config = CountConfig((USERS, DEVICES, LOGINS), exact=True)
        counts = flatten_window(
            compute_window_stats(logins, self._windowing(), count_config, by="ip")
        )
        bursts = counts.filter(F.col(USERS) >= self.min_users)
        alerts = bursts.withColumnsRenamed({USERS: "users", DEVICES: "devices"})
        return alerts.writeStream.format("parquet").option("path", self.table_location)

    def alerts(self, spark: SparkSession) -> DataFrame:
        """Read the alerts written so far."""
        schema = (
            "window_start timestamp, window_end timestamp, ip string, "
            "users bigint, devices bigint, logins bigint"
        )
        return read_folder(spark, self.table_location, schema)

    def _windowing(self) -> WindowConfig:
        return WindowConfig(
            self.window_duration, self.slide_duration, self.watermark_duration
        )


@dataclass(frozen=True, kw_only=True)
class NewDeviceAlerts(StreamJob):
    """Write one alert for each new device of a user with login history.

    The history is built from the archive on the first run and stored at ``history_location``.
    It is loaded once at startup, and later user-device pairs are tracked in the checkpoint, so a
    batch scans neither the history files nor older alerts. Alerts are partitioned by the date they
    were raised. A late login can move ``first_login`` earlier, but never raises a duplicate alert.
    """

    archive_location: str
    history_location: str
    table_location: str

    def table(self, spark: SparkSession) -> VersionedTable:
        """Return the alerts table."""
        return VersionedTable(spark, self.table_location, partition_by="raised_on")

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        spark = messages.sparkSession
        known_pairs, known_users = self._history(spark)
        alerts_table = self.table(spark)
        alerts_table.create(
            "user_id string, device_id string, first_login timestamp, known_devices bigint, "
            "raised_on date"
        )

        def upsert_alerts(updates: DataFrame, batch: Batch) -> None:
            with cached(updates):
                pairs = prune_lookup(known_pairs.rows(), updates, _USER_DEVICE_KEYS)
                users = prune_lookup(known_users.rows(), updates, ["user_id"])
                new_pairs = updates.join(pairs, _USER_DEVICE_KEYS, "left_anti")
                alerts = lookup_join(
                    new_pairs, users, ["user_id"], hot=HotKeys.of(updates, "user_id")
                )
                alerts = alerts.select(
                    *_USER_DEVICE_KEYS, "first_login", "known_devices", "raised_on"
                )
                alerts_table.upsert(alerts, _upsert_user_devices, batch)

        logins = logins_from_clean(messages, _USER_DEVICE_KEYS).dropna(
            subset=_USER_DEVICE_KEYS
        )
        return for_each_batch(
            _get_first_seen_updates(logins), upsert_alerts
        ).outputMode("update")

    def _history(
        self, spark: SparkSession
    ) -> tuple[CachedLookupTable, CachedLookupTable]:
        pairs = VersionedTable(spark, f"{self.history_location}/pairs")
        users = VersionedTable(spark, f"{self.history_location}/users")
        if not users.exists():
            pairs.replace(
                build_user_device_edges(
                    read_login_archive(spark, self.archive_location)
                )
            )
            users.replace(
                pairs.read().groupBy("user_id").agg(F.count("*").alias("known_devices"))
            )
        return self.resident(pairs.read(), _USER_DEVICE_KEYS), self.resident(
            users.read(), ["user_id"]
        )


def _get_first_seen_updates(logins: DataFrame) -> DataFrame:
    """In update mode, emit the user-device pairs that are new or have an earlier first login."""
    return (
        logins.withColumn("batch_time", F.current_timestamp())
        .groupBy(*_USER_DEVICE_KEYS)
        .agg(
            F.min(F.struct("login_time", "batch_time")).alias("earliest"),
            F.min(F.struct("batch_time", "broker_time")).alias("first_seen"),
            F.max("batch_time").alias("this_batch"),
        )
        .filter("earliest.batch_time = this_batch")
        .select(
            *_USER_DEVICE_KEYS,
            F.col("earliest.login_time").alias("first_login"),
            utc_date(F.col("first_seen.broker_time")).alias("raised_on"),
        )
    )


def _upsert_user_devices(stored: DataFrame, changes: DataFrame) -> DataFrame:
    return stored.join(changes, _USER_DEVICE_KEYS, "left_anti").unionByName(changes)


@dataclass(frozen=True, kw_only=True)
class ScoreLogins(StreamJob):
    """Score each incoming login by how anomalous its hour, locale and device are for its account.

    The baseline is trained on the archive on the first run and stored at ``model_location``;
    point that to a new folder to retrain. It is loaded once at startup, not per batch.

    Attributes:
        alert_bits: The minimum score at which a login is flagged as ``unusual``.
    """

    archive_location: str
    model_location: str
    table_location: str
    alert_bits: float = anomaly.ALERT_THRESHOLD_BITS

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        spark = messages.sparkSession
        stored = self._habits(spark)
        values = self.resident(stored.values, anomaly.FEATURE_VALUE_KEY)
        accounts = self.resident(stored.accounts, ["user_id"])
        scores_table = AppendTable(spark, self.table_location)

        def score_batch(logins: DataFrame, batch: Batch) -> None:
            baseline = anomaly.BehaviourBaseline(values.rows(), accounts.rows())
            with cached(logins):
                scores_table.append(
                    anomaly.score_logins(logins, baseline, self.alert_bits), batch
                )

        logins = logins_from_clean(
            messages, ["user_id", "locale", "device_id"], keep=POSITION_COLUMNS
        )
        return for_each_batch(filter_has_user(logins), score_batch)

    def scores(self, spark: SparkSession) -> DataFrame:
        """Read the logins scored so far."""
        return AppendTable(spark, self.table_location).read(anomaly.SCORE_SCHEMA)

    def _habits(self, spark: SparkSession) -> anomaly.BehaviourBaseline:
        values = VersionedTable(
            spark, f"{self.model_location}/values", partition_by="trait"
        )
        accounts = VersionedTable(spark, f"{self.model_location}/accounts")
        if not accounts.exists():
            history = logins_from_archive(
                read_login_archive(spark, self.archive_location)
            )
            values.replace(anomaly.count_feature_values(history))
            accounts.replace(anomaly.summarise_accounts(values.read()))
        return anomaly.BehaviourBaseline(values.read(), accounts.read())
