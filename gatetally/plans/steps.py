"""Plans that run each pipeline step in isolation to inspect its output on a stored topic."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatetally import schemas
from gatetally.operators import codec
from gatetally.operators.logins import (
    TEXT_FIELDS,
    apply_cleaning_rules,
    clean_archive,
    logins_from_clean,
    deduplicate_messages,
)
from gatetally.operators.stats_feed import (
    COUNT_COLUMNS,
    parse_stats_records,
    with_message_key,
)
from gatetally.operators.windows import (
    DEVICES,
    USERS,
    CountConfig,
    assign_windows,
    flatten_window,
    compute_window_stats,
)
from gatetally.plans import sql_inputs as sql
from gatetally.plans.stored_run import StoredRun, read_archived_logins
from gatetally.sources.datasets import (
    CLEAN_TOPIC,
    RAW_TOPIC,
    STATS_TOPIC,
    read_archive,
    read_messages,
)
from gatetally.sources.tables import read_folder
from gatetally.sources.topics import (
    ARRIVAL_ORDER,
    POSITION_COLUMNS,
    FolderTopic,
    Subscription,
)
from gatetally.streaming.dashboard import DecodeStatsFeed


def topic_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw topic message as text without advancing any consumer offsets."""
    return codec.decode_for_display(read_messages(spark, data_dir, RAW_TOPIC))


TOPIC_REPLAY_SQL = f"""
WITH {sql.messages_cte("login_messages")}
SELECT topic, partition_no, msg_offset, try(decode(msg_key)) AS key_text, text AS value_text,
    octet_length(msg_value) AS value_bytes, doc IS NOT NULL AS is_object
FROM messages
"""


def topic_stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe to the raw topic and return its messages as typed rows, before any cleaning."""
    run = StoredRun(spark, data_dir)
    subscription = Subscription(run.output("checkpoint"))
    messages = FolderTopic(run.input(RAW_TOPIC)).follow(spark, subscription)
    decoded = codec.decode(
        messages, schemas.load_schema(schemas.RAW_LOGIN), keep=POSITION_COLUMNS
    )
    writer = decoded.writeStream.option(
        "checkpointLocation", subscription.checkpoint_location
    )
    writer.trigger(availableNow=True).start(
        run.output("rows"), "parquet"
    ).awaitTermination()
    return read_folder(spark, run.output("rows"), decoded.schema)


TOPIC_STREAM_SOURCE_SQL = f"""
WITH {sql.RAW_LOGINS}
SELECT partition_no, msg_offset, decode(msg_key) AS key, user_id, app_version, device_type, ip,
    locale, device_id, seconds AS timestamp
FROM raw
"""


def topic_stream_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job on the raw topic and return its serialized output messages as text."""
    run = StoredRun(spark, data_dir)
    job = run.cleaning_job(run.input(RAW_TOPIC))
    job.run_once(spark)
    return codec.decode_for_display(job.topic(job.topic_out).read(spark)).select(
        "key_text", "value_text"
    )


def _clean_message_sql(key: str) -> str:
    return f"""{key} AS key_text,
    json_merge_patch('{{}}', json_object(
        'key', {key}, 'user_id', user_id, 'app_version', app_version,
        'device_type', device_type, 'ip', ip, 'locale', locale, 'device_id', device_id,
        'timestamp', strftime(make_timestamp(t), '%Y-%m-%dT%H:%M:%S.000Z')))::VARCHAR AS value_text
    """


TOPIC_STREAM_SINK_SQL = f"""
WITH {sql.RAW_LOGINS}
SELECT {_clean_message_sql("decode(msg_key)")} FROM cleaned
"""


def envelope_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stats topic's keys and values as text, without transport metadata."""
    messages = read_messages(spark, data_dir, STATS_TOPIC)
    return codec.decode_for_display(messages).select("key_text", "value_text")


ENVELOPE_DECODE_SQL = """
SELECT try(decode(msg_key)) AS key_text, try(decode(msg_value)) AS value_text FROM stats_messages
"""


def json_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw message against the schema and flag whether it is a JSON object."""
    messages = read_messages(spark, data_dir, RAW_TOPIC)
    parsed = codec.with_payload(messages, schemas.load_schema(schemas.RAW_LOGIN))
    return parsed.select(
        *POSITION_COLUMNS, F.col("payload").isNotNull().alias("is_object"), "payload.*"
    )


JSON_PARSE_SQL = f"""
WITH {sql.RAW_LOGINS}
SELECT partition_no, msg_offset, doc IS NOT NULL AS is_object, user_id, app_version, device_type,
    ip, locale, device_id, seconds AS timestamp
FROM raw
"""


def schema_file_scan(
    spark: SparkSession,
    data_dir: str,
    topic: str = CLEAN_TOPIC,
    schema_location: str = schemas.CLEAN_LOGIN,
) -> DataFrame:
    """Decode every message in a stored topic (the clean topic by default) using a schema file."""
    messages = read_messages(spark, data_dir, topic)
    return codec.decode(
        messages, schemas.load_schema(schema_location), keep=POSITION_COLUMNS
    )


SCHEMA_FILE_SCAN_SQL = f"""
WITH {sql.CLEAN_LOGINS}
SELECT partition_no, msg_offset, decode(msg_key) AS key, user_id, app_version, device_type, ip,
    locale, device_id, make_timestamp(t) AS timestamp
FROM sent
"""


def payload_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the stats topic's payloads into one column per field, without applying defaults."""
    return flatten_window(
        schema_file_scan(spark, data_dir, STATS_TOPIC, schemas.STATS_RECORD)
    )


PAYLOAD_FLATTEN_SQL = f"""
WITH {sql.STATS_RECORDS}
SELECT {sql.WINDOW_BOUNDS}, partition_no, msg_offset, locale, unique_users, distinct_devices,
    try_cast(stats_key AS INT) AS key
FROM messages LEFT JOIN sent USING (partition_no, msg_offset)
"""


def stats_feed_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe to the stats topic from the earliest offsets and return all its records."""
    run = StoredRun(spark, data_dir)
    job = run.job(
        DecodeStatsFeed,
        run.input(STATS_TOPIC),
        table_location=run.output("records"),
        starting_offsets="earliest",
    )
    job.run_once(spark)
    return job.records(spark).drop("broker_time")


STATS_FEED_SOURCE_SQL = f"""
WITH {sql.STATS_RECORDS}
SELECT partition_no, msg_offset, {sql.WINDOW_BOUNDS}, locale, unique_users, distinct_devices, stats_key
FROM records
"""


def stats_field_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stats record's locale and counts with the dashboard's defaults applied."""
    messages = read_messages(spark, data_dir, STATS_TOPIC)
    return parse_stats_records(messages, ["locale", *COUNT_COLUMNS]).drop("broker_time")


STATS_FIELD_DEFAULTS_SQL = f"""
WITH {sql.STATS_RECORDS}
SELECT partition_no, msg_offset, locale, unique_users, distinct_devices FROM records
"""


def nested_payload_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the client details sent by newer apps and explode to one row per experiment."""
    messages = read_messages(spark, data_dir, RAW_TOPIC)
    decoded = codec.decode(
        messages, schemas.load_schema(schemas.CLIENT_DETAILS), keep=POSITION_COLUMNS
    )
    return decoded.filter(F.col("client").isNotNull()).select(
        *POSITION_COLUMNS,
        F.explode_outer("client.experiments").alias("experiment", "arm"),
        "client.os_major",
        F.col("client.screen.width").alias("screen_width"),
        F.col("client.screen.height").alias("screen_height"),
        "client.features",
    )


NESTED_PAYLOAD_DECODE_SQL = f"""
WITH {sql.messages_cte("login_messages")},
clients AS (
    SELECT *, map_entries(try_cast(doc -> '$.client.experiments' AS MAP(VARCHAR, VARCHAR))) AS arms
    FROM messages WHERE json_type(doc, '$.client') = 'OBJECT')
SELECT partition_no, msg_offset, entry.key AS experiment, entry.value AS arm,
    try_cast(doc ->> '$.client.os_major' AS BIGINT) AS os_major,
    try_cast(doc ->> '$.client.screen.width' AS BIGINT) AS screen_width,
    try_cast(doc ->> '$.client.screen.height' AS BIGINT) AS screen_height,
    try_cast(doc -> '$.client.features' AS VARCHAR[]) AS features
FROM (SELECT *, unnest(CASE WHEN len(arms) > 0 THEN arms ELSE [NULL] END) AS entry FROM clients)
"""


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw timestamp with its cleaned value and message count."""
    return _summarize_field_cleaning(spark, data_dir, "timestamp")


def locale_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw locale with its cleaned value and message count."""
    return _summarize_field_cleaning(spark, data_dir, "locale")


def device_type_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw device type with its cleaned value and message count."""
    return _summarize_field_cleaning(spark, data_dir, "device_type")


def _summarize_field_cleaning(
    spark: SparkSession, data_dir: str, field: str
) -> DataFrame:
    messages = read_messages(spark, data_dir, RAW_TOPIC)
    raw_values = codec.decode(messages, schemas.load_schema(schemas.RAW_LOGIN, [field]))
    value_counts = raw_values.groupBy(field).agg(F.count("*").alias("messages"))
    cleaned = apply_cleaning_rules(value_counts.withColumn("sent", F.col(field)))
    return cleaned.select("sent", F.col(field).alias("cleaned"), "messages")


def _field_cleaning_summary_sql(raw_expr: str, cleaned_expr: str) -> str:
    return f"""
    WITH {sql.RAW_LOGINS}
    SELECT {raw_expr} AS sent, {cleaned_expr} AS cleaned, count(*) AS messages
    FROM raw r JOIN cleaned c USING (partition_no, msg_offset) GROUP BY ALL
    """


EPOCH_TO_TIMESTAMP_SQL = _field_cleaning_summary_sql("r.seconds", "make_timestamp(c.t)")
LOCALE_DEFAULT_SQL = _field_cleaning_summary_sql("r.locale", "c.locale")
DEVICE_TYPE_NORMALIZE_SQL = _field_cleaning_summary_sql(
    "r.device_type", "c.device_type"
)


def login_envelope_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive to a clean topic, keeping partitions and offsets, and return it as text."""
    cleaned = clean_archive(read_archive(spark, data_dir))
    deduplicated = deduplicate_messages(
        cleaned, "broker_time", *TEXT_FIELDS, "timestamp"
    )
    keyed = deduplicated.select(F.col("user_id").alias("key"), "*")
    topic = FolderTopic(StoredRun(spark, data_dir).output("clean"))
    topic.restore(codec.encode(keyed, keep=ARRIVAL_ORDER))
    return codec.decode_for_display(topic.read(spark)).select(
        *POSITION_COLUMNS, "key_text", "value_text"
    )


LOGIN_ENVELOPE_ENCODE_SQL = f"""
WITH {sql.ARCHIVED_LOGINS}
SELECT partition_no, msg_offset, {_clean_message_sql("user_id")} FROM archive
"""


def sliding_window_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each login in the clean topic to its three sliding windows."""
    messages = read_messages(spark, data_dir, CLEAN_TOPIC)
    return flatten_window(
        assign_windows(logins_from_clean(messages, fields=(), keep=POSITION_COLUMNS))
    )


SLIDING_WINDOW_ASSIGN_SQL = f"""
WITH {sql.CLEAN_LOGINS}, {sql.windowed_cte()}
SELECT {sql.WINDOW_BOUNDS}, partition_no, msg_offset, make_timestamp(t) AS login_time FROM windowed
"""


def approx_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate users per window and locale in the stored clean topic, including open windows."""
    return _estimate_window_stats(spark, data_dir, CountConfig([USERS]))


def approx_distinct_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate devices per window and locale in the stored clean topic, including open windows."""
    return _estimate_window_stats(spark, data_dir, CountConfig([DEVICES]))


def _estimate_window_stats(
    spark: SparkSession, data_dir: str, counting: CountConfig
) -> DataFrame:
    messages = read_messages(spark, data_dir, CLEAN_TOPIC)
    logins = logins_from_clean(messages, ["locale", *counting.fields])
    return flatten_window(compute_window_stats(logins, counting=counting))


def json_envelope_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts for all clean topic windows and encode them as stats messages."""
    logins = logins_from_clean(read_messages(spark, data_dir, CLEAN_TOPIC))
    messages = codec.encode(
        with_message_key(compute_window_stats(logins, counting=CountConfig(exact=True)))
    )
    return messages.select(
        F.col("msg_key").cast("string").alias("key_text"),
        F.col("msg_value").cast("string").alias("value_text"),
    )


def window_locale_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message key per archived window and locale, and how many groups share it."""
    groups = (
        assign_windows(read_archived_logins(spark, data_dir))
        .select("window", "locale")
        .distinct()
    )
    return with_message_key(groups).select(
        F.col("window.start").alias("window_start"),
        "locale",
        F.col("key").alias("stats_key"),
        F.count("*").over(Window.partitionBy("key")).alias("groups_with_key"),
    )
