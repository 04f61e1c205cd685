"""Shared SQL fragments for the plans' DuckDB reference queries.

Each query defines its plan's expected output, and the tests compare the two. Timestamps are epoch
microseconds (``t`` for login event time, ``arrival`` for broker time) until the final ``SELECT``.
"""

_TEXT_FIELDS = ("user_id", "app_version", "device_type", "ip", "locale", "device_id")
IN_VALID_EPOCH_RANGE = "BETWEEN -62135596800 AND 253402300799"
_ISO_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?"
_UTC_OFFSET_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"


def floor_to(micros_expr: str, seconds: int) -> str:
    """Return SQL that rounds ``micros_expr`` down to a multiple of ``seconds``."""
    step = seconds * 1_000_000
    return f"({micros_expr} - (({micros_expr} % {step}) + {step}) % {step})"


def extract_integer(field_path: str) -> str:
    return f"""CASE WHEN json_type(doc, '$.{field_path}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(doc ->> '$.{field_path}' AS BIGINT) END"""


def _extract_epoch_micros(field_path: str) -> str:
    text_expr = f"(doc ->> '$.{field_path}')"
    with_seconds = rf"regexp_replace({text_expr}, '^(.{{16}})([Z+-]|$)', '\1:00\2')"
    micros_expr = f"""epoch_us(try_cast(CASE
        WHEN regexp_full_match({text_expr}, '{_ISO_TIMESTAMP_PATTERN}{_UTC_OFFSET_PATTERN}') THEN {with_seconds}
        WHEN regexp_full_match({text_expr}, '{_ISO_TIMESTAMP_PATTERN}') THEN {with_seconds} || 'Z' END AS TIMESTAMPTZ))"""
    return f"CASE WHEN {micros_expr} BETWEEN -62135596800000000 AND 253402300799999999 THEN {micros_expr} END"


def messages_cte(table: str) -> str:
    """Build the ``messages`` CTE: envelopes with ``text`` and, for JSON objects, ``doc``."""
    return f"""
messages AS MATERIALIZED (
    SELECT *, epoch_us(broker_time) AS arrival,
        CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS doc
    FROM (SELECT *, try(decode(msg_value)) AS text FROM {table}))"""


def windowed_cte(table: str = "logins", duration: int = 30, slide: int = 10) -> str:
    """Build the ``windowed`` CTE: one row per login and window, with bounds ``ws`` and ``we``."""
    return f"""
windowed AS (
    SELECT *, ws + {duration * 1_000_000} AS we
    FROM (
        SELECT *, {floor_to("t", slide)} - unnest(range(0, {duration}, {slide})) * 1000000 AS ws
        FROM {table})
    WHERE t < ws + {duration * 1_000_000})"""


def batched_cte(table: str = "logins", seconds: int = 600) -> str:
    """Build the ``batched`` CTE, which assigns each login to a ``batch`` by arrival time.

    ``newest_before`` is the maximum event time across all earlier batches.
    """
    return f"""
batched AS (
    SELECT *, max(t) OVER (ORDER BY batch RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        AS newest_before
    FROM (SELECT *, {floor_to("arrival", seconds)} AS batch FROM {table}))"""


_TEXT_COLUMNS_SQL = ", ".join(f"doc ->> '$.{name}' AS {name}" for name in _TEXT_FIELDS)
CLEANED_COLUMNS = (
    "coalesce(locale, 'UNK') AS locale, lower(trim(device_type, ' ')) AS device_type"
)

# Defines ``raw`` (before cleaning), ``cleaned`` and ``logins``.
RAW_LOGINS = f"""{messages_cte("login_messages")},
raw AS (SELECT *, {_TEXT_COLUMNS_SQL}, {extract_integer("timestamp")} AS seconds FROM messages),
cleaned AS (
    SELECT * REPLACE ({CLEANED_COLUMNS}), CASE WHEN seconds {IN_VALID_EPOCH_RANGE} THEN seconds * 1000000 END AS t
    FROM raw),
logins AS (FROM cleaned WHERE t IS NOT NULL)"""

# Defines ``sent`` (every message) and ``logins``.
CLEAN_LOGINS = f"""{messages_cte("clean_messages")},
sent AS (SELECT *, {_TEXT_COLUMNS_SQL}, {_extract_epoch_micros("timestamp")} AS t FROM messages),
logins AS (FROM sent WHERE t IS NOT NULL)"""

# Defines ``sent`` (parsed), ``records`` (with defaults) and ``kept`` (latest per window and locale).
STATS_RECORDS = f"""{messages_cte("stats_messages")},
sent AS (
    SELECT *, {_extract_epoch_micros("window.start")} AS ws, {_extract_epoch_micros("window.end")} AS we,
        doc ->> '$.locale' AS locale, {extract_integer("unique_users")} AS unique_users,
        {extract_integer("distinct_devices")} AS distinct_devices, {extract_integer("key")} AS stats_key
    FROM messages WHERE doc IS NOT NULL),
records AS (
    SELECT * REPLACE (
        coalesce(locale, 'UNK') AS locale, coalesce(unique_users, 0) AS unique_users,
        coalesce(distinct_devices, 0) AS distinct_devices, try_cast(stats_key AS INT) AS stats_key)
    FROM sent),
kept AS (
    SELECT *, make_timestamp(ws)::DATE AS window_date, count(*) OVER same AS deliveries,
        sum(unique_users) OVER same AS delivered_users
    FROM records WHERE ws IS NOT NULL AND we IS NOT NULL
    WINDOW same AS (PARTITION BY ws, we, locale)
    QUALIFY row_number() OVER (same ORDER BY arrival DESC, partition_no DESC, msg_offset DESC) = 1)
"""

# Defines ``stored_once`` (deduplicated, not cleaned), ``archive`` (cleaned) and ``history``
# (logins with a valid timestamp).
ARCHIVED_LOGINS = f"""
stored_once AS (SELECT DISTINCT *, epoch_us(broker_time) AS arrival FROM login_archive),
archive AS (
    SELECT * REPLACE ({CLEANED_COLUMNS}),
        CASE WHEN login_epoch {IN_VALID_EPOCH_RANGE} THEN login_epoch * 1000000 END AS t
    FROM stored_once),
history AS (
    SELECT *, make_timestamp(t)::DATE AS login_date,
        date_trunc('week', make_timestamp(t))::DATE AS week_start
    FROM archive WHERE t IS NOT NULL)"""

# Defines ``due`` (the recorded raw topic, cleaned) and ``delivered`` (the recorded clean topic).
TRACED_LOGINS = f"""
due AS (WITH {RAW_LOGINS.replace("login_messages", "traced_raw")} FROM cleaned),
delivered AS (WITH {CLEAN_LOGINS.replace("clean_messages", "traced_clean")} FROM sent)"""

# Defines ``published``: recorded stats records with a valid window start, without defaults.
TRACED_RECORDS = f"""
published AS (
    WITH {STATS_RECORDS.replace("stats_messages", "traced_stats")}
    FROM sent WHERE ws IS NOT NULL)"""

IS_MAP_STATE = "coalesce(locale IN (SELECT state_code FROM map_states), false)"
WINDOW_BOUNDS = "make_timestamp(ws) AS window_start, make_timestamp(we) AS window_end"
