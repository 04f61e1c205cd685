"""Tests for message decoding and encoding. The malformed payloads are synthetic."""

import json

import pytest
from pyspark.sql.types import StructType

from gatetally import schemas
from gatetally.operators import codec
from gatetally.operators.logins import apply_cleaning_rules, logins_from_clean
from gatetally.operators.stats_feed import with_message_key
from gatetally.operators.windows import compute_window_stats
from gatetally.sources.tables import create_local_df
from tests.odd_data import MALFORMED_PAYLOADS
from tests.support import (
    START,
    clean_login,
    make_envelopes_df,
    to_iso_timestamp,
    message,
    to_epoch_micros,
    records,
    collect_sorted_tuples,
)

RAW_SCHEMA = schemas.load_schema(schemas.RAW_LOGIN)


def decode_to_dicts(spark, *payloads, schema=RAW_SCHEMA):
    rows = records(
        codec.decode(make_envelopes_df(spark, *map(message, payloads)), schema)
    )
    return [
        {name: value for name, value in row.items() if value is not None}
        for row in rows
    ]


def test_malformed_or_non_object_payload_decodes_to_nulls(spark):
    partially_parseable = ['{"user_id":"u","timestamp":{"a":1,}}', '[{"user_id":"u"}]']
    assert decode_to_dicts(spark, *MALFORMED_PAYLOADS, *partially_parseable) == [{}] * (
        len(MALFORMED_PAYLOADS) + 2
    )


def test_type_mismatch_does_not_affect_other_fields(spark):
    payloads = [
        {"user_id": "u", "timestamp": t, "ip": "x"}
        for t in ("1", 1.5, True, [1], 10**30)
    ]
    assert decode_to_dicts(spark, *payloads) == [{"user_id": "u", "ip": "x"}] * 5


def test_decode_coerces_scalars_to_strings_and_matches_field_names_exactly(spark):
    payload = {"user_id": 7, "locale": False, "IP": "x", "key": "payload", "other": {}}
    assert decode_to_dicts(spark, payload) == [{"user_id": "7", "locale": "false"}]


def test_key_declared_in_schema_overrides_envelope_key(spark):
    messages_df = make_envelopes_df(
        spark, message({"key": 5}, key="6"), message({}, key="6")
    )
    assert collect_sorted_tuples(
        codec.decode(messages_df, StructType.fromDDL("key int")), "key"
    ) == [(None,), (5,)]
    assert collect_sorted_tuples(codec.decode(messages_df, RAW_SCHEMA), "key") == [
        ("6",),
        ("6",),
    ]


def test_nested_values_round_trip(spark):
    schema = (
        "key string, `a.b` array<struct<at: timestamp, n: int>>, seen map<string, timestamp>, "
        "tags array<string>"
    )
    row = {
        "key": "k",
        "a.b": [{"at": to_epoch_micros(1.5), "n": 1}, None],
        "seen": [("x", to_epoch_micros(2)), ("y", None)],
        "tags": ["é\U0001f600", None],
    }
    df = create_local_df(spark, [row], schema)
    assert records(codec.decode(codec.encode(df), df.schema)) == records(df)


def test_clean_message_matches_wire_format(spark):
    payload = {
        "timestamp": START + 7,
        "device_type": ' É"\\/\t\x1f\x7f ',
        "user_id": "u",
    }
    encoded_df = codec.encode(
        apply_cleaning_rules(
            codec.decode(
                make_envelopes_df(spark, message(payload, key="k")), RAW_SCHEMA
            )
        )
    )
    expected = (
        '{"key":"k","user_id":"u","device_type":"é\\"\\\\/\\t\\u001F\x7f","locale":"UNK",'
        '"timestamp":"2024-01-01T00:00:07.000Z"}'
    )
    assert records(encoded_df) == [{"msg_key": b"k", "msg_value": expected.encode()}]


def test_stats_message_matches_wire_format(spark):
    stats_df = compute_window_stats(
        logins_from_clean(make_envelopes_df(spark, clean_login("u", 7)))
    )
    expected = (
        f'{{"window":{{"start":"{to_iso_timestamp(0)}","end":"{to_iso_timestamp(30)}"}},"locale":"CA",'
        '"unique_users":1,"distinct_devices":1,"key":-1526189624}'
    )
    encoded_rows = collect_sorted_tuples(
        codec.encode(with_message_key(stats_df)), "msg_key", "msg_value"
    )
    assert len(encoded_rows) == 3
    assert (b"-1526189624", expected.encode()) in encoded_rows


def test_encode_requires_key_column(spark):
    with pytest.raises(ValueError, match="key"):
        codec.encode(spark.range(1))


def test_schemas_load_from_paths_and_uris(spark, tmp_path):
    schema_path = tmp_path / "schema.json"
    schema_path.write_text(json.dumps(RAW_SCHEMA.jsonValue()))
    assert (
        schemas.load_schema(str(schema_path))
        == schemas.load_schema(schema_path.as_uri())
        == RAW_SCHEMA
    )
    assert schemas.load_schema(str(schema_path), ["ip"]).names == ["ip"]
    with pytest.raises(ValueError, match="does not declare: colour"):
        schemas.load_schema(str(schema_path), ["ip", "colour"])
