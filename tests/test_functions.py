"""Edge case tests for column functions."""

import json
import random
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from gatetally.functions import fields, json_text, measures, times
from gatetally.sources.tables import create_local_df
from tests import brute_force
from tests.support import START, to_epoch_micros, records


def evaluate(spark, column_fn, data_type, values):
    df = create_local_df(
        spark, [{"given": value} for value in values], f"given {data_type}"
    )
    return [
        row["got"] for row in records(df.select(column_fn(F.col("given")).alias("got")))
    ]


def assert_function_outputs(spark, column_fn, data_type, expected):
    assert (
        dict(zip(expected, evaluate(spark, column_fn, data_type, list(expected))))
        == expected
    )


@pytest.fixture
def new_york(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


def test_duration_micros_sums_components():
    assert times.duration_micros("30 seconds") == 30_000_000
    assert times.duration_micros(" 1 Minute 500 milliseconds") == 60_500_000


@pytest.mark.parametrize(
    "text", ["", "30", "seconds", "-1 minute", "1 month", "1.5 hours"]
)
def test_duration_micros_rejects_invalid_input(text):
    with pytest.raises(ValueError):
        times.duration_micros(text)


def test_out_of_range_epoch_seconds_become_null(new_york):
    dst_overlap_epoch = 1_730_615_400
    valid = [0, -1, dst_overlap_epoch, times.MIN_EPOCH_SECONDS, times.MAX_EPOCH_SECONDS]
    invalid = [None, START * 1000, START * 10**6, -(2**63), times.MIN_EPOCH_SECONDS - 1]
    expected = {seconds: seconds * 10**6 for seconds in valid} | dict.fromkeys(invalid)
    assert_function_outputs(new_york, times.from_epoch_seconds, "bigint", expected)


def test_parses_only_iso_timestamps_and_defaults_to_utc(new_york):
    valid = {
        "2024-01-01T00:00:07.179Z": to_epoch_micros(7.179),
        "2024-01-01T00:00:07.179575123Z": to_epoch_micros(7.179575),
        "2023-12-31T19:00:07-05:00": to_epoch_micros(7),
        "2024-01-01T05:30:07+0530": to_epoch_micros(7),
        "2024-01-01T00:00:07": to_epoch_micros(7),
        "2024-01-01T00:01Z": to_epoch_micros(60),
        "2024-01-01T01:01+01": to_epoch_micros(60),
        "0001-01-01T00:00:00.000Z": times.MIN_EPOCH_SECONDS * 10**6,
        "9999-12-31T23:59:59.000Z": times.MAX_EPOCH_SECONDS * 10**6,
    }
    invalid = [
        *(None, "", "2024", "10:00:00", "1704067200", "2024-02-30T00:00:00Z"),
        *(
            "2024-01-01T25:00:00.000Z",
            "2024-01-01T00:00:07Z\n",
            "+55969-01-01T00:00:00.000Z",
        ),
        *("0001-01-01T00:00:00+01:00", "9999-12-31T23:59:59-01:00"),
    ]
    assert_function_outputs(
        new_york, times.from_iso_text, "string", valid | dict.fromkeys(invalid)
    )


def test_date_parts_use_utc_before_and_after_epoch(new_york):
    def extract_date_parts(timestamp):
        week_start = times.week_start_date(
            times.to_epoch_week(times.to_epoch_day(timestamp))
        )
        epoch_days = [
            F.unix_date(day) for day in (times.utc_date(timestamp), week_start)
        ]
        return F.array(
            *epoch_days, times.hour_of_day(timestamp), times.hour_of_week(timestamp)
        )

    expected = {}
    for seconds in (0, -1, -4 * 86_400, START, START - 1, times.MIN_EPOCH_SECONDS):
        dt = datetime(1970, 1, 1, tzinfo=UTC) + timedelta(seconds=seconds)
        day, weekday = (dt.date() - date(1970, 1, 1)).days, dt.weekday()
        expected[seconds * 10**6] = [
            day,
            day - weekday,
            dt.hour,
            weekday * 24 + dt.hour,
        ]
    assert_function_outputs(new_york, extract_date_parts, "timestamp", expected)


def test_device_type_normalisation_lowercases_and_trims_only_spaces(spark):
    expected = {
        "  iOS ": "ios",
        " Smart TV ": "smart tv",
        "\tiOS\n": "\tios\n",
        None: None,
    }
    assert_function_outputs(
        spark, fields.normal_device_type, "string", expected | {"TÉLÉ\xa0": "télé\xa0"}
    )


def test_only_null_locale_defaults_to_unknown(spark):
    assert_function_outputs(
        spark, fields.locale_or_unknown, "string", {None: "UNK", "": "", "ca": "ca"}
    )


def test_stats_message_key_matches_known_values(spark):
    def build_key(start):
        return fields.stats_key(
            F.struct(start, times.add_micros(start, 30_000_000)), F.lit("CA")
        )

    expected = {
        to_epoch_micros(-20): -2077935350,
        to_epoch_micros(-10): -944170341,
        to_epoch_micros(0): -1526189624,
    }
    assert_function_outputs(spark, build_key, "timestamp", expected)
    assert {start: brute_force.stats_key(start, "CA") for start in expected} == expected


def test_is_json_object_accepts_only_valid_objects(spark):
    valid = ["{}", ' {"a":[1,{"b":null}]} ', '{"a":1,"a":2}', '{"_parse_problem":"x"}']
    # Synthetic test data: includes truncated and otherwise malformed JSON.
    invalid = [
        None,
        "",
        " ",
        "null",
        "7",
        "[]",
        "[{}]",
        '{"a":',
        '{"a":1,}',
        '{"a":NaN}',
        "{'a':1}",
    ]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(
        [*invalid, '{"a":{"b":1,}}'], False
    )
    assert_function_outputs(spark, json_text.is_json_object, "string", expected)


def test_member_types_are_inferred_from_json_syntax(spark):
    payload = (
        r'{"a":"7","b":7,"c":7.0,"d":7e0,"e":'
        + "9" * 50
        + r',"f":true,"g":"true","h":null,'
        r'"i":{"x":1,"x":2},"j":[],"\u006b":"\\","l\"":"{","":"'
        + "x\\n" * 30_000
        + '"}'
    )
    [members] = evaluate(spark, json_text.member_types, "string", [payload])
    assert {member["name"]: member["json_type"] for member in members} == {
        **dict.fromkeys(["a", "g", "k", 'l"', ""], "string"),
        **dict.fromkeys("be", "integer"),
        **dict.fromkeys("cd", "number"),
        **{"f": "boolean", "h": "null", "i": "object", "j": "array"},
    }


def test_json_functions_match_strict_parser_on_fuzzed_input(spark):
    # Synthetic test data: a valid object with one or two randomly mutated characters.
    valid_json = (
        r'{"a": "x\"yé\\", "b" :-105.250e+12,"c":[100,"",{"d":null}],"e":true,"f":2048}'
    )
    rng = random.Random(11)
    payloads = set()
    for _ in range(10_000):
        payload = valid_json
        for pos in rng.sample(range(len(valid_json) - 2), rng.choice([1, 2])):
            payload = (
                payload[:pos] + rng.choice([*'"\\:,0 e.\t[]', ""]) + payload[pos + 1 :]
            )
        payloads.add(payload)

    json_types = {
        str: "string",
        int: "integer",
        float: "number",
        bool: "boolean",
        list: "array",
    }
    json_types |= {dict: "object", type(None): "null"}

    def get_reference_types(payload):
        try:
            parsed, _ = json.JSONDecoder().raw_decode(payload.lstrip())
        except ValueError:
            return None
        if not isinstance(parsed, dict):
            return None
        return {name: json_types[type(member)] for name, member in parsed.items()}

    def get_types_from_shape(payload):
        shape = json_text.normalise_json_shape(payload)
        return F.when(json_text.is_json_object(shape), json_text.member_types(shape))

    expected = {payload: get_reference_types(payload) for payload in payloads}
    assert 200 < sum(map(bool, expected.values())) < len(payloads) - 200
    assert_function_outputs(
        spark,
        json_text.is_json_object,
        "string",
        {k: bool(v) for k, v in expected.items()},
    )
    for payload, members in zip(
        expected, evaluate(spark, get_types_from_shape, "string", list(expected))
    ):
        assert (members and {m["name"]: m["json_type"] for m in members}) == expected[
            payload
        ], payload


@pytest.mark.parametrize("relative_error", [0.05, 0.01])
def test_estimate_distinct_count_includes_empty_string_and_ignores_null(
    spark, relative_error
):
    def estimate_count(column):
        return measures.estimate_distinct_count(column, relative_error)

    assert evaluate(spark, estimate_count, "string", ["", "", "a", None]) == [2]
    approx_count = (
        spark.range(100_000).agg(estimate_count(F.col("id").cast("string"))).first()[0]
    )
    assert approx_count == pytest.approx(100_000, rel=3 * relative_error)
