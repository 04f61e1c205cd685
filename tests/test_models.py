"""Tests that models do not leak future data or depend on input partitioning."""

import pytest
from pyspark.sql import functions as F

from gatetally.functions.times import floor_div, timestamp_literal, parse_epoch_micros
from gatetally.models import anomaly
from gatetally.models.forecast import forecast_week
from gatetally.models.locale import extract_network_prefix, predict_locales
from gatetally.models.returns import predict_returns
from gatetally.models.segments import segment_users
from gatetally.operators.logins import logins_from_archive, filter_has_user
from gatetally.plans.stored_run import read_archived_logins
from gatetally.sources.datasets import read_states, load_states
from gatetally.sources.scratch import materialize
from tests import brute_force
from tests.support import (
    START,
    make_archive_df,
    archived_login,
    to_multiset,
    records,
    get_sample_folder,
    collect_sorted_tuples,
)

CUTOFF = "2025-10-27"


@pytest.fixture(scope="module")
def logins(spark):
    return read_archived_logins(spark, get_sample_folder())


@pytest.fixture(scope="module")
def states(spark):
    return read_states(spark, get_sample_folder())


def is_before_cutoff():
    return F.col("login_time") < timestamp_literal(parse_epoch_micros(CUTOFF))


def rows_equal_ignoring_column(column, left_df, right_df):
    return to_multiset(records(left_df.drop(column))) == to_multiset(
        records(right_df.drop(column))
    )


def test_forecasts_ignore_logins_after_cutoff(logins, states):
    history_df = logins.filter(is_before_cutoff()).repartition(3)
    forecasts = (forecast_week(df, states, CUTOFF) for df in (logins, history_df))
    assert rows_equal_ignoring_column("actual_logins", *forecasts)


def test_forecasts_extrapolate_noise_free_linear_trend(spark):
    # Every hour of week n has 40 + 2n logins.
    hour, login_index = F.col("id"), F.col("number")
    trend_df = spark.range(8 * 168).withColumn(
        "number", F.explode(F.sequence(F.lit(1), 40 + 2 * floor_div(hour, 168)))
    )
    logins_df = trend_df.select(
        hour.alias("partition_no"),
        login_index.alias("msg_offset"),
        F.lit("CA").alias("locale"),
        F.timestamp_seconds(START + 3600 * hour).alias("login_time"),
    )
    forecast_df = forecast_week(logins_df, load_states(spark, None), start="2024-02-19")
    results = set(
        collect_sorted_tuples(forecast_df, "actual_logins", "forecast_logins")
    )
    assert results == {(0, 0.0), (54, 54.0)}


def test_return_probabilities_ignore_logins_after_cutoff(logins):
    history_df = logins.filter(is_before_cutoff()).repartition(3)
    assert rows_equal_ignoring_column(
        "returned", *(predict_returns(df, CUTOFF) for df in (logins, history_df))
    )


def test_return_probabilities_use_full_login_history(spark, logins):
    login_age_days = {
        "once": [3],
        "long ago too": [3, 200],
        "gone": [100],
        "long gone": [400],
    }
    cutoff = parse_epoch_micros(CUTOFF) // 1_000_000 - START
    rows = [
        archived_login(user, cutoff - age * 86_400)
        for user, ages in login_age_days.items()
        for age in ages
    ]
    combined_df = logins.unionByName(logins_from_archive(make_archive_df(spark, rows)))
    probabilities = dict(
        collect_sorted_tuples(
            predict_returns(combined_df, CUTOFF), "user_id", "return_probability"
        )
    )
    assert (
        probabilities["once"] != probabilities["long ago too"]
        and probabilities["gone"] > probabilities["long gone"]
    )


def test_locale_predictions_have_no_target_leakage(logins, states):
    relabelled_df = logins.withColumn(
        "locale", F.when(is_before_cutoff(), F.col("locale")).otherwise("WY")
    )
    predictions = (
        predict_locales(df, states, CUTOFF)
        for df in (logins, relabelled_df.repartition(3))
    )
    assert rows_equal_ignoring_column("known_locale", *predictions)


def test_segments_are_independent_of_input_partitioning(logins):
    assert rows_equal_ignoring_column(
        "logins", segment_users(logins), segment_users(logins.repartition(5))
    )


def test_models_return_defaults_with_insufficient_training_data(spark):
    uniform_df = logins_from_archive(
        make_archive_df(spark, [archived_login(u, 0, locale=None) for u in "ab"])
    )
    assert collect_sorted_tuples(segment_users(uniform_df), "segment") == [(0,), (0,)]
    assert collect_sorted_tuples(
        predict_returns(uniform_df, "2024-01-02"), "return_probability"
    ) == [(0.5,), (0.5,)]
    predictions_df = predict_locales(uniform_df, load_states(spark, None), CUTOFF)
    assert collect_sorted_tuples(predictions_df, "predicted_locale") == [
        ("WY",),
        ("WY",),
    ]


def test_extracts_network_prefix_from_ipv4_and_ipv6(spark):
    addresses = [
        "198.51.100.7",
        " 192.0.2.1:80",
        "2001:DB8:f:1::2",
        "unknown",
        "1.2",
        None,
    ]
    prefixes_df = spark.range(1).select(
        *(extract_network_prefix(F.lit(ip).cast("string")) for ip in addresses)
    )
    assert list(prefixes_df.first()) == [
        "198.51",
        "192.0",
        "2001:db8:f",
        None,
        None,
        None,
    ]


def test_anomaly_scores_separate_holdout_logins_from_account_takeovers(logins):
    feature_counts_df = materialize(
        anomaly.count_feature_values(logins.filter(is_before_cutoff()))
    )
    baseline = anomaly.BehaviourBaseline(
        feature_counts_df, anomaly.summarise_accounts(feature_counts_df)
    )
    holdout_df = filter_has_user(logins.filter(~is_before_cutoff()))
    # Simulate account takeovers: the same logins from an unknown device in another state.
    takeover_df = holdout_df.withColumns(
        {
            "partition_no": F.lit(-1),
            "device_id": F.lit("stranger"),
            "locale": F.lit("WY"),
        }
    )
    scores_df = anomaly.score_logins(
        holdout_df.unionByName(takeover_df), baseline
    ).filter("known_logins >= 10")
    scores_and_labels = [
        (row["score"], row["partition_no"] < 0) for row in records(scores_df)
    ]
    assert brute_force.area_under_roc(scores_and_labels) >= 0.95
