"""Validate every plan against reference SQL, a brute-force implementation or held-out data.

Plans run on the sample tables, and on an edge-case dataset with a session time zone far from UTC.
"""

import json
import math
import sys
from bisect import bisect_left, bisect_right
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import combinations

import numpy as np
import pytest

from gatetally.functions.fields import DEVICE_TYPES
from gatetally.functions.times import HOUR, WEEK, parse_epoch_micros
from gatetally.operators import joins
from gatetally.plans import all_plans, estimates, flow, sql_inputs, windowing
from tests import brute_force
from tests.odd_data import write_edge_case_folder
from tests.support import query_duckdb, to_multiset, records, get_sample_folder

PLANS = all_plans()
SQL_BY_PLAN = {
    name: statement
    for name, plan in PLANS.items()
    if (statement := getattr(sys.modules[plan.__module__], f"{name.upper()}_SQL", None))
}
TIME_ZONES = {"sample": "UTC", "odd": "Australia/Lord_Howe"}


def parametrize_both_datasets(*plans):
    cases = [(plan, dataset) for plan in plans for dataset in TIME_ZONES]
    return pytest.mark.parametrize("case", cases, ids="-".join, indirect=True)


def parametrize_sample_dataset(plan):
    return pytest.mark.parametrize(
        "case", [(plan, "sample")], ids="-".join, indirect=True
    )


class PlanCase:
    """A plan's output for one dataset, with helpers to query that dataset in DuckDB."""

    def __init__(self, name, folder, rows):
        self.name = name
        self.folder = folder
        self.rows = rows

    def ask(self, statement):
        return query_duckdb(self.folder, statement)

    def history(self, select_sql):
        return self.ask(f"WITH {sql_inputs.ARCHIVED_LOGINS} {select_sql}")


@pytest.fixture(scope="module")
def cases(request, spark, tmp_path_factory):
    """Run the selected plans concurrently, since a single plan would leave most cores idle."""
    folders = {
        "sample": get_sample_folder(),
        "odd": write_edge_case_folder(tmp_path_factory.mktemp("odd")),
    }

    def run_plan(name, dataset):
        session = spark.newSession()
        session.conf.set("spark.sql.session.timeZone", TIME_ZONES[dataset])
        return PlanCase(
            name, folders[dataset], records(PLANS[name](session, folders[dataset]))
        )

    selected_tests = [
        item for item in request.session.items if "case" in item.fixturenames
    ]
    case_keys = dict.fromkeys(item.callspec.params["case"] for item in selected_tests)
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=5
    ) as pool:
        # Low enough that the guest account in both datasets is sharded like a hot key at scale.
        patch.setattr(joins, "ROWS_PER_SHARD", 150)
        yield {key: pool.submit(run_plan, *key) for key in case_keys}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def case(request, cases):
    return cases[request.param].result()


def pair_estimates_with_exact(rows, exact_rows, estimate_cols):
    """Return (estimate, exact) pairs for ``estimate_cols``; assert other shared columns match."""
    keys = [
        name for name in rows[0] if name in exact_rows[0] and name not in estimate_cols
    ]
    actual, expected = (
        {tuple(r[k] for k in keys): r for r in side} for side in (rows, exact_rows)
    )
    assert len(rows) == len(exact_rows)
    assert actual.keys() == expected.keys()
    present_cols = [name for name in estimate_cols if name in rows[0]]
    return [
        (actual[key][name], expected[key][name])
        for key in expected
        for name in present_cols
    ]


def share_within_tolerance(pairs, abs_tol, rel_tol):
    is_close = [
        abs(estimate - exact) <= max(abs_tol, rel_tol * exact)
        for estimate, exact in pairs
    ]
    return sum(is_close) / len(is_close)


def assert_close_at_five_percent(pairs):
    assert share_within_tolerance(pairs, 2, 0.15) >= 0.99
    assert share_within_tolerance(pairs, 5, 0.30) == 1


@parametrize_both_datasets(*SQL_BY_PLAN)
def test_plan_matches_reference_sql(case):
    expected = case.ask(SQL_BY_PLAN[case.name])
    assert expected, "the folder gives this plan nothing to find"
    assert to_multiset(case.rows) == to_multiset(expected)


EXACT_WINDOWS = {
    "login_stats_stream": flow.EXACT_FINISHED_WINDOWS_SQL,
    "configured_window_stats": windowing.EXACT_CONFIGURED_WINDOWS_SQL,
    "window_stats_complete_mode": windowing.EXACT_ALL_WINDOWS_SQL,
    "approx_unique_users": windowing.EXACT_ALL_WINDOWS_SQL,
    "approx_distinct_devices": windowing.EXACT_ALL_WINDOWS_SQL,
}


@parametrize_both_datasets(*EXACT_WINDOWS)
def test_window_estimates_are_within_tolerance(case):
    exact = case.ask(EXACT_WINDOWS[case.name])
    assert_close_at_five_percent(
        pair_estimates_with_exact(
            case.rows, exact, ["unique_users", "distinct_devices"]
        )
    )


@parametrize_both_datasets("login_stats_stream", "window_locale_key")
def test_message_keys_are_chained_murmur3(case):
    assert all(
        row["stats_key"] == brute_force.stats_key(row["window_start"], row["locale"])
        for row in case.rows
    )


@parametrize_both_datasets("json_envelope_encode")
def test_stats_messages_decode_to_exact_counts(case):
    decoded = []
    for row in case.rows:
        value = json.loads(row["value_text"])
        bounds = {
            f"window_{name}": parse_epoch_micros(text)
            for name, text in value["window"].items()
        }
        key = brute_force.stats_key(bounds["window_start"], value.get("locale"))
        assert (row["key_text"], value["key"]) == (str(key), key)
        decoded.append({"locale": None} | bounds | value)
    pair_estimates_with_exact(decoded, case.ask(windowing.EXACT_ALL_WINDOWS_SQL), [])


@parametrize_both_datasets("window_locale_key")
def test_every_group_has_a_key_and_collisions_are_counted(case):
    windows_cte = sql_inputs.windowed_cte("history")
    groups = case.history(f", {windows_cte} SELECT DISTINCT ws, locale FROM windowed")
    actual = Counter((row["window_start"], row["locale"]) for row in case.rows)
    assert actual == Counter((group["ws"], group["locale"]) for group in groups)
    key_counts = Counter(row["stats_key"] for row in case.rows)
    assert all(
        row["groups_with_key"] == key_counts[row["stats_key"]] for row in case.rows
    )


@parametrize_both_datasets("login_end_to_end")
def test_end_to_end_visit_estimates_are_within_tolerance(case):
    pairs = pair_estimates_with_exact(
        case.rows, case.ask(flow.EXACT_VISITS_FROM_RAW_SQL), ["visits", "devices"]
    )
    assert share_within_tolerance(pairs, 10, 0.10) == 1


@parametrize_both_datasets("sketch_accuracy")
def test_coarse_and_fine_sketches_meet_error_bounds(case):
    exact = case.ask(
        f"SELECT window_start, locale, unique_users AS exact_users "
        f"FROM ({windowing.EXACT_ALL_WINDOWS_SQL})"
    )
    pair_estimates_with_exact(case.rows, exact, [])
    assert_close_at_five_percent(
        [(r["coarse_users"], r["exact_users"]) for r in case.rows]
    )
    assert (
        share_within_tolerance(
            [(r["fine_users"], r["exact_users"]) for r in case.rows], 6, 0.05
        )
        == 1
    )
    for row in case.rows:
        assert row["coarse_error"] == row["coarse_users"] - row["exact_users"]
        assert row["fine_error"] == row["fine_users"] - row["exact_users"]


@parametrize_both_datasets("weekly_users_from_sketches")
def test_merged_daily_sketches_are_within_tolerance(case):
    pairs = pair_estimates_with_exact(
        case.rows, case.ask(estimates.EXACT_WEEKLY_USERS_SQL), ["users", "devices"]
    )
    assert share_within_tolerance(pairs, 3, 0.07) == 1


@parametrize_both_datasets("arrival_delay_quantiles")
def test_delay_percentiles_are_within_rank_tolerance(case):
    exact = case.ask(estimates.SORTED_ARRIVAL_DELAYS_SQL)
    delays_by_date = {row["arrival_date"]: row["delays_ms"] for row in exact}
    assert sorted(row["arrival_date"] for row in case.rows) == sorted(delays_by_date)
    for row in case.rows:
        delays = delays_by_date[row["arrival_date"]]
        assert row["logins"] == len(delays)
        assert row["over_minute"] == sum(delay > 60_000 for delay in delays)
        tolerance = 0.001 * len(delays) + 1
        for percentile in (50, 95, 99):
            estimate = row[f"p{percentile}_ms"]
            min_rank = bisect_left(delays, estimate) + 1
            max_rank = bisect_right(delays, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= percentile / 100 * len(delays)
                <= max_rank + tolerance
            )


@parametrize_both_datasets("device_audience_overlap")
def test_audience_overlap_is_within_tolerance(case):
    audiences = case.ask(estimates.AUDIENCE_BY_DEVICE_TYPE_SQL)
    users_by_type = {name: set() for name in DEVICE_TYPES}
    users_by_type |= {row["device_type"]: set(row["users"]) for row in audiences}
    pairs = sorted((row["type_a"], row["type_b"]) for row in case.rows)
    assert pairs == list(combinations(DEVICE_TYPES, 2))
    for row in case.rows:
        a = users_by_type[row["type_a"]]
        b = users_by_type[row["type_b"]]
        tolerance = max(3, 0.05 * len(a | b))
        assert abs(row["either_users"] - len(a | b)) <= tolerance
        assert abs(row["both_users"] - len(a & b)) <= tolerance
        assert 0 <= row["both_users"] <= row["either_users"]


def load_graph(case):
    source_sql = (
        "FROM login_archive WHERE user_id IS NOT NULL AND device_id IS NOT NULL"
    )
    links = case.ask(f"SELECT DISTINCT user_id, device_id {source_sql}")
    flagged = case.ask(
        f"SELECT device_id {source_sql} AND ip IS NOT NULL "
        "GROUP BY device_id, ip, epoch_us(broker_time) // 60000000 "
        "HAVING count(DISTINCT user_id) >= 10"
    )
    return [tuple(link.values()) for link in links], {
        row["device_id"] for row in flagged
    }


@parametrize_both_datasets("identity_clusters")
def test_clusters_match_brute_force(case):
    assert to_multiset(case.rows) == to_multiset(
        brute_force.find_clusters(load_graph(case)[0])
    )


@parametrize_both_datasets("burst_exposure_hops")
def test_hop_distances_match_brute_force(case):
    assert max(row["hops"] for row in case.rows) > 3
    assert to_multiset(case.rows) == to_multiset(brute_force.hops(*load_graph(case)))


@parametrize_both_datasets("account_risk_spread")
def test_risk_scores_match_brute_force(case):
    links, flagged = load_graph(case)
    risk_scores = {row["user_id"]: row["risk"] for row in case.rows}
    assert risk_scores == pytest.approx(
        brute_force.compute_risk_scores(links, flagged), rel=1e-9, abs=0
    )
    device_counts = {row["user_id"]: row["devices"] for row in case.rows}
    assert device_counts == Counter(user for user, _ in links)


@parametrize_both_datasets("state_login_forecast")
def test_forecast_covers_every_state_and_hour(case):
    start = parse_epoch_micros("2025-11-03")
    logins = case.history("SELECT locale, t FROM history")
    counts = Counter((row["locale"], row["t"] - row["t"] % HOUR) for row in logins)
    states = [row["state_code"] for row in case.ask("FROM map_states")]
    state_hours = [
        (state, start + hour * HOUR) for state in states for hour in range(168)
    ]
    actual = {(r["state_code"], r["hour_start"]): r["actual_logins"] for r in case.rows}
    assert actual == {key: counts[key] for key in state_hours}
    assert all(0 <= row["forecast_logins"] < math.inf for row in case.rows)


@parametrize_sample_dataset("state_login_forecast")
def test_forecast_beats_seasonal_naive_baseline(case):
    logins = case.history("SELECT locale, t FROM history")
    counts = Counter(
        (row["locale"], row["t"] - row["t"] % HOUR + WEEK) for row in logins
    )
    actual = [row["actual_logins"] for row in case.rows]
    forecast = [row["forecast_logins"] for row in case.rows]
    last_week = [counts[row["state_code"], row["hour_start"]] for row in case.rows]
    assert math.dist(forecast, actual) < 0.85 * math.dist(last_week, actual)


@parametrize_sample_dataset("user_habit_segments")
def test_segment_clusters_are_compact_and_converged(case):
    hour_shares_sql = ", ".join(
        f"avg((hour(make_timestamp(t)) // 4 = {n})::INT)" for n in range(6)
    )
    profiles = case.history(
        f"SELECT user_id, count(*) AS logins, [{hour_shares_sql}, avg((isodow(login_date) > 5)::INT)] "
        "AS shares FROM history WHERE user_id IS NOT NULL GROUP BY user_id"
    )
    actual = {row["user_id"]: row for row in case.rows}
    assert len(case.rows) == len(profiles)
    for profile in profiles:
        assert actual[profile["user_id"]]["logins"] == profile["logins"]
        assert actual[profile["user_id"]]["weekend_share"] == pytest.approx(
            profile["shares"][6]
        )

    points = np.array([profile["shares"] for profile in profiles])
    labels = np.array([actual[profile["user_id"]]["segment"] for profile in profiles])
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert ((points - centroids[labels]) ** 2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 2


@parametrize_both_datasets("user_return_prediction")
def test_return_prediction_covers_all_users_seen_before_cutoff(case):
    cutoff = parse_epoch_micros("2025-10-27")
    expected = case.history(
        f"SELECT user_id, count(*) FILTER (t < {cutoff}) AS past_logins, "
        f"bool_or(t >= {cutoff} AND t < {cutoff + 2 * WEEK}) AS returned "
        "FROM history WHERE user_id IS NOT NULL GROUP BY user_id HAVING past_logins > 0"
    )
    pair_estimates_with_exact(case.rows, expected, [])
    assert all(0 <= row["return_probability"] <= 1 for row in case.rows)


@parametrize_sample_dataset("user_return_prediction")
def test_return_prediction_generalizes_to_holdout_weeks(case):
    scored = [(row["return_probability"], row["returned"]) for row in case.rows]
    assert brute_force.area_under_roc(scored) >= 0.85
    probabilities, outcomes = np.array(scored).T
    assert ((probabilities - outcomes) ** 2).mean() < outcomes.var()


@parametrize_both_datasets("locale_prediction")
def test_locale_is_predicted_for_every_login_outside_training_set(case):
    expected = case.history(
        f"SELECT partition_no, msg_offset, CASE WHEN {sql_inputs.IS_MAP_STATE} THEN locale END "
        f"AS known_locale FROM history WHERE known_locale IS NULL OR login_date >= '2025-11-03'"
    )
    pair_estimates_with_exact(case.rows, expected, [])
    states = {row["state_code"] for row in case.ask("FROM map_states")}
    assert {row["predicted_locale"] for row in case.rows} <= states


@parametrize_sample_dataset("locale_prediction")
def test_locale_prediction_generalizes_to_holdout_week(case):
    correct = [
        r["known_locale"] == r["predicted_locale"]
        for r in case.rows
        if r["known_locale"]
    ]
    assert sum(correct) / len(correct) >= 0.85


@parametrize_both_datasets("login_anomaly_scores")
def test_every_login_with_user_id_is_scored_once(case):
    expected = case.ask(
        f"WITH {sql_inputs.CLEAN_LOGINS} "
        "SELECT partition_no, msg_offset, user_id FROM logins WHERE user_id IS NOT NULL"
    )
    pair_estimates_with_exact(case.rows, expected, [])
    assert all(0 <= row["score"] < math.inf for row in case.rows)
    assert sum(row["unusual"] for row in case.rows) < 0.05 * len(case.rows)


@parametrize_sample_dataset("login_anomaly_scores")
def test_some_logins_are_flagged_as_anomalous(case):
    assert sum(row["unusual"] for row in case.rows) > 0.0005 * len(case.rows)


@parametrize_both_datasets("stream_health_log")
def test_health_log_accounts_for_every_message(case):
    for job, table in (("clean", "login_messages"), ("stats", "clean_messages")):
        remaining = case.ask(f"SELECT count(*) AS messages FROM {table}")[0]["messages"]
        for row in sorted(
            (r for r in case.rows if r["job"] == job), key=lambda r: r["batch_no"]
        ):
            remaining -= row["input_rows"]
            assert row["backlog"] == remaining
            assert (row["state_rows"] > 0) == (job == "stats")
        assert remaining == 0
