"""Verify that skew-aware operators return the same results as their naive equivalents."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gatetally.functions.times import floor_div
from gatetally.operators import graph, joins, sketches
from gatetally.operators.joins import HotKeys, broadcast_if_small, lookup_join
from gatetally.operators.ordered import (
    RANGE_BUCKET,
    Ordering,
    apply_per_key,
    assign_range_buckets,
    with_preceding_max,
    with_previous_row,
    with_preceding_sums,
)
from gatetally.operators.reconciliation import compute_latencies
from gatetally.sources.tables import create_local_df
from tests import brute_force
from tests.support import (
    make_archive_df,
    archived_login,
    to_multiset,
    records,
    collect_sorted_tuples,
)

PLACE, VALUE = "place", "value"


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(5)
    rows = [
        {
            "key": rng.choice("hhhhabcdefgi"),
            PLACE: position,
            VALUE: rng.choice([None, -3, 1, 8]),
        }
        for position in rng.sample(range(-300, 300), 300)
    ]
    return create_local_df(spark, rows, "key string, place bigint, value bigint")


def rows_equal(left_df, right_df):
    return to_multiset(records(left_df)) == to_multiset(records(right_df))


def looking_back(rows, ordering):
    rows = with_previous_row(rows, ordering, VALUE)
    rows = with_preceding_sums(rows, ordering, total=F.col(VALUE))
    return with_preceding_max(rows, ordering, greatest=F.col(VALUE))


def naive_lookback(rows, keys):
    window = Window.partitionBy(*keys).orderBy(PLACE)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumns(
        {
            "previous": F.lag(F.struct(VALUE)).over(window),
            "total": F.coalesce(F.sum(VALUE).over(preceding_window), F.lit(0)),
            "greatest": F.max(VALUE).over(preceding_window),
        }
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_lookback_crosses_range_bucket_boundaries(skewed, keys):
    bucketed_df = skewed.withColumn(RANGE_BUCKET, floor_div(F.col(PLACE), 16))
    actual_df = looking_back(bucketed_df, Ordering(keys, [PLACE], in_stretches=True))
    assert rows_equal(actual_df, naive_lookback(bucketed_df, keys))


@pytest.mark.parametrize(
    ("rows_per_shard", "listed"), [(50, 1), (3, 2)], ids=["one", "too many"]
)
def test_bucketed_hot_key_lookback_matches_naive(
    skewed, monkeypatch, rows_per_shard, listed
):
    monkeypatch.setattr(joins, "ROWS_PER_SHARD", rows_per_shard)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 2)
    hot_keys = HotKeys.of(skewed, "key")
    assert len(hot_keys.hashes) == listed
    actual_df = apply_per_key(skewed, "key", [PLACE], hot_keys, looking_back)
    assert rows_equal(actual_df, naive_lookback(skewed, ["key"]))


def test_latency_of_heavily_duplicated_login_is_computed_across_buckets(
    spark, tiny_shards
):
    # One login: a raw message every second, and a clean message every 10 seconds from 0 to 190.
    seconds_df = spark.range(200).withColumn("is_raw", F.explode(F.lit([True, False])))
    arrivals_df = seconds_df.filter("is_raw or id % 10 = 0").selectExpr(
        "struct(string(null)) as login",
        "timestamp(id) as broker_time",
        "is_raw",
        "1 as count",
    )
    latency_df = compute_latencies(arrivals_df, deadline_micros=4_000_000).orderBy(
        "broker_time"
    )
    expected_cycle = [0, None, None, None, None, None, 4000, 3000, 2000, 1000]
    assert [
        row["latency_ms"] for row in latency_df.collect()
    ] == expected_cycle * 19 + [0] + [None] * 9


def test_range_buckets_stay_small_when_all_timestamps_are_equal(spark):
    bucketed_df = assign_range_buckets(
        spark.range(10_000).withColumn("time", F.lit(0)), ["time", "id"]
    )
    sizes = [
        row["count"] for row in bucketed_df.groupBy(RANGE_BUCKET).count().collect()
    ]
    assert sum(sizes) == 10_000
    assert max(sizes) <= 200 and len(sizes) <= 200


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, skewed, tiny_shards, how):
    rows = [{"key": key, VALUE: 1, "found": key.upper()} for key in "hab"]
    lookup_df = create_local_df(spark, rows, "key string, value bigint, found string")
    join_keys = ["key", VALUE]
    assert HotKeys.of(skewed, *join_keys).shards > 1
    assert rows_equal(
        lookup_join(skewed, lookup_df, join_keys, how),
        skewed.join(lookup_df, join_keys, how),
    )


def test_join_spreads_hot_key_across_partitions(spark, tiny_shards):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    df = session.range(3000).withColumn("key", F.greatest("id", F.lit(1500)))
    joined_df = lookup_join(df, session.range(3000).toDF("key"), ["key"])
    sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 3000
    assert max(sizes) < 1.5 * 3000 / 8


def test_all_hot_keys_are_sharded_by_row_count_when_limit_is_exceeded(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SHARD", 10)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 1)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    df = session.range(1, 4096).withColumn("key", F.length(F.bin("id")).cast("bigint"))
    hot_keys = HotKeys.of(df, "key")
    assert sorted(row["_shards"] for row in hot_keys.table.collect()) == [
        2,
        4,
        7,
        13,
        26,
        52,
        103,
        205,
    ]
    joined_df = lookup_join(df, session.range(20).toDF("key"), ["key"], hot=hot_keys)
    sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 4095
    assert max(sizes) < 1.5 * 4095 / 8


def test_broadcasts_only_tables_within_row_limit(spark):
    df = spark.range(3)
    assert broadcast_if_small(df, max_rows=2) is df
    assert broadcast_if_small(df, max_rows=3) is not df


def make_links_df(spark, links):
    rows = [{"user_id": user, "device_id": device} for user, device in links]
    return create_local_df(spark, rows, "user_id string, device_id string")


def make_flagged_devices_df(spark, devices):
    return create_local_df(
        spark, [{"device_id": device} for device in devices], "device_id string"
    )


def make_chain_links(length):
    return [(f"u{n + offset}", f"d{n}") for n in range(length) for offset in (0, 1)]


HUB_LINKS = [
    *(("guest", f"k{n}") for n in range(9)),
    *((f"v{n}", "k0") for n in range(9)),
    ("d0", "u0"),
]


def test_long_chain_converges_to_one_cluster_in_few_iterations(
    spark, tiny_shards, monkeypatch
):
    calls = []
    original_materialize = graph.materialize
    monkeypatch.setattr(
        graph, "materialize", lambda rows: calls.append(1) or original_materialize(rows)
    )
    links = make_chain_links(500) + HUB_LINKS
    clusters_df = graph.find_user_clusters(make_links_df(spark, links))
    assert to_multiset(records(clusters_df)) == to_multiset(
        brute_force.find_clusters(links)
    )
    assert len(calls) < 25


def test_hop_distances_break_ties_by_smallest_device_id(spark, tiny_shards):
    links = make_chain_links(6) + HUB_LINKS
    flagged = ["d5", "d0", "k3"]
    hops_df = graph.compute_hop_distances(
        make_links_df(spark, links), make_flagged_devices_df(spark, flagged)
    )
    assert to_multiset(records(hops_df)) == to_multiset(
        brute_force.hops(links, flagged)
    )


def test_long_chain_with_hubs_is_traversed_in_few_iterations(spark, monkeypatch):
    calls, original_extended = [], graph._extended
    monkeypatch.setattr(
        graph, "_extended", lambda *args: calls.append(1) or original_extended(*args)
    )
    kiosk_links = [(f"visitor{n}", f"d{n % 5 * 100}") for n in range(200)]
    second_device_links = [
        (user, f"spare {device}") for user, device in make_chain_links(500)[300:500]
    ]
    links = (
        make_chain_links(500)
        + HUB_LINKS
        + kiosk_links
        + second_device_links
        + [("guest", "d500")]
    )
    flagged = ["d0"]
    links.append(("u500", "d500"))
    actual = records(
        graph.compute_hop_distances(
            make_links_df(spark, links), make_flagged_devices_df(spark, flagged)
        )
    )
    assert to_multiset(actual) == to_multiset(brute_force.hops(links, flagged))
    assert max(row["hops"] for row in actual) > 500 and len(calls) < 48


def test_hop_distances_match_brute_force_on_random_graph(spark):
    rng = random.Random(8)
    links = {(f"u{rng.randrange(400)}", f"d{rng.randrange(400)}") for _ in range(800)}
    flagged = sorted({device for _, device in links})[::40]
    hops_df = graph.compute_hop_distances(
        make_links_df(spark, links), make_flagged_devices_df(spark, flagged)
    )
    assert to_multiset(records(hops_df)) == to_multiset(
        brute_force.hops(links, flagged)
    )


@pytest.mark.parametrize("steps", [1, 2, 5])
def test_risk_scores_match_brute_force_after_odd_and_even_steps(
    spark, tiny_shards, steps
):
    links = make_chain_links(4) + HUB_LINKS
    flagged = ["d0", "k3"]
    risk_df = graph.propagate_risk(
        make_links_df(spark, links), make_flagged_devices_df(spark, flagged), steps
    )
    risk_scores = {row["user_id"]: row["risk"] for row in records(risk_df)}
    assert risk_scores == pytest.approx(
        brute_force.compute_risk_scores(links, flagged, steps)
    )


def test_heavy_hitters_exclude_rare_values_with_colliding_hashes(spark, monkeypatch):
    monkeypatch.setattr(sketches, "_HASHES_PER_PLACE", 1)
    users = (
        ["guest"] * 30 + ["tied"] * 10 + ["short"] * 9 + [f"u{n}" for n in range(51)]
    )
    rows = [archived_login(user, 0) for user in users + [None] * 40]
    duplicates = [rows[40], rows[50]] * 20
    actual_df = sketches.find_heavy_hitters(
        make_archive_df(spark, rows + duplicates), one_in=10
    )
    assert sorted(
        collect_sorted_tuples(
            actual_df, "field_name", "field_value", "logins", "field_rows"
        )
    ) == [
        ("device_id", "d", 140, 140),
        ("user_id", "guest", 30, 100),
        ("user_id", "tied", 10, 100),
    ]
