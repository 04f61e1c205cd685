"""Physical plan checks for performance regressions that small datasets would not expose."""

import re

import pytest

from gatetally import schemas
from gatetally.jobs.archive import RebuildWindowStats
from gatetally.operators import codec, engagement, privacy
from gatetally.operators.logins import (
    apply_cleaning_rules,
    logins_from_clean,
    filter_has_user,
)
from gatetally.plans import audience, dashboard, estimates
from gatetally.plans.stored_run import read_archived_logins
from gatetally.sources.datasets import (
    ARCHIVE,
    CLEAN_TOPIC,
    RAW_TOPIC,
    read_messages,
    table_path,
)
from tests.support import get_sample_folder


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    return session


@pytest.fixture
def explained(capsys):
    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    return capture_plan


def get_shuffle_keys(plan):
    partitionings = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    return [set(re.findall(r"(\w+)#", keys)) for keys in partitionings]


def test_cleaning_avoids_shuffles_and_python_udfs(session, explained):
    messages_df = read_messages(session, get_sample_folder(), RAW_TOPIC)
    raw_df = codec.decode(messages_df, schemas.load_schema(schemas.RAW_LOGIN))
    plan = explained(codec.encode(apply_cleaning_rules(raw_df)))
    assert "Exchange" not in plan and "Python" not in plan
    assert "ReadSchema: struct<msg_key:binary,msg_value:binary>" in plan


def test_filters_do_not_reparse_json_and_unused_fields_are_pruned(session, explained):
    logins_df = logins_from_clean(
        read_messages(session, get_sample_folder(), CLEAN_TOPIC), ["user_id"]
    )
    plan = explained(
        filter_has_user(logins_df).filter("user_id <> '' and login_time > '2020-01-01'")
    )
    assert plan.count("StructField(user_id") == 1
    assert "device_id" not in plan


def test_archive_scan_uses_column_pruning_and_predicate_pushdown(session, explained):
    plan = explained(audience.login_streaks(session, get_sample_folder()))
    assert "ReadSchema: struct<user_id:string,login_epoch:bigint>" in plan
    assert (
        "IsNotNull(user_id)" in plan
        and "LessThanOrEqual(login_epoch,253402300799)" in plan
    )


def test_date_filter_is_pushed_down_to_scan(session, explained):
    location = table_path(get_sample_folder(), ARCHIVE)
    job = RebuildWindowStats(
        archive_location=location, table_location="t", first_date="2024-01-01"
    )
    assert "GreaterThanOrEqual(login_epoch,1704067200)" in explained(
        job.archive(session)
    )


def test_k_anonymous_counts_applies_group_limit_before_shuffle(session, explained):
    plan = explained(
        privacy.k_anonymous_counts(read_archived_logins(session, get_sample_folder()))
    )
    assert re.search(r"WindowGroupLimit .* 5, Partial", plan)


def test_cube_does_not_shuffle_ids_after_fan_out(session, explained):
    shuffle_keys = get_shuffle_keys(
        explained(audience.login_cube(session, get_sample_folder()))
    )
    assert any("id" in keys for keys in shuffle_keys)
    assert not any({"id", "by_locale"} <= keys for keys in shuffle_keys)


@pytest.mark.parametrize("logins", [5_000_000, 50_000_000])
@pytest.mark.parametrize("dimensions", ["abc", "abcde"])
def test_cube_fan_out_per_partition_is_bounded(session, explained, logins, dimensions):
    columns = ("partition_no", "msg_offset", "user_id", "device_id", *dimensions)
    df = session.range(logins).selectExpr(*(f"id as {name}" for name in columns))
    plan = explained(engagement.build_login_cube(df, list(dimensions)))
    [(num_partitions, shuffle_origin)] = re.findall(
        r"hashpartitioning\(kind#\w+, id#\w+, (\d+)\), (\w+)", plan
    )
    assert 2 * logins * 2 ** len(dimensions) / int(num_partitions) <= 2_000_000
    # Adaptive query execution coalesces partitions for every other shuffle origin.
    assert shuffle_origin == "REPARTITION_BY_NUM"


@pytest.mark.parametrize(
    "plan", [dashboard.state_visit_totals, estimates.device_audience_overlap]
)
def test_totals_and_sketches_use_one_hash_partitioned_shuffle(session, explained, plan):
    assert len(get_shuffle_keys(explained(plan(session, get_sample_folder())))) == 1
