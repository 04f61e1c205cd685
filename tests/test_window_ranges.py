"""Tests that bitmap-based window counts match Spark's built-in window aggregation."""

import random

import pytest

from gatetally.operators.logins import logins_from_archive
from gatetally.operators.window_ranges import (
    count_distinct_per_window,
    with_window_range,
)
from gatetally.operators.windows import (
    CountConfig,
    WindowConfig,
    flatten_window,
    compute_window_stats,
)
from tests.support import START, make_archive_df, archived_login, to_multiset, records


@pytest.mark.parametrize(
    ("duration", "slide"),
    [(30, 10), (25, 10), (7, 7), (64, 1), (150, 1)],
    ids=["usual", "uneven", "tumbling", "one block long", "several blocks long"],
)
def test_bitmap_counts_match_spark_windows_before_and_after_epoch(
    spark, duration, slide
):
    rng = random.Random(duration)
    rows = [
        archived_login(
            rng.choice(["a", "b", "c", "", None]),
            rng.randrange(-1500, 1500) - START,
            locale=rng.choice(["CA", None]),
            device_id=rng.choice(["a", "d", None]),
        )
        for _ in range(200)
    ]
    logins_df = logins_from_archive(make_archive_df(spark, rows))
    window_config = WindowConfig(f"{duration} seconds", f"{slide} seconds")
    actual_df = count_distinct_per_window(
        with_window_range(logins_df, window_config), window_config
    )
    expected_df = flatten_window(
        compute_window_stats(logins_df, window_config, CountConfig(exact=True))
    )
    assert to_multiset(records(actual_df)) == to_multiset(records(expected_df))
