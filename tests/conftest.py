"""Fixtures for a shared local Spark session and a fresh workspace per job test."""

import pytest

from gatetally.operators import joins
from gatetally.plans.stored_run import STATE_PARTITIONS
from gatetally.session import LOCAL_CHECKPOINT_SETTINGS, build_session
from tests.parallel import FUTURE_KEY, started_together
from tests.support import Workspace


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        STATE_PARTITIONS: "2",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session(
        "gatetally tests", "local[*]", settings | LOCAL_CHECKPOINT_SETTINGS
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def work(spark, tmp_path):
    return Workspace(spark, tmp_path)


@pytest.fixture
def tiny_shards(monkeypatch):
    """Treat any key with more than three rows as a hot key so small tables exercise skew joins."""
    monkeypatch.setattr(joins, "ROWS_PER_SHARD", 3)


@pytest.fixture(scope="module")
def side_by_side(request, spark, tmp_path_factory):
    """Run all tests in the module concurrently."""
    tests = [item for item in request.session.items if item.module is request.module]
    with started_together(tests, spark, tmp_path_factory):
        yield


def pytest_pyfunc_call(pyfuncitem):
    """Wait for a test already started by ``side_by_side`` instead of running it again."""
    if FUTURE_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[FUTURE_KEY].result()
    return True
