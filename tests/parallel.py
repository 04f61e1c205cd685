"""Run tests concurrently, since Spark jobs on tiny inputs mostly wait and leave most cores idle."""

import inspect
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from tests.support import Workspace

FUTURE_KEY = pytest.StashKey[Future]()


@contextmanager
def started_together(tests, spark, tmp_path_factory):
    """Submit tests whose only fixture arguments are ``spark`` and ``work`` to a thread pool.

    Each test gets its own Spark session and workspace.
    """
    with ThreadPoolExecutor(max_workers=5) as pool:
        for test in tests:
            params = test.callspec.params if hasattr(test, "callspec") else {}
            if inspect.signature(test.function).parameters.keys() - params == {
                "spark",
                "work",
            }:
                work = Workspace(spark.newSession(), tmp_path_factory.mktemp("work"))
                future = pool.submit(
                    test.function, spark=work.spark, work=work, **params
                )
                test.stash[FUTURE_KEY] = future
        yield
        pool.shutdown(cancel_futures=True)
