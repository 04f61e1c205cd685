"""Run all corpus tests concurrently."""

from pathlib import Path

import pytest

from tests.parallel import started_together


@pytest.fixture(scope="package", autouse=True)
def all_side_by_side(request, spark, tmp_path_factory):
    tests = [
        item
        for item in request.session.items
        if item.path.parent == Path(__file__).parent
    ]
    with started_together(tests, spark, tmp_path_factory):
        yield
