"""Slice sums beside the store: loads in any order, written again or stopped half way."""

import datetime as dt
import os
import random
import tempfile

import pytest
from tanklevel.plans import store_reports
from tests.compare import rows_of_spark, same_rows


@pytest.fixture
def path():
    return os.path.join(tempfile.mkdtemp(prefix="tanklevel-test-"), "store")


def _load(name, days, seed):
    rnd = random.Random(seed)
    rows = []
    for day in days:
        for _ in range(60):
            ts = dt.datetime(2025, 1 + day // 28, 1 + day % 28, rnd.randint(5, 20), rnd.randint(0, 59), rnd.randint(0, 59), 1000 * rnd.choice([0, 250]))
            rows.append((rnd.choice(["a", "b", None]), ts, rnd.choice([0, 900, 2561, 4000, 6000]), 202501 + day // 28, name, dt.datetime(2025, 3, 1)))
    return [*rows, *rows[:5]]


def test_logged_requests_are_answered_from_the_sums(spark, small_dir, path):
    store_reports.level_rollup(spark, small_dir, path)
    ok, why = same_rows(rows_of_spark(spark.read.parquet(f"{path}/answers")), rows_of_spark(store_reports.levels_at_targets(spark, small_dir)))
    assert ok, why
