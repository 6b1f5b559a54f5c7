"""Approximate reports against exact answers: distinct sensors within 5 %,
level quantiles within one percent of rank."""

from collections import defaultdict

from tanklevel.plans import store_reports as sr
from tests.compare import duck


def test_distinct_devices_within_five_percent(spark, small_dir):
    got = {r.day: (r.readings, r.devices) for r in sr.approx_distinct_devices_per_day(spark, small_dir).collect()}
    exact = duck(small_dir).sql(
        "SELECT CAST(ts AS DATE) AS day, count(*) AS n, count(DISTINCT device_id) AS d FROM fuel_readings GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for day, n, d in exact:
        readings, devices = got[day]
        assert readings == n
        assert abs(devices - d) <= 0.05 * d


def test_level_quantiles_within_one_percent_rank(spark, small_dir):
    levels = defaultdict(list)
    for r in sr.smoothed_series(spark, small_dir).collect():
        levels[(r.device_id, r.day.year * 100 + r.day.month)].append(r.level)
    rows = sr.approx_level_quantiles(spark, small_dir).collect()
    assert len(rows) == len(levels)
    for r in rows:
        values = levels[(r.device_id, r.ym)]
        n = len(values)
        assert r.readings == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in values
            below = sum(1 for x in values if x < v)
            at_most = sum(1 for x in values if x <= v)
            assert below <= q * n + 0.01 * n
            assert at_most >= q * n - 0.01 * n
