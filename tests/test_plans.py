"""Physical-plan properties: no window without partition keys, no Python
evaluation, month pruning and pushed filters on the reading scan."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tanklevel.functions.calibration import calibrate
from tanklevel.plans import store_reports as sr
from tanklevel.plans import topic_reports as tr
from tanklevel.plans import workbook_jobs as wj

JOBS = [
    sr.fuel_level_at, sr.levels_at_targets, sr.smoothed_series, sr.daily_level_summary, sr.hourly_levels,
    sr.reading_gaps, sr.sampling_intervals, sr.fleet_latest_level, sr.late_row_impact, sr.heavy_hitter_devices,
    sr.approx_level_quantiles, tr.decode_json, tr.replayed_messages, wj.clean_readings, wj.duplicate_workbooks,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_global_window_and_no_python(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            assert "windowspecdefinition(" in line
            assert not re.search(r"windowspecdefinition\((ROWS|RANGE|specifiedwindowframe)", line), line
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def _formatted(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_point_query_prunes_month_and_day(spark, small_dir):
    plan = _formatted(sr.fuel_level_at(spark, small_dir))
    assert "EqualTo(ym,202501)" in plan
    assert "GreaterThanOrEqual(ts,2025-01-07T00:00)" in plan and "LessThan(ts,2025-01-08T00:00)" in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _formatted(sr.calibration_profile(spark, small_dir))
    assert "ReadSchema: struct<device_id:string,analog_in1:int>" in plan


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-40000, max_value=70000), min_size=2, max_size=30))
def test_calibration_is_monotone_and_bounded(spark, counts):
    df = spark.createDataFrame([(c,) for c in counts], "c int")
    rows = sorted((r.c, r.l) for r in df.select("c", calibrate("c").alias("l")).collect())
    for (c0, l0), (c1, l1) in zip(rows, rows[1:]):
        assert 0.0 <= l0 <= 70.0 and 0.0 <= l1 <= 70.0
        assert l1 <= l0 + 1e-12
