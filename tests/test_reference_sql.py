"""Every job with a reference statement returns the same rows as DuckDB, on the
small tables and on the odd tables (nulls, repeated rows and repeated keys)."""

import pytest

from tanklevel.plans import store_reports as sr
from tanklevel.plans import stream_jobs as sj
from tanklevel.plans import topic_reports as tr
from tanklevel.plans import workbook_jobs as wj
from tests.compare import duck, rows_of_duck, rows_of_spark, same_rows

CASES = {
    "calibrate": (sr.calibrate, sr.CALIBRATE_SQL),
    "calendar_keys": (sr.calendar_keys, sr.CALENDAR_KEYS_SQL),
    "localize_timestamps": (sr.localize_timestamps, sr.LOCALIZE_TIMESTAMPS_SQL),
    "smoothed_series": (sr.smoothed_series, sr.SMOOTHED_SERIES_SQL),
    "decayed_average": (sr.decayed_average, sr.DECAYED_AVERAGE_SQL),
    "own_curve_levels": (sr.own_curve_levels, sr.OWN_CURVE_LEVELS_SQL),
    "daily_level_summary": (sr.daily_level_summary, sr.DAILY_LEVEL_SUMMARY_SQL),
    "monthly_level_summary": (sr.monthly_level_summary, sr.MONTHLY_LEVEL_SUMMARY_SQL),
    "earliest_reading": (sr.earliest_reading, sr.EARLIEST_READING_SQL),
    "fleet_latest_level": (sr.fleet_latest_level, sr.FLEET_LATEST_LEVEL_SQL),
    "calibration_profile": (sr.calibration_profile, sr.CALIBRATION_PROFILE_SQL),
    "reading_gaps": (sr.reading_gaps, sr.READING_GAPS_SQL),
    "sampling_intervals": (sr.sampling_intervals, sr.SAMPLING_INTERVALS_SQL),
    "flatline_days": (sr.flatline_days, sr.FLATLINE_DAYS_SQL),
    "duplicate_readings": (sr.duplicate_readings, sr.DUPLICATE_READINGS_SQL),
    "store_month_stats": (sr.store_month_stats, sr.STORE_MONTH_STATS_SQL),
    "queryable_range": (sr.queryable_range, sr.QUERYABLE_RANGE_SQL),
    "load_lag_report": (sr.load_lag_report, sr.LOAD_LAG_REPORT_SQL),
    "clock_fault_readings": (sr.clock_fault_readings, sr.CLOCK_FAULT_READINGS_SQL),
    "late_row_impact": (sr.late_row_impact, sr.LATE_ROW_IMPACT_SQL),
    "silent_devices": (sr.silent_devices, sr.SILENT_DEVICES_SQL),
    "unregistered_devices": (sr.unregistered_devices, sr.UNREGISTERED_DEVICES_SQL),
    "heavy_hitter_devices": (sr.heavy_hitter_devices, sr.HEAVY_HITTER_DEVICES_SQL),
    "store_write": (sr.store_write, sr.STORE_WRITE_SQL),
    "store_scan": (sr.store_scan, sr.STORE_SCAN_SQL),
    "fuel_level_at": (sr.fuel_level_at, sr.FUEL_LEVEL_AT_SQL),
    "single_tank_level_at": (sr.single_tank_level_at, sr.SINGLE_TANK_LEVEL_AT_SQL),
    "fleet_level_at": (sr.fleet_level_at, sr.FLEET_LEVEL_AT_SQL),
    "levels_at_targets": (sr.levels_at_targets, sr.LEVELS_AT_TARGETS_SQL),
    "level_rollup": (sr.level_rollup, sr.LEVEL_ROLLUP_SQL),
    "answers_when_asked": (sr.answers_when_asked, sr.ANSWERS_WHEN_ASKED_SQL),
    "unanswered_requests": (sr.unanswered_requests, sr.UNANSWERED_REQUESTS_SQL),
    "hourly_levels": (sr.hourly_levels, sr.HOURLY_LEVELS_SQL),
}
CASES.update(getattr(tr, "REFERENCE_CASES", {}))
CASES.update(getattr(wj, "REFERENCE_CASES", {}))
CASES.update(getattr(sj, "REFERENCE_CASES", {}))


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, small_dir, odd_dir, name, which):
    data_dir = small_dir if which == "small" else odd_dir
    job, sql = CASES[name]
    df = job(spark, data_dir)
    ok, why = same_rows(rows_of_spark(df), rows_of_duck(duck(data_dir), sql, df.columns))
    assert ok, f"{name} on {which}: {why}"
