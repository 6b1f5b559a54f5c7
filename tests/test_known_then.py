"""Levels from readings with two clocks, and reports that must not hold all reading times at once."""

import datetime as dt
import re

from pyspark.sql import functions as F

from tanklevel.functions.timecols import micros_of_day
from tanklevel.operators.audits import without_clock_faults
from tanklevel.operators.daily import sampling_intervals

READINGS = "device_id string, ts timestamp_ntz, analog_in1 int, ingested_at timestamp"
DAY = dt.datetime(2025, 1, 7)


def _at(*clock):
    return dt.datetime(2025, 1, 7, *clock)


def test_sampling_intervals_keep_no_table_of_reading_times(spark):
    times = [_at(0, 0, 1), _at(0, 0, 1), _at(0, 0, 3), _at(0, 14, 59), _at(0, 15), _at(23)]
    report = sampling_intervals(spark.createDataFrame([(None, t, 1, DAY) for t in times], READINGS))
    assert [tuple(row) for row in report.collect()] == [(None, DAY.date(), 6, 4, 449.0, 81900.0)]
    assert not re.search(r"keys=\[device_id#\d+, ts#", report._jdf.queryExecution().executedPlan().toString())


def test_clock_faults_start_beyond_their_bounds(spark):
    stored = dt.datetime(2025, 3, 8, 12, tzinfo=dt.UTC)  # 15:30 on the sensors' clocks
    wall = dt.datetime(2025, 3, 8, 15, 30)
    ages = [dt.timedelta(0), dt.timedelta(microseconds=-1), dt.timedelta(days=60), dt.timedelta(days=60, microseconds=1)]
    rows = spark.createDataFrame([("d", wall - age, i, stored) for i, age in enumerate(ages)], READINGS)
    assert sorted(row["analog_in1"] for row in without_clock_faults(rows).collect()) == [0, 2]


def test_time_of_day_is_exact_in_every_session_zone(spark):
    times = ["0001-01-01 00:00:00.000001", "1969-12-31 23:59:59.999999", "2025-03-30 02:30:00.25"]
    rows = spark.createDataFrame([(t,) for t in times], "t string").select(micros_of_day(F.col("t").cast("timestamp_ntz")).alias("m"))
    try:
        for zone in ("America/New_York", "Europe/Berlin", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert [row["m"] for row in rows.collect()] == [1, 86_399_999_999, 9_000_250_000]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
