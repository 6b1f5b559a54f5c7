"""Jobs over the reading store and the registry.

Each function reads the tables it needs from ``data_dir`` (the folder holding
``fuel_readings.parquet`` and the other tables) and returns the lazy result.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tanklevel.functions.calibration import calibrate as calibrate_count
from tanklevel.functions.timecols import cut_to_seconds, day_of, month_key, wall_to_instant
from tanklevel.operators import as_known, audits, daily, kalman, refuels, sketches
from tanklevel.operators.lookup import answer_columns, level_at_time, levels_at_targets as lookup_targets, levels_from_sums, readings_of_asked_months
from tanklevel.operators.own_curves import own_litres
from tanklevel.operators.smoothing import decayed_average as decay
from tanklevel.settings import DEFAULT_TARGET, run_dir, tune_session
from tanklevel.sources.store import read_readings, read_sums, restrict_days, write_readings, write_sums
from tanklevel.sources.tables import read_table, table_path

KEY = "device_id"


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    tune_session(spark)
    return read_table(spark, data_dir, "fuel_readings")


def calendar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _readings(spark, data_dir)
    return r.select(KEY, "ts", day_of("ts").alias("day"), month_key("ts").alias("ym"))


def localize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _readings(spark, data_dir)
    return r.select(KEY, "ts", wall_to_instant("ts").alias("utc_instant"))


def calibrate(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _readings(spark, data_dir)
    return r.select(KEY, "ts", "analog_in1", calibrate_count("analog_in1").alias("litres"))


def decayed_average(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _readings(spark, data_dir).select(KEY, "ts", "analog_in1")
    out = decay(r.withColumn("_litres", calibrate_count("analog_in1")), "_litres", "ts", keys=(KEY,))
    return out.select(KEY, "ts", "analog_in1", "smoothed")


def own_curve_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Litres and smoothed level of every reading through its sensor's own calibration."""
    readings = _readings(spark, data_dir).select(KEY, "ts", "analog_in1")
    out = decay(own_litres(readings, read_table(spark, data_dir, "tank_calibrations")), "litres", "ts", keys=(KEY,))
    return out.select(KEY, "ts", "analog_in1", "calibrated_at", "litres", "smoothed")


def smoothed_series(spark: SparkSession, data_dir: str, first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    r = restrict_days(_readings(spark, data_dir), first_day, last_day)
    return daily.smoothed_series(r.select(KEY, "ts", "analog_in1"))


def daily_level_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.daily_level_summary(_readings(spark, data_dir).select(KEY, "ts", "analog_in1"))


def monthly_level_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.monthly_level_summary(_readings(spark, data_dir))


def earliest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.earliest_reading(_readings(spark, data_dir))


def hourly_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.hourly_levels(_readings(spark, data_dir).select(KEY, "ts", "analog_in1"))


def fleet_latest_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.fleet_latest_level(_readings(spark, data_dir), read_table(spark, data_dir, "tank_devices"))


def calibration_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.calibration_profile(_readings(spark, data_dir))


def reading_gaps(spark: SparkSession, data_dir: str, max_gap_seconds: float = 3600.0) -> DataFrame:
    return daily.reading_gaps(_readings(spark, data_dir), max_gap_seconds)


def sampling_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.sampling_intervals(_readings(spark, data_dir))


def flatline_days(spark: SparkSession, data_dir: str, min_readings: int = 10) -> DataFrame:
    return daily.flatline_days(_readings(spark, data_dir), min_readings)


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.duplicate_readings(_readings(spark, data_dir))


def store_month_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.store_month_stats(_readings(spark, data_dir))


def queryable_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.queryable_range(_readings(spark, data_dir))


def load_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.load_lag_report(_readings(spark, data_dir))


def clock_fault_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.clock_fault_readings(_readings(spark, data_dir))


def late_row_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.late_row_impact(_readings(spark, data_dir))


def silent_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.silent_devices(read_table(spark, data_dir, "tank_devices"), _readings(spark, data_dir))


def unregistered_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.unregistered_devices(
        _readings(spark, data_dir),
        read_table(spark, data_dir, "sensor_messages"),
        read_table(spark, data_dir, "workbooks"),
        read_table(spark, data_dir, "level_requests"),
        read_table(spark, data_dir, "tank_devices"),
    )


def heavy_hitter_devices(spark: SparkSession, data_dir: str, share: float = 0.05) -> DataFrame:
    return sketches.heavy_hitter_devices(_readings(spark, data_dir), share)


def approx_distinct_devices_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_devices_per_day(_readings(spark, data_dir))


def approx_level_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_level_quantiles(_readings(spark, data_dir).select(KEY, "ts", "analog_in1"))


def store_write(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Write every stored reading into a new month- and load-partitioned store
    (under the work folder unless ``store`` is given) and read it back."""
    tune_session(spark)
    path = store or os.path.join(run_dir(spark, "store_write"), "store")
    write_readings(read_table(spark, data_dir, "fuel_readings"), path)
    return read_readings(spark, path)


def store_scan(spark: SparkSession, data_dir: str, first_day: str = "2025-01-01", last_day: str = "2025-01-31") -> DataFrame:
    tune_session(spark)
    return read_readings(spark, table_path(data_dir, "fuel_readings"), first_day, last_day)


# ---------------------------------------------------------------- level lookups


def _month_of(target: str) -> int:
    """``yyyymm`` of a target time, used to prune month partitions."""
    t = dt.datetime.fromisoformat(target)
    return t.year * 100 + t.month


def fuel_level_at(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """Every sensor's level at one target time; sensors with nothing later that day
    get the no-data answer.  Only the target's month is read for the levels; the
    sensor list is a pruned scan of the ``device_id`` column."""
    readings = _readings(spark, data_dir)
    that_month = readings.where(F.col("ym") == _month_of(target))
    found = level_at_time(that_month.select(KEY, "ts", "analog_in1"), target)
    sensors = readings.select(KEY).distinct()
    joined = sensors.join(found, sensors[KEY].eqNullSafe(found[KEY]), "left").select(sensors[KEY], found["_level"])
    return joined.select(KEY, *answer_columns(F.col("_level")))


def single_tank_level_at(
    spark: SparkSession, data_dir: str, device: str | None = None, target: str = DEFAULT_TARGET
) -> DataFrame:
    """The endpoint's form: exactly one answer row for one sensor (null: the default tank)."""
    readings = _readings(spark, data_dir)
    mine = readings.where((F.col("ym") == _month_of(target)) & (F.col(KEY).isNull() if device is None else F.col(KEY) == device))
    found = level_at_time(mine.select("ts", "analog_in1"), target, keys=())
    return found.select(*answer_columns(F.col("_level")))


def fleet_level_at(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """Level of every registered sensor at one target time, with its vehicle."""
    readings = _readings(spark, data_dir)
    devices = read_table(spark, data_dir, "tank_devices").select(KEY, "vehicle_code")
    found = level_at_time(readings.where(F.col("ym") == _month_of(target)).select(KEY, "ts", "analog_in1"), target)
    joined = devices.join(found, KEY, "left")
    return joined.select(KEY, "vehicle_code", *answer_columns(F.col("_level")))


def distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged requests, one row per request id (repeated log rows are copies)."""
    return read_table(spark, data_dir, "level_requests").distinct()


def levels_at_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every logged request with the level at its target."""
    requests = distinct_requests(spark, data_dir).select("request_id", KEY, "target_ts")
    readings = _readings(spark, data_dir).select(KEY, "ts", "analog_in1", "ym")
    return lookup_targets(readings, requests).select("request_id", KEY, "target_ts", "fuel_level", "message")


def level_rollup(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Sums of every load, sensor and quarter hour, kept so that level lookups needn't read whole days.

    Every logged request is answered from them; the answers are written to ``answers``
    in ``path``, by default a new folder under the work folder.
    """
    path = path or run_dir(spark, "level_rollup")
    readings = _readings(spark, data_dir)
    write_sums(readings, path)
    requests = distinct_requests(spark, data_dir).select("request_id", KEY, "target_ts")
    sums = readings_of_asked_months(read_sums(spark, path), requests, "target_ts")
    rows = readings_of_asked_months(readings.select(KEY, "ts", "analog_in1", "ym"), requests, "target_ts")
    levels_from_sums(sums, rows, requests).write.parquet(os.path.join(path, "answers"))
    return read_sums(spark, path).drop("ym")


def answers_when_asked(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every logged request was told when it came in, beside today's answer."""
    readings = _readings(spark, data_dir).select(KEY, "ts", "analog_in1", "ym", "ingested_at")
    return as_known.answers_when_asked(readings, distinct_requests(spark, data_dir))


def unanswered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target day: requests, answered, no-data and unknown-sensor counts.

    Answers hold one row per request id, so counting rows counts requests."""
    answers = levels_at_targets(spark, data_dir)
    known = _readings(spark, data_dir).select(F.col(KEY).alias("_known")).where(F.col("_known").isNotNull()).distinct()
    tagged = answers.join(known, answers[KEY] == known["_known"], "left")
    unknown = F.col(KEY).isNotNull() & F.col("_known").isNull()
    return tagged.groupBy(day_of(cut_to_seconds("target_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("message").isNull()).alias("answered"),
        F.count_if(F.col("message").isNotNull()).alias("no_data"),
        F.count_if(unknown).alias("unknown_device"),
    )


# ---------------------------------------------------------------- whole histories


def refuel_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every refuelling of the fleet, found in readings whose clocks can be trusted."""
    readings = audits.without_clock_faults(_readings(spark, data_dir))
    return refuels.refuel_events(readings, read_table(spark, data_dir, "tank_devices"))


def kalman_level_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level and standard deviation by a Kalman filter at every reading time."""
    return kalman.kalman_levels(_readings(spark, data_dir))


def kalman_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, the process noise whose filter best predicts the next measurement."""
    return kalman.kalman_tuning(_readings(spark, data_dir))


# ------------------------------------------------------------- reference SQL
#
# Independent statements of what the jobs above return, written for DuckDB over
# the same tables (registered as views under their names).  Smoothing is
# written as the all-pairs definition and lookups as ASOF joins, so they share
# no plan with the Spark jobs.

# Litres of a raw count along the calibration knots (477,70), (2561,40), (4464,20), (5836,0).
LITRES_SQL = """CASE WHEN analog_in1 IS NULL THEN NULL
  WHEN analog_in1 <= 477 THEN 70.0::DOUBLE
  WHEN analog_in1 <= 2561 THEN 40.0::DOUBLE + 30.0::DOUBLE * (2561 - analog_in1)::DOUBLE / 2084.0::DOUBLE
  WHEN analog_in1 <= 4464 THEN 20.0::DOUBLE + 20.0::DOUBLE * (4464 - analog_in1)::DOUBLE / 1903.0::DOUBLE
  WHEN analog_in1 < 5836 THEN 20.0::DOUBLE * (5836 - analog_in1)::DOUBLE / 1372.0::DOUBLE
  ELSE 0.0::DOUBLE END"""

# Every reading with its litres and its decayed average over the earlier readings of its sensor-day.
SMOOTHED_READINGS_SQL = f"""WITH r AS (
  SELECT row_number() OVER () AS rid, device_id, coalesce(device_id, '') AS k, ts, CAST(ts AS DATE) AS day,
         analog_in1, {LITRES_SQL} AS litres
  FROM fuel_readings),
s AS (
  SELECT a.rid,
         sum(b.litres * exp(-(epoch_us(a.ts) - epoch_us(b.ts)) / 3600e6))
           / sum(exp(-(epoch_us(a.ts) - epoch_us(b.ts)) / 3600e6)) AS smoothed
  FROM r a JOIN r b ON a.k = b.k AND a.day = b.day AND b.ts <= a.ts
  GROUP BY a.rid)
SELECT r.device_id, r.ts, r.day, r.analog_in1, r.litres, s.smoothed, round_even(s.smoothed * 100, 0) / 100 AS level
FROM r JOIN s USING (rid)"""

CALIBRATE_SQL = f"SELECT device_id, ts, analog_in1, {LITRES_SQL} AS litres FROM fuel_readings"

CALENDAR_KEYS_SQL = """SELECT device_id, ts, CAST(ts AS DATE) AS day, CAST(year(ts) * 100 + month(ts) AS INTEGER) AS ym
FROM fuel_readings"""

LOCALIZE_TIMESTAMPS_SQL = "SELECT device_id, ts, ts AT TIME ZONE 'Asia/Tehran' AS utc_instant FROM fuel_readings"

SMOOTHED_SERIES_SQL = f"""SELECT device_id, ts, day, analog_in1, litres, level FROM ({SMOOTHED_READINGS_SQL})"""

DECAYED_AVERAGE_SQL = f"""SELECT device_id, ts, analog_in1, smoothed FROM ({SMOOTHED_READINGS_SQL})"""

OWN_CURVE_LEVELS_SQL = """WITH p AS (
  SELECT device_id, calibrated_at, analog_in1 AS c, avg(litres) AS l
  FROM tank_calibrations WHERE analog_in1 IS NOT NULL GROUP BY ALL
  UNION ALL SELECT NULL, NULL, * FROM (VALUES (477, 70.0::DOUBLE), (2561, 40.0), (4464, 20.0), (5836, 0.0))),
r AS (SELECT f.device_id, f.ts, f.analog_in1, c.device_id AS own, c.calibrated_at
  FROM fuel_readings f ASOF LEFT JOIN (SELECT DISTINCT device_id, calibrated_at FROM p WHERE device_id IS NOT NULL) c
  ON f.device_id = c.device_id AND f.ts >= c.calibrated_at),
u AS (SELECT DISTINCT own, calibrated_at, analog_in1 AS x FROM r),
e AS (SELECT own, u.calibrated_at, x,
    max(c) FILTER (c <= x) AS c0, arg_max(l, c) FILTER (c <= x) AS l0, min(c) FILTER (c >= x) AS c1, arg_min(l, c) FILTER (c >= x) AS l1
  FROM u JOIN p ON own IS NOT DISTINCT FROM p.device_id AND u.calibrated_at IS NOT DISTINCT FROM p.calibrated_at GROUP BY ALL),
v AS (SELECT r.*, CASE WHEN c0 IS NULL THEN l1 WHEN c1 IS NULL OR c0 = c1 THEN l0 ELSE l0 + (l1 - l0) * (x - c0) / (c1 - c0) END AS litres,
    exp(epoch_us(ts - date_trunc('day', ts)) / 3600e6) AS w
  FROM r LEFT JOIN e ON r.own IS NOT DISTINCT FROM e.own AND r.calibrated_at IS NOT DISTINCT FROM e.calibrated_at AND r.analog_in1 = x)
SELECT device_id, ts, analog_in1, calibrated_at, litres, sum(litres * w) OVER d / sum(w) OVER d AS smoothed FROM v
WINDOW d AS (PARTITION BY device_id, CAST(ts AS DATE) ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

DAILY_LEVEL_SUMMARY_SQL = f"""WITH l AS ({SMOOTHED_READINGS_SQL})
SELECT device_id, day, count(*) AS readings, arg_min(level, ts) AS first_level, arg_max(level, ts) AS last_level,
       min(level) AS min_level, max(level) AS max_level,
       round_even((arg_max(level, ts) - arg_min(level, ts)) * 100, 0) / 100 AS change
FROM l GROUP BY device_id, day"""

# End-of-day level: the level at each sensor-day's last reading.
END_OF_DAY_SQL = f"""WITH l AS ({SMOOTHED_READINGS_SQL})
SELECT device_id, day, count(*) AS readings, max(ts) AS last_ts, arg_max(level, ts) AS level
FROM l GROUP BY device_id, day"""

MONTHLY_LEVEL_SUMMARY_SQL = f"""WITH e AS ({END_OF_DAY_SQL})
SELECT device_id, CAST(year(day) * 100 + month(day) AS INTEGER) AS ym, count(*) AS days,
       CAST(sum(readings) AS BIGINT) AS readings, avg(level) AS mean_eod, min(level) AS min_eod, max(level) AS max_eod
FROM e GROUP BY ALL"""

EARLIEST_READING_SQL = f"""WITH r AS (SELECT device_id, coalesce(device_id, '') AS k, ts, CAST(ts AS DATE) AS day,
                  {LITRES_SQL} AS litres FROM fuel_readings),
f AS (SELECT k, day, min(ts) AS first_ts FROM r GROUP BY k, day)
SELECT any_value(r.device_id) AS device_id, f.day, f.first_ts,
       round_even(avg(r.litres) * 100, 0) / 100 AS level, count(*) AS readings_at_first
FROM f JOIN r ON r.k = f.k AND r.day = f.day AND r.ts = f.first_ts
GROUP BY f.k, f.day, f.first_ts"""

FLEET_LATEST_LEVEL_SQL = f"""WITH l AS ({SMOOTHED_READINGS_SQL}),
last AS (SELECT device_id, max(ts) AS last_ts FROM fuel_readings GROUP BY device_id)
SELECT last.device_id, d.vehicle_code, last.last_ts,
       (SELECT any_value(l.level) FROM l WHERE l.device_id IS NOT DISTINCT FROM last.device_id AND l.ts = last.last_ts) AS level
FROM last LEFT JOIN tank_devices d ON d.device_id = last.device_id"""

CALIBRATION_PROFILE_SQL = """SELECT device_id, count(*) AS rows,
  count(*) FILTER (WHERE analog_in1 <= 477) AS "full",
  count(*) FILTER (WHERE analog_in1 BETWEEN 478 AND 2561) AS upper,
  count(*) FILTER (WHERE analog_in1 BETWEEN 2562 AND 4464) AS middle,
  count(*) FILTER (WHERE analog_in1 BETWEEN 4465 AND 5835) AS lower,
  count(*) FILTER (WHERE analog_in1 >= 5836) AS empty
FROM fuel_readings GROUP BY device_id"""

# Distinct reading times of each sensor-day with the previous distinct time.
_DISTINCT_TIMES_SQL = """SELECT device_id, day, ts, lag(ts) OVER (PARTITION BY device_id, day ORDER BY ts) AS prev_ts, n
FROM (SELECT device_id, CAST(ts AS DATE) AS day, ts, count(*) AS n FROM fuel_readings GROUP BY ALL)"""

READING_GAPS_SQL = f"""SELECT device_id, day, prev_ts AS gap_start, ts AS gap_end,
       (epoch_us(ts) - epoch_us(prev_ts)) / 1e6 AS gap_seconds
FROM ({_DISTINCT_TIMES_SQL}) WHERE epoch_us(ts) - epoch_us(prev_ts) > 3600e6"""

SAMPLING_INTERVALS_SQL = f"""SELECT device_id, day, CAST(sum(n) AS BIGINT) AS readings, count(prev_ts) AS intervals,
       quantile_cont((epoch_us(ts) - epoch_us(prev_ts)) / 1e6, 0.5) AS median_seconds,
       max((epoch_us(ts) - epoch_us(prev_ts)) / 1e6) AS max_seconds
FROM ({_DISTINCT_TIMES_SQL}) GROUP BY device_id, day HAVING count(prev_ts) >= 1"""

FLATLINE_DAYS_SQL = """SELECT device_id, CAST(ts AS DATE) AS day, count(*) AS readings, min(analog_in1) AS analog_in1
FROM fuel_readings GROUP BY ALL HAVING count(*) >= 10 AND min(analog_in1) = max(analog_in1)"""

DUPLICATE_READINGS_SQL = """SELECT device_id, ts, analog_in1, count(*) AS copies, count(DISTINCT load_id) AS loads,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM fuel_readings GROUP BY device_id, ts, analog_in1 HAVING count(*) > 1"""

STORE_MONTH_STATS_SQL = """SELECT device_id, ym, count(*) AS rows, count(DISTINCT load_id) AS loads,
       count(DISTINCT CAST(ts AS DATE)) AS days, min(ts) AS first_ts, max(ts) AS last_ts
FROM fuel_readings GROUP BY device_id, ym"""

QUERYABLE_RANGE_SQL = """SELECT device_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS readings,
       count(DISTINCT CAST(ts AS DATE)) AS days
FROM fuel_readings GROUP BY device_id"""

LOAD_LAG_REPORT_SQL = """SELECT load_id, count(*) AS rows, min(ts) AS first_ts, max(ts) AS last_ts,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
       max((epoch_us(ingested_at) - epoch_us(ts AT TIME ZONE 'Asia/Tehran')) / 3600e6) AS max_lag_hours
FROM fuel_readings GROUP BY load_id"""

CLOCK_FAULT_READINGS_SQL = """SELECT device_id, ts, analog_in1, ingested_at, load_id,
       CASE WHEN epoch_us(ts AT TIME ZONE 'Asia/Tehran') > epoch_us(ingested_at) THEN 'ahead' ELSE 'stale' END AS fault
FROM fuel_readings
WHERE epoch_us(ts AT TIME ZONE 'Asia/Tehran') > epoch_us(ingested_at)
   OR epoch_us(ingested_at) - epoch_us(ts AT TIME ZONE 'Asia/Tehran') > 5184000e6"""

_ANSWERED_SQL = """SELECT q.request_id, arg_min(a.ts, a.ts) AS at
  FROM q JOIN r a ON a.k = q.k AND a.day = q.day AND a.ts >= q.second AND {known} GROUP BY 1"""
_LEVELS_SQL = """SELECT t.request_id, round_even(sum(b.litres * exp(-(epoch_us(t.at) - epoch_us(b.ts)) / 3600e6))
    / sum(exp(-(epoch_us(t.at) - epoch_us(b.ts)) / 3600e6)) * 100, 0) / 100 AS level
  FROM t{n} t JOIN q USING (request_id) JOIN r b ON b.k = q.k AND b.day = q.day AND b.ts <= t.at AND {known} GROUP BY 1"""
ANSWERS_WHEN_ASKED_SQL = f"""WITH r AS (SELECT coalesce(device_id, '') AS k, ts, CAST(ts AS DATE) AS day, ingested_at, {LITRES_SQL} AS litres FROM fuel_readings),
q AS (SELECT DISTINCT *, coalesce(device_id, '') AS k, date_trunc('second', target_ts) AS second, CAST(target_ts AS DATE) AS day FROM level_requests),
t1 AS ({_ANSWERED_SQL.format(known="a.ingested_at <= q.requested_at")}), t2 AS ({_ANSWERED_SQL.format(known="true")}),
l1 AS ({_LEVELS_SQL.format(n=1, known="b.ingested_at <= q.requested_at")}), l2 AS ({_LEVELS_SQL.format(n=2, known="true")})
SELECT q.request_id, device_id, target_ts, requested_at,
  coalesce(l1.level, 0) AS level_then, CASE WHEN l1.level IS NULL THEN 'No Valid Data Available' END AS message_then,
  coalesce(l2.level, 0) AS level_now, CASE WHEN l2.level IS NULL THEN 'No Valid Data Available' END AS message_now,
  l1.level IS DISTINCT FROM l2.level AS changed
FROM q LEFT JOIN l1 USING (request_id) LEFT JOIN l2 USING (request_id)"""

LATE_ROW_IMPACT_SQL = f"""WITH r AS (
  SELECT device_id, coalesce(device_id, '') AS k, ts, CAST(ts AS DATE) AS day, {LITRES_SQL} AS litres,
         epoch_us(ingested_at) > epoch_us(CAST(CAST(ts AS DATE) + 1 AS TIMESTAMP) AT TIME ZONE 'Asia/Tehran') AS late
  FROM fuel_readings),
lvl AS (
  SELECT k, day, late_only,
         round_even(sum(litres * exp(-(epoch_us(last_ts) - epoch_us(ts)) / 3600e6))
                    / sum(exp(-(epoch_us(last_ts) - epoch_us(ts)) / 3600e6)) * 100, 0) / 100 AS level
  FROM (SELECT r.*, false AS late_only, max(ts) OVER (PARTITION BY k, day) AS last_ts FROM r
        UNION ALL
        SELECT r.*, true AS late_only, max(ts) OVER (PARTITION BY k, day) AS last_ts FROM r WHERE NOT late)
  GROUP BY k, day, late_only),
c AS (SELECT k, day, any_value(device_id) AS device_id, count(*) AS readings, count(*) FILTER (WHERE late) AS late_rows
      FROM r GROUP BY k, day HAVING count(*) FILTER (WHERE late) > 0)
SELECT c.device_id, c.day, c.readings, c.late_rows, a.level AS level_all, o.level AS level_on_time,
       o.level IS NULL OR o.level <> a.level AS changed
FROM c JOIN lvl a ON a.k = c.k AND a.day = c.day AND NOT a.late_only
LEFT JOIN lvl o ON o.k = c.k AND o.day = c.day AND o.late_only"""

SILENT_DEVICES_SQL = """WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-12-01', DATE '2025-03-01', INTERVAL 1 DAY) t(d)),
seen AS (SELECT DISTINCT device_id, CAST(ts AS DATE) AS day FROM fuel_readings WHERE device_id IS NOT NULL)
SELECT t.device_id, t.vehicle_code, days.day
FROM tank_devices t JOIN days
  ON t.installed_at < CAST(days.day + 1 AS TIMESTAMP) AND (t.retired_at IS NULL OR t.retired_at > CAST(days.day AS TIMESTAMP))
WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.device_id = t.device_id AND s.day = days.day)"""

UNREGISTERED_DEVICES_SQL = """WITH ids AS (
  SELECT device_id AS id, 'r' AS src FROM fuel_readings
  UNION ALL SELECT decode(key), 'm' FROM sensor_messages
  UNION ALL SELECT device_id, 'w' FROM workbooks
  UNION ALL SELECT device_id, 'q' FROM level_requests)
SELECT id AS device_id, count(*) FILTER (WHERE src = 'r') AS readings, count(*) FILTER (WHERE src = 'm') AS messages,
       count(*) FILTER (WHERE src = 'w') AS workbooks, count(*) FILTER (WHERE src = 'q') AS requests
FROM ids WHERE id IS NOT NULL AND id NOT IN (SELECT device_id FROM tank_devices)
GROUP BY id"""

HEAVY_HITTER_DEVICES_SQL = """SELECT device_id, count(*) / (SELECT count(*) FROM fuel_readings) AS est_share
FROM fuel_readings GROUP BY device_id HAVING count(*) / (SELECT count(*) FROM fuel_readings) >= 0.05"""

STORE_WRITE_SQL = """SELECT device_id, ts, analog_in1, CAST(year(ts) * 100 + month(ts) AS INTEGER) AS ym, load_id, ingested_at
FROM fuel_readings"""

STORE_SCAN_SQL = """SELECT device_id, ts, analog_in1, ym, load_id, ingested_at FROM fuel_readings
WHERE CAST(ts AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-01-31'"""

# The level of each (sensor, target) at the first reading of the target's day at or after the target.
_TARGET_LEVELS_SQL = f"""ASOF LEFT JOIN (SELECT coalesce(device_id, '') AS k, day, ts, level FROM ({SMOOTHED_READINGS_SQL})) l
  ON l.k = t.k AND l.day = t.day AND l.ts >= t.target"""

FUEL_LEVEL_AT_SQL = f"""WITH t AS (SELECT DISTINCT device_id, coalesce(device_id, '') AS k, DATE '2025-01-07' AS day,
                   TIMESTAMP '2025-01-07 13:23:23' AS target FROM fuel_readings)
SELECT t.device_id, coalesce(l.level, 0.0) AS fuel_level,
       CASE WHEN l.level IS NULL THEN 'No Valid Data Available' END AS message
FROM t {_TARGET_LEVELS_SQL}"""

SINGLE_TANK_LEVEL_AT_SQL = f"""WITH t AS (SELECT '' AS k, DATE '2025-01-07' AS day, TIMESTAMP '2025-01-07 13:23:23' AS target)
SELECT coalesce(l.level, 0.0) AS fuel_level, CASE WHEN l.level IS NULL THEN 'No Valid Data Available' END AS message
FROM t {_TARGET_LEVELS_SQL}"""

FLEET_LEVEL_AT_SQL = f"""WITH t AS (SELECT device_id, vehicle_code, device_id AS k, DATE '2025-01-07' AS day,
                   TIMESTAMP '2025-01-07 13:23:23' AS target FROM tank_devices)
SELECT t.device_id, t.vehicle_code, coalesce(l.level, 0.0) AS fuel_level,
       CASE WHEN l.level IS NULL THEN 'No Valid Data Available' END AS message
FROM t {_TARGET_LEVELS_SQL}"""

LEVELS_AT_TARGETS_SQL = f"""WITH t AS (
  SELECT request_id, device_id, target_ts, coalesce(device_id, '') AS k, date_trunc('second', target_ts) AS target,
         CAST(target_ts AS DATE) AS day
  FROM (SELECT DISTINCT request_id, device_id, target_ts FROM level_requests))
SELECT t.request_id, t.device_id, t.target_ts, coalesce(l.level, 0.0) AS fuel_level,
       CASE WHEN l.level IS NULL THEN 'No Valid Data Available' END AS message
FROM t {_TARGET_LEVELS_SQL}"""

UNANSWERED_REQUESTS_SQL = f"""WITH a AS ({LEVELS_AT_TARGETS_SQL})
SELECT CAST(target_ts AS DATE) AS day, count(DISTINCT request_id) AS requests,
       count(*) FILTER (WHERE message IS NULL) AS answered, count(*) FILTER (WHERE message IS NOT NULL) AS no_data,
       count(*) FILTER (WHERE device_id IS NOT NULL
                        AND device_id NOT IN (SELECT device_id FROM fuel_readings WHERE device_id IS NOT NULL)) AS unknown_device
FROM a GROUP BY 1"""

HOURLY_LEVELS_SQL = f"""WITH t AS (
  SELECT device_id, coalesce(device_id, '') AS k, day, h AS hour, CAST(day AS TIMESTAMP) + h * INTERVAL 1 HOUR AS target
  FROM (SELECT DISTINCT device_id, CAST(ts AS DATE) AS day FROM fuel_readings), range(24) r(h))
SELECT t.device_id, t.day, CAST(t.hour AS INTEGER) AS hour, coalesce(l.level, 0.0) AS fuel_level,
       CASE WHEN l.level IS NULL THEN 'No Valid Data Available' END AS message
FROM t {_TARGET_LEVELS_SQL}"""

LEVEL_ROLLUP_SQL = f"""WITH r AS (
  SELECT load_id, device_id, ts, {LITRES_SQL} AS litres, time_bucket(INTERVAL 15 MINUTE, ts) AS slice_start FROM fuel_readings)
SELECT load_id, device_id, slice_start, count(*) AS readings, min(ts) AS first_ts, max(ts) AS last_ts,
       sum(exp(-(900 - epoch(ts - slice_start)) / 3600.0)) AS weight,
       sum(litres * exp(-(900 - epoch(ts - slice_start)) / 3600.0)) AS weighted_litres
FROM r GROUP BY ALL"""
