"""Audits of the reading store: repeats, loads, clocks, late rows and coverage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tanklevel.functions.timecols import day_of, hours_between_instants, instant_micros, midnight, wall_to_instant
from tanklevel.operators.smoothing import day_sums, end_of_day_level, with_decay_terms
from tanklevel.settings import DECAY_SECONDS, SENSOR_ZONE

KEY = "device_id"


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """Groups of rows equal in sensor, time and count that occur more than once."""
    out = readings.groupBy(KEY, "ts", "analog_in1").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("load_id").alias("loads"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    return out.where(F.col("copies") > 1)


def store_month_stats(readings: DataFrame) -> DataFrame:
    """Per sensor and month partition: rows, loads, days with data and time range."""
    return readings.groupBy(KEY, "ym").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("load_id").alias("loads"),
        F.count_distinct(day_of("ts")).alias("days"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def queryable_range(readings: DataFrame) -> DataFrame:
    """Per sensor: first and last reading time, readings and days with data."""
    return readings.groupBy(KEY).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct(day_of("ts")).alias("days"),
    )


def load_lag_report(readings: DataFrame, zone: str = SENSOR_ZONE) -> DataFrame:
    """Per load: rows, reading and arrival ranges, and the worst reading-to-storage delay."""
    lag = hours_between_instants(wall_to_instant("ts", zone), F.col("ingested_at"))
    return readings.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.max(lag).alias("max_lag_hours"),
    )


def _with_fault(readings: DataFrame, stale_days: int, zone: str) -> DataFrame:
    """Readings with ``fault``: ``ahead`` or ``stale``, null where the clock can be trusted."""
    ahead_by = instant_micros(wall_to_instant("ts", zone)) - instant_micros("ingested_at")
    fault = (
        F.when(ahead_by > 0, F.lit("ahead"))
        .when(-ahead_by > F.lit(stale_days * 86_400 * 1_000_000), F.lit("stale"))
    )
    return readings.withColumn("fault", fault)


def clock_fault_readings(readings: DataFrame, stale_days: int = 60, zone: str = SENSOR_ZONE) -> DataFrame:
    """Readings whose clock is ahead of their arrival, or more than ``stale_days`` behind it."""
    out = _with_fault(readings, stale_days, zone).where(F.col("fault").isNotNull())
    return out.select(KEY, "ts", "analog_in1", "ingested_at", "load_id", "fault")


def without_clock_faults(readings: DataFrame, stale_days: int = 60, zone: str = SENSOR_ZONE) -> DataFrame:
    """The readings that :func:`clock_fault_readings` doesn't report."""
    ahead_by = instant_micros(wall_to_instant("ts", zone)) - instant_micros("ingested_at")
    stale = F.lit(stale_days * 86_400 * 1_000_000)
    # From -stale to 0, written with one mention of the costly difference.
    return readings.where(F.coalesce(F.abs(ahead_by * 2 + stale) <= stale, F.lit(True)))


def late_row_impact(readings: DataFrame, tau: float = DECAY_SECONDS, zone: str = SENSOR_ZONE) -> DataFrame:
    """Per sensor-day with rows stored after the day ended: end-of-day level with
    and without those rows."""
    day = day_of("ts")
    day_end = wall_to_instant(midnight(F.date_add(day, 1)), zone)
    late = instant_micros("ingested_at") > instant_micros(day_end)
    staged = with_decay_terms(readings.select(KEY, "ts", "analog_in1", day.alias("day"), late.alias("_late")), tau=tau)
    out = staged.groupBy(KEY, "day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if("_late").alias("late_rows"),
        *day_sums(),
        *day_sums(where=~F.col("_late"), suffix="_on_time"),
    )
    out = out.where(F.col("late_rows") > 0).select(
        KEY, "day", "readings", "late_rows",
        end_of_day_level().alias("level_all"),
        end_of_day_level("_on_time").alias("level_on_time"),
    )
    return out.withColumn(
        "changed", F.col("level_on_time").isNull() | (F.col("level_on_time") != F.col("level_all"))
    )


def silent_devices(
    devices: DataFrame,
    readings: DataFrame,
    first_day: str = "2024-12-01",
    last_day: str = "2025-02-28",
) -> DataFrame:
    """Registered sensors that were active on a day of the span but stored nothing that day.

    A device is active on day D when fitted before D ends and not retired before
    D starts.  Spare probes, which have no vehicle, count like any other.
    """
    d0, d1 = dt.date.fromisoformat(first_day), dt.date.fromisoformat(last_day)
    days = F.explode(F.sequence(F.lit(d0), F.lit(d1))).alias("day")
    active = devices.select(KEY, "vehicle_code", "installed_at", "retired_at", days).where(
        (F.col("installed_at") < midnight(F.date_add("day", 1)))
        & (F.col("retired_at").isNull() | (F.col("retired_at") > midnight("day")))
    )
    seen = readings.where(F.col(KEY).isNotNull()).select(KEY, day_of("ts").alias("day")).distinct()
    return active.join(seen, [KEY, "day"], "left_anti").select(KEY, "vehicle_code", "day")


def unregistered_devices(
    readings: DataFrame, messages: DataFrame, workbooks: DataFrame, requests: DataFrame, devices: DataFrame
) -> DataFrame:
    """Sensor ids used in any source but missing from the registry, with rows per source."""
    sources = [
        ("readings", readings.select(F.col(KEY).alias("_id"))),
        ("messages", messages.select(F.col("key").cast("string").alias("_id"))),
        ("workbooks", workbooks.select(F.col(KEY).alias("_id"))),
        ("requests", requests.select(F.col(KEY).alias("_id"))),
    ]
    tagged = None
    for name, ids in sources:
        t = ids.where(F.col("_id").isNotNull()).withColumn("_src", F.lit(name))
        tagged = t if tagged is None else tagged.unionByName(t)
    counted = tagged.groupBy("_id").agg(*[F.count_if(F.col("_src") == n).alias(n) for n, _ in sources])
    known = devices.select(F.col(KEY).alias("_id"))
    out = counted.join(known, "_id", "left_anti")
    return out.select(F.col("_id").alias(KEY), *[F.col(n).cast("bigint").alias(n) for n, _ in sources])
