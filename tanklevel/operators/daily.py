"""Per-series reports over stored readings: levels per day, month and sensor.

Wherever a report only needs the level at a series' *last* reading it uses the
forward-decay sums as a plain aggregation (see ``operators.smoothing``); only
reports that need every reading's level run the sliced running window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tanklevel.functions.calibration import SEGMENT_NAMES, calibrate, round_half_even, segment
from tanklevel.functions.timecols import add_micros, day_of, midnight, month_key
from tanklevel.operators.lookup import answer_columns
from tanklevel.operators.series import DAY, ORDER, SLICE, Running, running_aggregate, with_series_columns
from tanklevel.operators.smoothing import day_sums, end_of_day_level, smoothed_levels, with_decay_terms
from tanklevel.settings import DECAY_SECONDS

KEY = "device_id"


def smoothed_series(readings: DataFrame, tau: float = DECAY_SECONDS) -> DataFrame:
    """Every reading with its day, litres and rounded smoothed level."""
    out = smoothed_levels(readings, keys=(KEY,), tau=tau)
    return out.select(KEY, "ts", day_of("ts").alias("day"), "analog_in1", "litres", "level")


def daily_level_summary(readings: DataFrame, tau: float = DECAY_SECONDS) -> DataFrame:
    """Per sensor-day: readings, first and last level, lowest and highest level, change."""
    levels = smoothed_series(readings, tau)
    out = levels.groupBy(KEY, "day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min_by("level", "ts").alias("first_level"),
        F.max_by("level", "ts").alias("last_level"),
        F.min("level").alias("min_level"),
        F.max("level").alias("max_level"),
    )
    return out.withColumn("change", round_half_even(F.col("last_level") - F.col("first_level")))


def end_of_day_levels(readings: DataFrame, tau: float = DECAY_SECONDS) -> DataFrame:
    """Per sensor-day: readings, last reading time and the level there, by aggregation."""
    return (
        with_decay_terms(readings, tau=tau).groupBy(KEY, day_of("ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("readings"), F.max("ts").alias("last_ts"), *day_sums())
        .select(KEY, "day", "readings", "last_ts", end_of_day_level().alias("level"))
    )


def monthly_level_summary(readings: DataFrame, tau: float = DECAY_SECONDS) -> DataFrame:
    """Per sensor and month: days with data, readings and mean/min/max end-of-day level."""
    eod = end_of_day_levels(readings, tau)
    return eod.groupBy(KEY, month_key(F.col("day").cast("timestamp_ntz")).alias("ym")).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("readings").cast("bigint").alias("readings"),
        F.avg("level").alias("mean_eod"),
        F.min("level").alias("min_eod"),
        F.max("level").alias("max_eod"),
    )


def earliest_reading(readings: DataFrame) -> DataFrame:
    """Per sensor-day: first reading time and the level there (mean litres of the rows at it)."""
    per_time = readings.groupBy(KEY, "ts").agg(
        F.sum(calibrate("analog_in1")).alias("_litres"), F.count(F.lit(1)).alias("_n")
    )
    first = per_time.groupBy(KEY, day_of("ts").alias("day")).agg(F.min(F.struct("ts", "_litres", "_n")).alias("_f"))
    return first.select(
        KEY, "day", F.col("_f.ts").alias("first_ts"),
        round_half_even(F.col("_f._litres") / F.col("_f._n")).alias("level"),
        F.col("_f._n").alias("readings_at_first"),
    )


def hourly_levels(readings: DataFrame, tau: float = DECAY_SECONDS) -> DataFrame:
    """The level on every hour of every sensor-day with readings, by forward lookup.

    The answer for hour ``h`` is the level of the day's first reading at or
    after ``h:00``: the first reading of hour ``h`` if there is one, else of the
    next hour with readings.  So the smoothed series is reduced to the first
    level of each hour (a partial aggregation), and the lookup is a window over
    at most 48 rows per sensor-day.
    """
    levels = smoothed_levels(readings, keys=(KEY,), tau=tau)
    firsts = levels.groupBy(KEY, day_of("ts").alias("day"), F.hour("ts").alias("hour")).agg(
        F.min_by("level", "ts").alias("_first"), F.lit(0).alias("_grid")
    )
    grid = firsts.select(KEY, "day").distinct().select(
        KEY, "day", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"),
        F.lit(None).cast("double").alias("_first"), F.lit(1).alias("_grid"),
    )
    later = (
        Window.partitionBy(KEY, "day").orderBy(F.col("hour").desc(), F.col("_grid").asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    answered = (
        firsts.unionByName(grid)
        .select(KEY, "day", "hour", "_grid", F.last("_first", ignorenulls=True).over(later).alias("_level"))
        .where(F.col("_grid") == 1)
    )
    return answered.select(KEY, "day", "hour", *answer_columns(F.col("_level")))


def fleet_latest_level(readings: DataFrame, devices: DataFrame, tau: float = DECAY_SECONDS) -> DataFrame:
    """Per sensor: latest reading time, the level there and the fitted vehicle."""
    per_day = (
        with_decay_terms(readings.select(KEY, "ts", "analog_in1"), tau=tau)
        .groupBy(KEY, day_of("ts").alias("day")).agg(F.max("ts").alias("last_ts"), *day_sums())
    )
    latest = per_day.groupBy(KEY).agg(F.max(F.struct("day", "last_ts", "_sum_vw", "_sum_w")).alias("_l"))
    latest = latest.select(KEY, F.col("_l.last_ts").alias("last_ts"), round_half_even(F.col("_l._sum_vw") / F.col("_l._sum_w")).alias("level"))
    fitted = devices.select(KEY, "vehicle_code")
    return latest.join(fitted, KEY, "left").select(KEY, "vehicle_code", "last_ts", "level")


def calibration_profile(readings: DataFrame) -> DataFrame:
    """Per sensor: how many counts fall in each calibration segment, clamped ends included."""
    seg = segment("analog_in1")
    return readings.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(seg == i).alias(name) for i, name in enumerate(SEGMENT_NAMES)],
    )


def _previous_time(readings: DataFrame) -> DataFrame:
    """Readings with ``_prev``: microseconds since midnight of the latest earlier
    distinct time of the same sensor-day (null for the first)."""
    framed = with_series_columns(readings, (KEY,), "ts")
    return running_aggregate(framed, [Running("_prev", "max", F.col(ORDER))], inclusive=False)


def reading_gaps(readings: DataFrame, max_gap_seconds: float = 3600.0) -> DataFrame:
    """Stretches longer than ``max_gap_seconds`` without a reading inside a sensor-day."""
    prev = _previous_time(readings.select(KEY, "ts"))
    gaps = prev.where((F.col(ORDER) - F.col("_prev")) > F.lit(int(max_gap_seconds * 1_000_000)))
    return gaps.select(
        KEY, F.col(DAY).alias("day"),
        add_micros(midnight(DAY), F.col("_prev")).alias("gap_start"),
        F.col("ts").alias("gap_end"),
        ((F.col(ORDER) - F.col("_prev")) / F.lit(1e6)).alias("gap_seconds"),
    ).dropDuplicates([KEY, "gap_start"])


def sampling_intervals(readings: DataFrame) -> DataFrame:
    """Per sensor-day with two or more distinct times: readings, intervals, median and max.

    Rows are dealt out once, by slice, and sorted there, which spills where memory is short;
    a table of all distinct times would have to lie in memory.  An interval lies between
    neighbours in a slice, or between the last time of a slice and the first of the next.
    """
    slices = [KEY, DAY, SLICE]
    timed = with_series_columns(readings.select(KEY, "ts"), (KEY,), "ts").select(*slices, ORDER)
    before = F.lag(ORDER).over(Window.partitionBy(*slices).orderBy(ORDER))
    inside = timed.select(KEY, DAY, (F.col(ORDER) - before).alias("_gap")).where("_gap > 0").withColumn("_n", F.lit(0).cast("bigint"))
    ends = timed.groupBy(*slices).agg(F.count("*").alias("_n"), F.min(ORDER).alias("_first"), F.max(ORDER).alias("_last"))
    last = F.lag("_last").over(Window.partitionBy(KEY, DAY).orderBy(SLICE))
    between = ends.select(KEY, DAY, (F.col("_first") - last).alias("_gap"), "_n")
    interval = F.col("_gap") / F.lit(1e6)
    out = inside.unionByName(between).groupBy(KEY, F.col(DAY).alias("day")).agg(
        F.sum("_n").alias("readings"),
        F.count(interval).alias("intervals"),
        F.percentile(interval, 0.5).alias("median_seconds"),
        F.max(interval).alias("max_seconds"),
    )
    return out.where(F.col("intervals") >= 1)


def flatline_days(readings: DataFrame, min_readings: int = 10) -> DataFrame:
    """Sensor-days with at least ``min_readings`` rows that all carry one count."""
    out = readings.groupBy(KEY, day_of("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("analog_in1").alias("analog_in1"),
        F.max("analog_in1").alias("_hi"),
    )
    return out.where((F.col("readings") >= min_readings) & (F.col("analog_in1") == F.col("_hi"))).drop("_hi")
