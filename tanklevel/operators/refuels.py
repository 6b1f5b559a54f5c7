"""Refuelling events: climbs of the smoothed level, found over a sensor's whole history.

A climb starts at its lowest level and ends at its highest, and on the way never falls by
``max_drop`` or more.  Read in order of time, at most one climb is open: it ends when a level
falls to its start or by ``max_drop`` from its top, and there the next one starts.  So what a
stretch of readings does to a climb that enters it depends on three things only: its lowest
level, its highest, and whether it ends every climb by itself (see ``operators.stretches``).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tanklevel.functions.calibration import round_half_even
from tanklevel.functions.timecols import add_micros, epoch_micros
from tanklevel.operators.smoothing import smoothed_levels
from tanklevel.operators.stretches import STRETCH_SECONDS, Numbers, Scan, scan_stretches
from tanklevel.settings import run_dir

KEY = "device_id"
MAX_DROP = 2.0
MIN_RISE = 10.0


def climb_scan(max_drop: float, min_rise: float) -> Scan:
    """Climbs of levels in hundredths of a litre; a state is (start, its level, top, its level)."""
    drop, rise = round(max_drop * 100), round(min_rise * 100)

    def ends(climb: Numbers, level: float) -> bool:
        return level <= climb[1] or climb[3] - level >= drop

    def taken(climb: Numbers, at: int, level: float) -> None:
        if level > climb[3]:
            climb[2:] = [at, level]

    def replay(state: Numbers | None, rows: Iterable[tuple[int, float]]) -> Iterator[Numbers]:
        for at, level in rows:
            if state is None or ends(state, level):
                if state is not None and state[3] - state[1] >= rise:
                    yield state
                state = [at, level, at, level]
            taken(state, at, level)

    def summarise(rows: Iterable[tuple[int, float]]) -> Numbers:
        climb, low, high, falls = None, None, None, False
        for at, level in rows:
            if climb is None or ends(climb, level):
                climb = [at, level, at, level]
            taken(climb, at, level)
            low = level if low is None else min(low, level)
            if high is None or level > high[1]:
                high = (at, level)
            falls = falls or high[1] - level >= drop
        return [low, *high, float(falls), *climb]

    def enter(state: Numbers | None, summary: Numbers) -> Numbers:
        low, top, high, falls, *last = summary
        if state is None or falls or ends(state, low):
            return last
        state = list(state)
        taken(state, top, high)
        return state

    return Scan(summarise, enter, replay)


def refuel_events(readings: DataFrame, devices: DataFrame, max_drop: float = MAX_DROP, min_rise: float = MIN_RISE,
                  stretch_seconds: int = STRETCH_SECONDS) -> DataFrame:
    """Every climb of at least ``min_rise`` litres, with the litres used since the one before."""
    if min_rise < max_drop:
        raise ValueError("a refuelling must rise by more than the drop it may hold")
    spark = readings.sparkSession
    path = f"{run_dir(spark, 'refuels')}/levels"
    levels = smoothed_levels(readings.select(KEY, "ts", "analog_in1"), keys=(KEY,)).groupBy(KEY, "ts").agg(F.first("level").alias("level"))
    levels.select(KEY, epoch_micros("ts").alias("at"), F.rint(F.col("level") * 100).alias("value")).write.parquet(path)
    climbs, last = scan_stretches(spark.read.parquet(path), [KEY], climb_scan(max_drop, min_rise), stretch_seconds)
    climbs = climbs.unionByName(last.withColumnRenamed("state", "result").where(F.col("result")[3] - F.col("result")[1] >= min_rise * 100))

    def time(i: int) -> Column:
        return add_micros(F.lit("1970-01-01").cast("timestamp_ntz"), F.col("result")[i].cast("long"))

    events = climbs.select(KEY, time(0).alias("start_ts"), time(2).alias("end_ts"), (F.col("result")[1] / 100).alias("level_before"), (F.col("result")[3] / 100).alias("level_after"))
    before = F.lag("level_after").over(Window.partitionBy(KEY).orderBy("start_ts"))
    events = events.withColumn("litres_added", round_half_even(F.col("level_after") - F.col("level_before")))
    events = events.withColumn("used_before", round_half_even(before - F.col("level_before")))
    return events.join(devices.select(KEY, "vehicle_code"), KEY, "left").select(
        KEY, "vehicle_code", "start_ts", "end_ts", "level_before", "level_after", "litres_added", "used_before"
    )
