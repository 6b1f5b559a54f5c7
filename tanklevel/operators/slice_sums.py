"""Sums per sensor and quarter hour that add up, also over loads that come in late.

A level is a ratio of two sums over the readings of the day so far.  Those of whole
slices can be kept: each slice's weights are taken at its own end, so nothing in them
depends on other readings or loads, and sums of several loads are simply added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tanklevel.functions.calibration import calibrate
from tanklevel.functions.timecols import add_micros, day_of, micros_of_day, midnight
from tanklevel.operators.series import DAY, ORDER, SERIES, SLICE, with_series_columns
from tanklevel.settings import DECAY_SECONDS, SLICE_SECONDS


def slice_sums(readings: DataFrame, keys: Sequence[str] = ("load_id", "device_id"), tau: float = DECAY_SECONDS,
               slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """One row per ``keys`` and slice with readings: slice_start, readings, first_ts, last_ts, weight, weighted_litres.

    A reading weighs ``exp(-a/tau)``, ``a`` being the seconds from it to the end of its
    slice.  Readings without a count are counted but weigh nothing.
    """
    length = F.lit(slice_seconds * 1_000_000)
    timed = readings.select(*keys, "ts", day_of("ts").alias("_day"), calibrate("analog_in1").alias("_litres"), micros_of_day("ts").alias("_at"))
    framed = timed.select("*", (F.col("_at") % length).alias("_inside"))
    weight = F.exp((F.col("_inside") / F.lit(1e6) - F.lit(float(slice_seconds))) / F.lit(float(tau)))
    weighed = framed.select(
        *keys, "ts", "_day", (F.col("_at") - F.col("_inside")).alias("_start"), "_litres",
        F.when(F.col("_litres").isNotNull(), weight).otherwise(F.lit(0.0)).alias("_w"),
    )
    sums = weighed.groupBy(*keys, "_day", "_start").agg(
        F.count("*").alias("readings"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum("_w").alias("weight"),
        F.coalesce(F.sum(F.col("_litres") * F.col("_w")), F.lit(0.0)).alias("weighted_litres"),
    )
    start = add_micros(midnight("_day"), F.col("_start")).alias("slice_start")
    return sums.select(*keys, start, "readings", "first_ts", "last_ts", "weight", "weighted_litres")


def answering_slices(sums: DataFrame, targets: DataFrame, keys: Sequence[str], target_col: str, tau: float = DECAY_SECONDS,
                     slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """``targets`` with the slice that holds the first reading at or after each, and the sums before that slice.

    Takes distinct targets in whole seconds; adds the series columns, ``_litres_before``
    and ``_weight_before``, weighted from midnight on.  The slice is null where no reading follows that day.
    A task holds the slices and targets of a series-day, at most one target a second.
    """
    from_midnight = F.exp((F.col(SLICE) + 1) * F.lit(slice_seconds / tau))
    slices = with_series_columns(sums, keys, "slice_start", slice_seconds).groupBy(SERIES, DAY, SLICE).agg(
        F.max(micros_of_day("last_ts")).alias(ORDER),
        F.sum(F.col("weighted_litres") * from_midnight).alias("_v"),
        F.sum(F.col("weight") * from_midnight).alias("_w"),
    )
    earlier = Window.partitionBy(SERIES, DAY).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)

    def before(total: str) -> Column:
        return F.coalesce(F.sum(total).over(earlier), F.lit(0.0))

    slices = slices.select(SERIES, DAY, ORDER, F.struct(F.col(SLICE).alias("slice"), before("_v").alias("v"), before("_w").alias("w")).alias("_hit"))
    asked = with_series_columns(targets, keys, target_col, slice_seconds).select(SERIES, DAY, ORDER, F.col(target_col).alias("_target"))
    # Slices end one after the other: the first whose last reading isn't before the target holds the answer.
    not_before = Window.partitionBy(SERIES, DAY).orderBy(F.col(ORDER).desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = slices.unionByName(asked, allowMissingColumns=True).withColumn("_hit", F.min("_hit").over(not_before))
    return found.where(F.col("_target").isNotNull()).select(
        SERIES, DAY, ORDER, "_target", F.col("_hit.slice").alias(SLICE), F.col("_hit.v").alias("_litres_before"), F.col("_hit.w").alias("_weight_before")
    )
