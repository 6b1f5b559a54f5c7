"""Litres through each sensor's own calibration instead of the default curve."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tanklevel.functions.calibration import calibrate

KEY = "device_id"


def curves(calibrations: DataFrame) -> DataFrame:
    """One row per calibration: its ``points`` by count, and ``until``, when the sensor's next one begins.

    Steps without a count are left out; steps with one count become one point with
    their mean litres.
    """
    points = calibrations.where("analog_in1 IS NOT NULL").groupBy(KEY, "calibrated_at", "analog_in1").agg(F.avg("litres").alias("litres"))
    point = F.struct(F.col("analog_in1").cast("double").alias("count"), "litres")
    whole = points.groupBy(KEY, "calibrated_at").agg(F.array_sort(F.collect_list(point)).alias("points"))
    following = F.lead("calibrated_at").over(Window.partitionBy(KEY).orderBy("calibrated_at"))
    return whole.withColumn("until", following)


def litres_on(points: Column, count: Column) -> Column:
    """Litres of a count between the nearest points on either side; beyond the outermost, theirs."""
    x = count.cast("double")
    below = F.try_element_at(F.filter(points, lambda p: p["count"] <= x), F.lit(-1))
    above = F.try_element_at(F.filter(points, lambda p: p["count"] >= x), F.lit(1))
    share = (x - below["count"]) / F.nullif(above["count"] - below["count"], F.lit(0.0))
    return F.coalesce(below["litres"] + share * (above["litres"] - below["litres"]), below["litres"], above["litres"])


def own_litres(readings: DataFrame, calibrations: DataFrame) -> DataFrame:
    """Readings with ``calibrated_at`` and ``litres`` of the calibration in force, else of the default curve."""
    known = curves(calibrations).withColumnRenamed(KEY, "_device")
    in_force = (F.col(KEY) == F.col("_device")) & (F.col("ts") >= F.col("calibrated_at")) & (F.col("until").isNull() | (F.col("ts") < F.col("until")))
    litres = F.when(F.col("points").isNull(), calibrate("analog_in1")).otherwise(litres_on(F.col("points"), F.col("analog_in1")))
    return readings.join(known, in_force, "left").select(*readings.columns, "calibrated_at", litres.alias("litres"))
