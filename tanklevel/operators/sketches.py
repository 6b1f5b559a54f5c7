"""Approximate and frequency reports over the reading store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tanklevel.functions.timecols import day_of
from tanklevel.operators.daily import smoothed_series
from tanklevel.settings import DECAY_SECONDS

KEY = "device_id"


def heavy_hitter_devices(readings: DataFrame, share: float = 0.05) -> DataFrame:
    """Sensors holding at least ``share`` of all rows, with their share.

    Counts per sensor are combined map-side (partial aggregation), so a sensor
    holding a third of the rows costs one counter per task; the table total is
    a scalar subquery.  The shares reported are exact, well inside any error
    an approximate sketch would allow.
    """
    total = readings.select(F.count(F.lit(1))).scalar()
    per_device = readings.groupBy(KEY).agg(F.count(F.lit(1)).alias("_n"))
    out = per_device.select(KEY, (F.col("_n") / total).alias("est_share"))
    return out.where(F.col("est_share") >= F.lit(share))


def approx_distinct_devices_per_day(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: exact readings and a HyperLogLog++ estimate of distinct sensors."""
    return readings.groupBy(day_of("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.approx_count_distinct(KEY, rsd).cast("bigint").alias("devices"),
    )


def approx_level_quantiles(readings: DataFrame, accuracy: int = 10_000, tau: float = DECAY_SECONDS) -> DataFrame:
    """Per sensor and month: readings and approximate median and 90th percentile of
    the smoothed level (rank error about ``1/accuracy``)."""
    levels = smoothed_series(readings, tau).withColumn("ym", (F.year("day") * 100 + F.month("day")).cast("int"))
    q = F.percentile_approx("level", [0.5, 0.9], accuracy)
    out = levels.groupBy(KEY, "ym").agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
    return out.select(KEY, "ym", "readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
