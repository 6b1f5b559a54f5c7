"""Exponentially time-decayed average of litres, restarting every day.

For a reading at time ``t`` and the readings ``i`` of the same series (sensor
and calendar day) with ``t_i <= t``::

    level(t) = sum(v_i * exp(-(t - t_i)/tau)) / sum(exp(-(t - t_i)/tau))

The factor ``exp(-t/tau)`` cancels, so each reading gets the fixed weight
``w_i = exp(s_i/tau)`` with ``s_i`` its seconds since midnight ("forward decay")
and the level is the ratio of two running sums.  With midnight as the landmark
the exponent stays below ``86400/tau``.  Tied timestamps share one value (RANGE
frame) and repeated rows each count.

Because every reading of a day is at or before the day's last reading, the
end-of-day level is simply ``sum(v*w) / sum(w)`` over the whole day: a plain
aggregation, with map-side combining, no sort and no window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tanklevel.functions.calibration import calibrate, round_half_even
from tanklevel.functions.timecols import seconds_since_midnight
from tanklevel.operators.series import ORDER, Running, drop_series_columns, running_aggregate, with_series_columns
from tanklevel.settings import DECAY_SECONDS, SLICE_SECONDS, TANK_KNOTS

# Below this time constant exp(86400/tau) overflows a double.
MIN_DECAY_SECONDS = 150.0


def _check_tau(tau: float) -> None:
    if tau < MIN_DECAY_SECONDS:
        raise ValueError(f"decay time constant must be at least {MIN_DECAY_SECONDS} seconds, got {tau}")


def decay_weight(ts: Column | str, tau: float = DECAY_SECONDS) -> Column:
    """Forward-decay weight ``exp(seconds_since_midnight / tau)`` of a reading."""
    _check_tau(tau)
    return F.exp(seconds_since_midnight(ts) / F.lit(float(tau)))


def _weight_from_order(tau: float) -> Column:
    _check_tau(tau)
    return F.exp(F.col(ORDER).cast("double") / F.lit(float(tau) * 1e6))


def decayed_average(
    df: DataFrame,
    value_col: str,
    ts_col: str = "ts",
    keys: Sequence[str] = (),
    tau: float = DECAY_SECONDS,
    out: str = "smoothed",
    slice_seconds: int = SLICE_SECONDS,
) -> DataFrame:
    """Add ``out``: the decayed average of ``value_col`` per series (``keys`` and day).

    Rows with a null value take part in neither sum.  The result is not rounded.
    The weight and the weighted value are projected once as columns, so the
    aggregates and windows above them reuse them instead of recomputing.
    """
    framed = with_series_columns(df, keys, ts_col, slice_seconds)
    v = F.col(value_col)
    terms = framed.select("*", _weight_from_order(tau).alias("_w0")).select(
        "*", F.when(v.isNotNull(), v * F.col("_w0")).alias("_vw"), F.when(v.isNotNull(), F.col("_w0")).alias("_w")
    )
    summed = running_aggregate(terms, [Running("_sum_vw", "sum", F.col("_vw")), Running("_sum_w", "sum", F.col("_w"))])
    return drop_series_columns(
        summed.withColumn(out, F.col("_sum_vw") / F.col("_sum_w")).drop("_sum_vw", "_sum_w", "_vw", "_w", "_w0")
    )


def smoothed_levels(
    readings: DataFrame,
    keys: Sequence[str] = ("device_id",),
    ts_col: str = "ts",
    count_col: str = "analog_in1",
    knots=TANK_KNOTS,
    tau: float = DECAY_SECONDS,
    slice_seconds: int = SLICE_SECONDS,
) -> DataFrame:
    """Readings with ``litres`` (calibrated) and ``level`` (decayed average, rounded
    half-to-even to two decimals)."""
    with_litres = readings.select("*", calibrate(count_col, knots).alias("litres"))
    smoothed = decayed_average(with_litres, "litres", ts_col, keys, tau, "_smoothed", slice_seconds)
    return smoothed.withColumn("level", round_half_even(F.col("_smoothed"))).drop("_smoothed")


def with_decay_terms(
    readings: DataFrame,
    ts_col: str = "ts",
    count_col: str = "analog_in1",
    knots=TANK_KNOTS,
    tau: float = DECAY_SECONDS,
) -> DataFrame:
    """Add ``_litres`` and the forward-decay weight ``_w`` for :func:`day_sums`."""
    _check_tau(tau)
    staged = readings.select("*", calibrate(count_col, knots).alias("_litres"), seconds_since_midnight(ts_col).alias("_secs"))
    return staged.select("*", F.exp(F.col("_secs") / F.lit(float(tau))).alias("_w")).drop("_secs")


def day_sums(where: Column | None = None, suffix: str = "") -> list[Column]:
    """Aggregate expressions for the two forward-decay sums of a series, over a
    DataFrame prepared by :func:`with_decay_terms`.

    Used inside ``groupBy(*keys, day).agg(...)``; ``end_of_day_level`` turns
    them into the level at the day's last reading.  ``where`` restricts the
    rows that count.
    """
    cond = F.col("_litres").isNotNull() if where is None else (F.col("_litres").isNotNull() & where)
    return [
        F.sum(F.when(cond, F.col("_litres") * F.col("_w"))).alias(f"_sum_vw{suffix}"),
        F.sum(F.when(cond, F.col("_w"))).alias(f"_sum_w{suffix}"),
    ]


def end_of_day_level(suffix: str = "") -> Column:
    """Rounded level at a series' last reading from the sums of :func:`day_sums`."""
    return round_half_even(F.col(f"_sum_vw{suffix}") / F.col(f"_sum_w{suffix}"))
