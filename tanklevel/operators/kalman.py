"""Fuel levels by a Kalman filter, and the process noise that suits each sensor.

The tank's level is taken as a random walk: its variance grows by ``process_noise`` litres²
an hour, and each reading time measures it with variance ``MEASUREMENT_NOISE``.  Readings of
one time count as one measurement, their mean litres.  A series is one sensor's day.

Steps of the filter can be put together before the state that enters them is known
(Särkkä and García-Fernández, "Temporal Parallelization of Bayesian Smoothers", 2021): any
run of steps is five numbers.  So long series are filtered in stretches, see
``operators.stretches``, and all candidate noises are carried along in one pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tanklevel.functions.calibration import calibrate
from tanklevel.functions.timecols import add_micros, day_of, epoch_micros
from tanklevel.operators.stretches import STRETCH_SECONDS, Numbers, Scan, scan_stretches
from tanklevel.settings import run_dir

KEY = "device_id"
PROCESS_NOISE = 10.0
CANDIDATES = (0.01, 0.1, 1.0, 10.0, 100.0)
MEASUREMENT_NOISE = 4.0
#: Candidates whose errors differ by no more than this are equally good.
EQUALLY_GOOD = 1e-6
HOUR = 3_600_000_000


def kalman_scan(noises: Sequence[float], measurement_noise: float, errors_only: bool) -> Scan:
    """Filters with several process noises side by side.

    A state is the last time, the levels and their variances.  A result is a time and its
    levels and variances, or with ``errors_only`` a stretch's predictions and squared errors.
    """
    q, r, n = np.array(noises), measurement_noise, len(noises)

    def step(state: Numbers | None, at: int, litres: float) -> tuple[Numbers, np.ndarray | None]:
        if state is None:
            return [at, *[litres] * n, *[r] * n], None
        level, variance = np.array(state[1 : n + 1]), np.array(state[n + 1 :]) + q * ((at - state[0]) / HOUR)
        gain, error = variance / (variance + r), litres - level
        return [at, *(level + gain * error), *((1 - gain) * variance)], error

    def summarise(rows: Iterable[tuple[int, float]]) -> Numbers:
        first, last, a, b, c, e, j = None, None, np.ones(n), np.zeros(n), np.zeros(n), np.zeros(n), np.zeros(n)
        for at, litres in rows:
            if first is None:
                first, last = (at, litres), at
                continue
            noise, last = q * ((at - last) / HOUR), at
            total = noise + r
            a2, b2, c2, e2, j2 = r / total, noise / total * litres, noise * r / total, litres / total, 1 / total
            shared = 1 + c * j2
            a, b, c, e, j = a2 * a / shared, a2 * (b + c * e2) / shared + b2, a2 * a2 * c / shared + c2, a * (e2 - j2 * b) / shared + e, a * a * j2 / shared + j
        return [*first, last, *a, *b, *c, *e, *j]

    def enter(state: Numbers | None, summary: Numbers) -> Numbers:
        at, litres, last = summary[:3]
        a, b, c, e, j = np.array(summary[3:]).reshape(5, n)
        state, _ = step(state, at, litres)
        level, variance = np.array(state[1 : n + 1]), np.array(state[n + 1 :])
        shared = 1 + variance * j
        return [last, *(a * (level + variance * e) / shared + b), *(a * a * variance / shared + c)]

    def replay(state: Numbers | None, rows: Iterable[tuple[int, float]]) -> Iterator[Numbers]:
        predictions, squares = 0, np.zeros(n)
        for at, litres in rows:
            state, error = step(state, at, litres)
            if error is not None:
                predictions += 1
                squares += error * error
            if not errors_only:
                yield state
        if errors_only:
            yield [float(predictions), *squares]

    return Scan(summarise, enter, replay)


def _measurements(readings: DataFrame) -> DataFrame:
    """One row per sensor and reading time, in a table of its own."""
    path = f"{run_dir(readings.sparkSession, 'kalman')}/measurements"
    means = readings.groupBy(KEY, "ts").agg(F.avg(calibrate("analog_in1")).alias("value")).where("value IS NOT NULL")
    means.select(KEY, day_of("ts").alias("day"), epoch_micros("ts").alias("at"), "value").write.parquet(path)
    return readings.sparkSession.read.parquet(path)


def kalman_levels(readings: DataFrame, process_noise: float = PROCESS_NOISE, measurement_noise: float = MEASUREMENT_NOISE,
                  stretch_seconds: int = STRETCH_SECONDS) -> DataFrame:
    """Level and standard deviation at every reading time of every sensor."""
    scan = kalman_scan([process_noise], measurement_noise, errors_only=False)
    results, _ = scan_stretches(_measurements(readings), [KEY, "day"], scan, stretch_seconds)
    at = add_micros(F.lit("1970-01-01").cast("timestamp_ntz"), F.col("result")[0].cast("long"))
    return results.select(KEY, at.alias("ts"), F.col("result")[1].alias("level"), F.sqrt(F.col("result")[2]).alias("deviation"))


def kalman_tuning(readings: DataFrame, candidates: Sequence[float] = CANDIDATES, default: float = PROCESS_NOISE,
                  measurement_noise: float = MEASUREMENT_NOISE, stretch_seconds: int = STRETCH_SECONDS) -> DataFrame:
    """Per sensor: the least process noise that predicts its next measurement as well as the best one."""
    noises = sorted({*candidates, default})
    scan = kalman_scan(noises, measurement_noise, errors_only=True)
    results, _ = scan_stretches(_measurements(readings), [KEY, "day"], scan, stretch_seconds)
    sums = results.groupBy(KEY).agg(*[F.sum(F.col("result")[i]).alias(f"s{i}") for i in range(len(noises) + 1)]).where("s0 > 0")
    error = {noise: F.sqrt(F.col(f"s{i}") / F.col("s0")) for i, noise in enumerate(noises, 1)}
    tried = F.array(*[F.struct(F.lit(noise).alias("noise"), error[noise].alias("rmse")) for noise in sorted(candidates)])
    scored = sums.select(KEY, F.col("s0").cast("long").alias("predictions"), tried.alias("tried"), error[default].alias("default_rmse"))
    best = F.filter("tried", lambda t: t["rmse"] <= F.array_min(F.col("tried.rmse")) + EQUALLY_GOOD)[0]
    return scored.select(KEY, "predictions", best["noise"].alias("process_noise"), F.round(best["rmse"], 6).alias("rmse"), F.round("default_rmse", 6).alias("default_rmse"))
