"""Constants of the fuel-level model and session helpers shared by all jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Tank calibration curve as (raw count, litres) knots, in increasing count order.
# A higher count means less fuel; the curve is flat outside the first and last knot.
TANK_KNOTS: tuple[tuple[int, float], ...] = ((477, 70.0), (2561, 40.0), (4464, 20.0), (5836, 0.0))

# Time constant (e-folding time) of the decayed average, in seconds.
DECAY_SECONDS: float = 3600.0

# Answer text when no reading follows the target on its day.
NO_DATA_MESSAGE = "No Valid Data Available"

# Time zone in which the sensors' wall-clock times are written.
SENSOR_ZONE = "Asia/Tehran"

# Topic that carries one JSON message per reading.
READINGS_TOPIC = "fuel-sensor-events"

# Sheet and header names that a workbook export must carry.
READING_SHEET = "Result 1"
TIME_HEADER = "ServerDateTime"
COUNT_HEADER = "AnalogIN1"

# Broken messages tolerated per block before the block is refused.
BROKEN_MESSAGE_BUDGET = 10

# Width of the sub-day slices that split one sensor-day across tasks.  Running
# sums and neighbour lookups are computed per slice and stitched with per-slice
# totals, so a single hot sensor-day never lands in one task.
SLICE_SECONDS = 900

# Default flagship target.
DEFAULT_TARGET = "2025-01-07 13:23:23"


def tune_session(spark: SparkSession) -> SparkSession:
    """Turn on adaptive execution and skew handling unless the session already chose."""
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Uses the session's ``spark.checkpoint.dir`` or checkpoint folder.  Where neither is
    set, a local run gets a fresh temporary folder; a cluster, whose machines would each
    write to their own disk, gets an error.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="tanklevel-")
        sc.setCheckpointDir(path)
        spark.conf.set("spark.checkpoint.dir", path)
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the work folder for one run of one job."""
    return os.path.join(work_dir(spark), f"{job}-{uuid.uuid4().hex[:12]}")
