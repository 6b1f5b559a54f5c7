"""Live views over the reading topic, kept current as messages arrive.

Each view is a streaming aggregation without a watermark (late messages always
count toward their own day), emitted in ``update`` mode and merged by key into
a Parquet table from ``foreachBatch`` (see ``streaming.upsert``).  State lives
in the checkpoint, so a restart neither loses nor double-counts a message.

The end-of-day level needs no per-message history: every reading of a day is at
or before its last reading, so the level there is ``sum(litres*w)/sum(w)`` over
the day with forward-decay weights ``w`` - two sums that a streaming aggregate
updates in any arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tanklevel.functions.calibration import calibrate
from tanklevel.functions.messages import decode_messages
from tanklevel.functions.timecols import day_of
from tanklevel.operators.smoothing import day_sums, end_of_day_level, with_decay_terms
from tanklevel.settings import DECAY_SECONDS
from tanklevel.streaming.upsert import key_bucket, merge_into

KEY = "device_id"
DEVICE_BUCKETS = 16


def _valid(messages: DataFrame) -> DataFrame:
    return decode_messages(messages).where("_valid").select(KEY, "ts", "analog_in1")


def daily_counts(messages: DataFrame) -> DataFrame:
    """Per sensor-day: valid readings and first/last reading time (streaming aggregate)."""
    return _valid(messages).groupBy(KEY, day_of("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )


def latest_reading(messages: DataFrame) -> DataFrame:
    """Per sensor: latest reading time and its count (the greatest count on ties)."""
    return _valid(messages).groupBy(KEY).agg(F.max(F.struct("ts", "analog_in1")).alias("_last"))


def day_level_sums(messages: DataFrame, tau: float = DECAY_SECONDS) -> DataFrame:
    """Per sensor-day: readings, last time and the two forward-decay sums."""
    valid = with_decay_terms(_valid(messages), tau=tau)
    return valid.groupBy(KEY, day_of("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.max("ts").alias("last_ts"), *day_sums()
    )


def merge_daily_counts(batch: DataFrame, batch_id: int, path: str) -> None:
    merge_into(batch, path, [KEY, "day"], "day", batch_id)


def merge_latest_reading(batch: DataFrame, batch_id: int, path: str) -> None:
    rows = batch.select(
        KEY, F.col("_last.ts").alias("last_ts"), F.col("_last.analog_in1").alias("analog_in1"),
        calibrate(F.col("_last.analog_in1")).alias("litres"),
        key_bucket([KEY], DEVICE_BUCKETS).alias("bucket"),
    )
    merge_into(rows, path, [KEY], "bucket", batch_id)


def merge_day_levels(batch: DataFrame, batch_id: int, path: str) -> None:
    rows = batch.select(KEY, "day", "readings", "last_ts", end_of_day_level().alias("level"))
    merge_into(rows, path, [KEY, "day"], "day", batch_id)


def start_view(aggregate: DataFrame, merge, path: str, checkpoint: str, available_now: bool = False, interval: str = "1 minute"):
    """Run a live view: ``aggregate`` is a streaming aggregation, ``merge`` one of
    the merge functions above."""
    writer = (
        aggregate.writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: merge(df, bid, path))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
