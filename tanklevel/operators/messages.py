"""Reports over topic messages: decoding, quarantine, replays, lateness, progress."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tanklevel.functions.messages import decode_messages
from tanklevel.functions.timecols import day_of, hours_between_instants, instant_micros, midnight, month_key, wall_to_instant
from tanklevel.settings import BROKEN_MESSAGE_BUDGET, SENSOR_ZONE

KEY = "device_id"


def decoded(messages: DataFrame) -> DataFrame:
    """Every message with its decoded reading and validity."""
    d = decode_messages(messages)
    return d.select("partition", "offset", KEY, "ts", "analog_in1", F.col("_valid").alias("valid"))


def valid_readings(messages: DataFrame) -> DataFrame:
    """Valid messages as readings, with their topic position."""
    d = decode_messages(messages).where("_valid")
    return d.select("topic", "partition", "offset", "broker_ts", KEY, "ts", "analog_in1")


def broken_messages(messages: DataFrame) -> DataFrame:
    """Messages that cannot become readings, with the first failing test."""
    d = decode_messages(messages).where(~F.col("_valid"))
    return d.select(
        "partition", "offset", "key",
        F.make_valid_utf8(F.col("value").cast("string")).alias("value_text"),
        "broker_ts", F.col("_reason").alias("reason"),
    )


def block_budget(messages: DataFrame, budget: int = BROKEN_MESSAGE_BUDGET, block_size: int = 1000) -> DataFrame:
    """Per block of ``block_size`` offsets of a partition: messages, broken, and
    whether the block is stored under the broken-message ``budget``."""
    d = decode_messages(messages)
    block = F.floor(F.col("offset") / F.lit(block_size)).cast("bigint")
    out = d.groupBy("partition", (block * block_size).alias("block_start")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(~F.col("_valid")).alias("broken")
    )
    accepted = F.col("broken") <= F.lit(budget)
    return out.select(
        "partition", "block_start", "messages", "broken", accepted.alias("accepted"),
        F.when(accepted, F.col("messages") - F.col("broken")).otherwise(F.lit(0)).cast("bigint").alias("stored"),
    )


def replayed_messages(messages: DataFrame) -> DataFrame:
    """Messages whose key and value repeat an earlier message, with the earliest copy.

    Contents are told apart by their SHA-256, so message bodies are not shuffled.
    The earliest copy per content is a partial aggregation; joining it back is a
    sort-merge join that adaptive execution splits when one content is republished
    very often.
    """
    # A null key is not an empty one, so each part is hashed by itself.
    content = F.struct(F.sha2("key", 256).alias("key"), F.sha2("value", 256).alias("value")).alias("_content")
    pos = F.struct("broker_ts", "partition", "offset")
    first = messages.groupBy(content).agg(F.min(pos).alias("_first"))
    tagged = messages.select(content, pos.alias("_pos"), "partition", "offset").join(first, "_content")
    repeats = tagged.where(F.col("_pos") != F.col("_first"))
    return repeats.select(
        "partition", "offset",
        F.col("_first.partition").alias("original_partition"), F.col("_first.offset").alias("original_offset"),
    )


def late_messages(messages: DataFrame, zone: str = SENSOR_ZONE) -> DataFrame:
    """Valid messages that arrived after their reading's day ended in the sensor zone."""
    r = valid_readings(messages)
    day_end = wall_to_instant(midnight(F.date_add(day_of("ts"), 1)), zone)
    late = r.withColumn("_end", day_end).where(instant_micros("broker_ts") > instant_micros("_end"))
    return late.select(
        "partition", "offset", KEY, "ts", "broker_ts",
        hours_between_instants(F.col("_end"), F.col("broker_ts")).alias("hours_late"),
    )


def partition_progress(messages: DataFrame) -> DataFrame:
    """Per topic partition: message count, offset and arrival ranges, valid messages."""
    d = decode_messages(messages)
    return d.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("broker_ts").alias("first_broker_ts"),
        F.max("broker_ts").alias("last_broker_ts"),
        F.count_if("_valid").alias("valid"),
    )


def ingest_reconciliation(messages: DataFrame, readings: DataFrame) -> DataFrame:
    """Valid messages against stored rows per sensor and month, with the difference."""
    topic_side = valid_readings(messages).select(KEY, month_key("ts").alias("ym"), F.lit(1).alias("_t"), F.lit(0).alias("_s"))
    store_side = readings.select(KEY, "ym", F.lit(0).alias("_t"), F.lit(1).alias("_s"))
    both = topic_side.unionByName(store_side)
    out = both.groupBy(KEY, "ym").agg(F.sum("_t").cast("bigint").alias("topic_rows"), F.sum("_s").cast("bigint").alias("store_rows"))
    return out.withColumn("difference", F.col("store_rows") - F.col("topic_rows"))
