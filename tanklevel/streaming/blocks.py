"""Ingest under a broken-message budget that is kept by block, not by batch.

A block is a fixed run of offsets of one topic partition.  It is judged when all its
messages have arrived, in however many micro-batches; until then they wait in a table of
open blocks, each batch taking over what the one before left.  Topics leave out offsets,
for instance after transactions, so a block with gaps is judged once the partition's
highest offset lies ``GRACE_BLOCKS`` blocks beyond it.  What comes later still is judged
as a block of its own.  A block with more broken
messages than the budget is recorded as refused and stores nothing.  Of every other block
the readings are stored and the broken messages quarantined, whatever becomes of its
neighbours.

Everything a batch writes lies under the batch's own id and is replaced if the batch is
run again, so a restart neither loses nor repeats messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tanklevel.functions.messages import decode_messages
from tanklevel.functions.timecols import month_key
from tanklevel.settings import BROKEN_MESSAGE_BUDGET
from tanklevel.sources.tables import SCHEMAS
from tanklevel.sources.topic import Topic, subscribe
from tanklevel.streaming.files import exists

BLOCK_MESSAGES = 1000
#: Blocks that a partition moves on before one with missing offsets is judged.
GRACE_BLOCKS = 2
STORED_SCHEMA = "partition INT, offset BIGINT, device_id STRING, ts TIMESTAMP_NTZ, analog_in1 INT, ym INT"


def _replace(rows: DataFrame, path: str, *partitions: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)


def settle_blocks(batch: DataFrame, batch_id: int, base: str, budget: int = BROKEN_MESSAGE_BUDGET,
                  block_messages: int = BLOCK_MESSAGES, ended: bool = False) -> None:
    """Judge every block that this batch completes; with ``ended`` also those that never will be."""
    spark = batch.sparkSession
    messages = batch.select("partition", "offset", "key", "value")
    if exists(spark, earlier := f"{base}/open/{batch_id - 1}"):
        messages = messages.unionByName(spark.read.schema(messages.schema).parquet(earlier))
    highest = messages.groupBy("partition").agg(F.max("offset").alias("highest"))
    if exists(spark, earlier := f"{base}/highest/{batch_id - 1}"):
        highest = highest.unionByName(spark.read.schema(highest.schema).parquet(earlier)).groupBy("partition").agg(F.max("highest").alias("highest"))
    highest.write.mode("overwrite").parquet(f"{base}/highest/{batch_id}")
    highest = spark.read.schema(highest.schema).parquet(f"{base}/highest/{batch_id}")
    decoded = decode_messages(messages).withColumn("block", F.floor(F.col("offset") / block_messages))
    blocks = decoded.groupBy("partition", "block").agg(F.count_distinct("offset").alias("arrived"), F.count_if(~F.col("_valid")).alias("broken"))
    awaited = (F.col("arrived") < block_messages) & (F.col("highest") < (F.col("block") + 1 + GRACE_BLOCKS) * block_messages)
    state = F.when(awaited & F.lit(not ended), "open").when(F.col("broken") > budget, "refused").otherwise("stored")
    blocks = blocks.join(highest, "partition").select("partition", "block", "broken", state.alias("state"), F.lit(batch_id).alias("batch")).persist()
    rows = decoded.join(blocks.drop("broken"), ["partition", "block"]).persist()
    try:
        _replace(blocks.where("state = 'refused'").drop("state"), f"{base}/refused", "batch")
        stored = rows.where("state = 'stored'")
        readings = stored.where("_valid").select("partition", "offset", "device_id", "ts", "analog_in1", month_key("ts").alias("ym"), "batch")
        _replace(readings, f"{base}/store", "ym", "batch")
        _replace(stored.where("NOT _valid").select("partition", "offset", "key", "value", F.col("_reason").alias("reason"), "batch"), f"{base}/quarantine", "batch")
        rows.where("state = 'open'").select(*messages.columns).write.mode("overwrite").parquet(f"{base}/open/{batch_id}")
    finally:
        rows.unpersist()
        blocks.unpersist()


def start_block_ingest(spark: SparkSession, topic: Topic, base: str, budget: int = BROKEN_MESSAGE_BUDGET, max_per_trigger: int | None = None):
    """Ingest what the topic holds and return the query; started again, it goes on where it stopped."""
    if exists(spark, f"{base}/ended"):
        raise ValueError("this ingest has ended: its last blocks are judged")
    writer = subscribe(spark, topic, max_per_trigger).writeStream.option("checkpointLocation", f"{base}/checkpoint")
    return writer.foreachBatch(lambda batch, batch_id: settle_blocks(batch, batch_id, base, budget)).trigger(availableNow=True).start()


def end_block_ingest(spark: SparkSession, base: str, budget: int = BROKEN_MESSAGE_BUDGET) -> None:
    """Judge the blocks still open, once no more messages will come; the ingest can't be started again."""
    last = 0
    while exists(spark, f"{base}/open/{last}"):
        last += 1
    settle_blocks(spark.createDataFrame([], SCHEMAS["sensor_messages"]), last, base, budget, ended=True)
    spark.range(0).write.mode("overwrite").parquet(f"{base}/ended")
