"""Continuous ingest: copy the reading topic into the month-partitioned store.

``readStream`` (topic) -> ``foreachBatch``: decode every message, apply the
broken-message budget, write valid readings to the store under the batch's
own ``load_id`` and broken ones to a quarantine table.  Writing a load again
takes the place of the earlier write, so a batch replayed after a
failure replaces its own files: with the checkpoint this gives exactly-once
storage.  No watermark, no de-duplication and no smoothing: late messages are
stored like any other and levels are derived at read time.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tanklevel.functions.messages import decode_messages
from tanklevel.settings import BROKEN_MESSAGE_BUDGET
from tanklevel.sources.store import write_readings
from tanklevel.sources.topic import Topic, subscribe


class BrokenBudgetExceeded(RuntimeError):
    """A block of messages held more broken messages than the budget allows."""


@dataclass(frozen=True)
class IngestTarget:
    """Where ingested readings, broken messages and progress are kept."""

    store: str
    quarantine: str
    checkpoint: str
    max_broken: int | None = BROKEN_MESSAGE_BUDGET
    block_size: int | None = None

    @property
    def stream_id(self) -> str:
        """A stable id for this ingest, the prefix of every ``load_id`` it writes."""
        return "ingest-" + hashlib.sha1(self.checkpoint.encode()).hexdigest()[:12]


def check_budget(decoded: DataFrame, max_broken: int | None, block_size: int | None) -> None:
    """Raise before anything is written if a block exceeds the broken-message budget.

    A block is the whole micro-batch, or with ``block_size`` the messages of
    one partition whose offsets share ``offset // block_size``.
    """
    if max_broken is None:
        return
    broken = decoded.where(~F.col("_valid"))
    if block_size:
        broken = broken.groupBy("partition", F.floor(F.col("offset") / F.lit(block_size))).count()
        worst = broken.agg(F.max("count")).head()[0] or 0
    else:
        worst = broken.count()
    if worst > max_broken:
        raise BrokenBudgetExceeded(f"{worst} broken messages in one block, budget {max_broken}")


def ingest_batch(batch: DataFrame, batch_id: int, target: IngestTarget) -> None:
    """Store one micro-batch of topic messages."""
    decoded = decode_messages(batch).persist()
    try:
        check_budget(decoded, target.max_broken, target.block_size)
        load_id = f"{target.stream_id}-{batch_id:010d}"
        readings = decoded.where("_valid").select(
            "device_id", "ts", "analog_in1", F.lit(load_id).alias("load_id"), F.current_timestamp().alias("ingested_at")
        )
        write_readings(readings, target.store)
        broken = decoded.where(~F.col("_valid")).select(
            "partition", "offset", "key", F.make_valid_utf8(F.col("value").cast("string")).alias("value_text"),
            "broker_ts", F.col("_reason").alias("reason"), F.lit(load_id).alias("load_id"),
        )
        (
            broken.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("load_id").parquet(target.quarantine)
        )
    finally:
        decoded.unpersist()


def start_ingest(
    spark: SparkSession,
    topic: Topic,
    target: IngestTarget,
    available_now: bool = False,
    interval: str = "2 minutes",
    max_per_trigger: int | None = None,
):
    """Start (or resume from its checkpoint) the ingest stream and return the query.

    Starting it again with the same checkpoint is harmless: consumption resumes
    after the last committed batch.  Each batch adds files, so a trigger interval
    of minutes keeps files large.
    """
    stream = subscribe(spark, topic, max_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda df, bid: ingest_batch(df, bid, target)).option(
        "checkpointLocation", target.checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
