"""Serve fuel-level requests arriving as a stream against the reading store.

Each micro-batch of requests is de-duplicated by ``request_id`` (within the
batch and against requests answered by earlier batches), answered with the
forward lookup over the store as it stands, and appended to the answers table
under its batch id.  A replayed batch overwrites its own partition, so with the
checkpoint every request is answered exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tanklevel.operators.lookup import levels_at_targets
from tanklevel.streaming.files import exists

KEY = "device_id"
ANSWER_COLUMNS = ["request_id", KEY, "target_ts", "fuel_level", "message"]


def answer_batch(batch: DataFrame, batch_id: int, readings: Callable[[], DataFrame], answers: str) -> None:
    spark = batch.sparkSession
    fresh = batch.dropDuplicates(["request_id"]).select("request_id", KEY, "target_ts")
    if exists(spark, answers):
        earlier = spark.read.parquet(answers).where(F.col("batch_id") < batch_id).select("request_id")
        fresh = fresh.join(earlier, "request_id", "left_anti")
    answered = levels_at_targets(readings(), fresh).select(*ANSWER_COLUMNS).withColumn("batch_id", F.lit(batch_id))
    (
        answered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id").parquet(answers)
    )


def start_serving(
    requests: DataFrame,
    readings: Callable[[], DataFrame],
    answers: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str = "10 seconds",
):
    """Answer a stream of requests; ``readings`` returns the store as it stands."""
    writer = requests.writeStream.foreachBatch(lambda df, bid: answer_batch(df, bid, readings, answers)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
