"""Historical load of landed workbooks into the reading topic, once per file.

Progress is kept per workbook in a ``done`` table beside the load's reports.
A run takes the landed workbooks that are not done, resolves headers, cleans
their rows, publishes every accepted reading as one message (key = sensor,
record headers = file id and row number), writes the rejected rows and the
per-workbook summary, and only then marks the workbooks done.

A run that fails before the mark is taken up by the next one: runs are numbered by
those finished, the workbooks of a run and their rows are fixed before anything is
published, and all that a run writes lies under its number and is written once or
replaced.  Workbooks landed since then follow in the same call.  So every row is published once to a folder, and at least once to Kafka.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tanklevel.functions.messages import encode_key, encode_value
from tanklevel.operators import workbooks as wb
from tanklevel.sources.topic import Topic, publish, read_topic
from tanklevel.streaming.files import exists, remove_own

DONE_SCHEMA = "file_id BIGINT, status STRING, run_id STRING, done_at TIMESTAMP"


@dataclass(frozen=True)
class LoadState:
    """Folders of one historical load: progress, quarantine and reports."""

    root: str

    @property
    def done(self) -> str:
        return os.path.join(self.root, "done")

    @property
    def rejected(self) -> str:
        return os.path.join(self.root, "rejected_rows")

    @property
    def summary(self) -> str:
        return os.path.join(self.root, "load_summary")

    @property
    def totals(self) -> str:
        return os.path.join(self.root, "load_totals")


def workbook_messages(accepted: DataFrame) -> DataFrame:
    """Accepted rows as topic messages, with the sheet row in the record headers."""
    return accepted.select(
        "file_id", "row_number",
        encode_key("device_id").alias("key"),
        encode_value("ts", "analog_in1").alias("value"),
        F.array(
            F.struct(F.lit("file_id").alias("key"), F.col("file_id").cast("string").cast("binary").alias("value")),
            F.struct(F.lit("row_number").alias("key"), F.col("row_number").cast("string").cast("binary").alias("value")),
        ).alias("headers"),
    )


def load_workbooks(
    spark: SparkSession,
    workbooks: DataFrame,
    cells: DataFrame,
    topic: Topic,
    state: LoadState,
    landed_before: Column | None = None,
) -> None:
    """Publish the pending workbooks and record what became of their rows."""
    pending = workbooks if landed_before is None else workbooks.where(landed_before)
    finished = 0
    if exists(spark, state.done):
        done = spark.read.schema(DONE_SCHEMA).parquet(state.done)
        finished = done.select("run_id").distinct().count()
        pending = pending.join(done.select("file_id"), "file_id", "left_anti")
    run_id = f"run-{finished}"
    # Classify once into a staging table of this run; every output reads it.
    staging = os.path.join(state.root, "staging", run_id)
    resumed = exists(spark, os.path.join(staging, "headers", "_SUCCESS"))
    if not resumed:
        pending_cells = cells.join(pending.select("file_id"), "file_id", "left_semi")
        headers = wb.header_resolution(pending, pending_cells)
        wb.classify_rows(wb.scan_rows(pending, pending_cells, headers)).write.mode("overwrite").parquet(os.path.join(staging, "rows"))
        headers.write.mode("overwrite").parquet(os.path.join(staging, "headers"))
    classified = spark.read.parquet(os.path.join(staging, "rows"))
    headers = spark.read.parquet(os.path.join(staging, "headers"))

    def record(rows: DataFrame, path: str) -> None:
        rows = rows.withColumn("run_id", F.lit(run_id))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(path)

    source = hashlib.sha256(state.root.encode()).hexdigest()[:12]
    publish(workbook_messages(wb.accepted_rows(classified)), topic, f"{source}-{run_id}")
    record(wb.rejected_rows(classified), state.rejected)
    summary = wb.load_summary(headers, classified)
    record(summary, state.summary)
    record(wb.load_totals(summary), state.totals)
    # One mark without a file closes a run that found none.
    marks = headers.select("file_id", "status").unionByName(spark.createDataFrame([(None, "finished")], "file_id long, status string"))
    record(marks.withColumn("done_at", F.current_timestamp()), state.done)
    if resumed:
        # The run kept to the workbooks it had started with; go on with those landed since.
        load_workbooks(spark, workbooks, cells, topic, state, landed_before)
    else:
        remove_own(spark, staging)


def missing_messages(expected: DataFrame, topic_messages: DataFrame) -> DataFrame:
    """Per distinct key and value of ``expected``: how often it is ``expected``, ``found`` and still lacking."""
    wanted = expected.groupBy("key", "value").agg(F.count("*").alias("expected"))
    there = topic_messages.groupBy(F.col("key").alias("_key"), F.col("value").alias("_value")).agg(F.count("*").alias("found"))
    both = wanted.join(there, F.col("key").eqNullSafe(F.col("_key")) & (F.col("value") == F.col("_value")), "left")
    found = F.coalesce("found", F.lit(0))
    return both.select("key", "value", "expected", found.alias("found"), F.greatest(F.col("expected") - found, F.lit(0)).alias("published"))


def recover_load(spark: SparkSession, workbooks: DataFrame, cells: DataFrame, topic: Topic, state: LoadState) -> DataFrame:
    """Finish a load that stopped half way and left no marks; returns what it found and published.

    Messages say nothing of their file or row, so the topic is compared with the accepted
    rows of all workbooks as multisets: each key and value is published as often as it is
    lacking.  A recovery that stops compares anew when it is run again, whatever the one
    before got done, and one that finds nothing lacking publishes nothing.  The workbooks
    are marked done last.
    """
    finished = spark.read.schema(DONE_SCHEMA).parquet(state.done).select("run_id").distinct().count() if exists(spark, state.done) else 0
    run = os.path.join(state.root, "recovery", uuid.uuid4().hex)
    headers = wb.header_resolution(workbooks, cells)
    accepted = wb.accepted_rows(wb.classify_rows(wb.scan_rows(workbooks, cells, headers)))
    found = spark.createDataFrame([], "key binary, value string")
    if topic.kind == "kafka" or exists(spark, topic.location):
        found = read_topic(spark, topic).select("key", F.col("value").cast("string").alias("value"))
    # Compared once: what is published next must not change the figures.
    missing_messages(workbook_messages(accepted), found).write.parquet(run)
    report = spark.read.parquet(run)
    lacking = report.where("published > 0")
    if not lacking.isEmpty():
        publish(lacking.select("key", "value", F.explode(F.sequence(F.lit(1).cast("long"), "published"))), topic)
    marks = headers.select("file_id", "status", F.current_timestamp().alias("done_at"), F.lit(f"run-{finished}").alias("run_id"))
    marks.write.mode("append").partitionBy("run_id").parquet(state.done)
    return report


def published_rows(spark: SparkSession, topic: Topic) -> DataFrame:
    """Messages published by workbook loads, with their sheet row."""
    msgs = read_topic(spark, topic, with_headers=True)
    header = F.map_from_entries("headers")
    return msgs.select(
        header["file_id"].cast("string").cast("bigint").alias("file_id"),
        header["row_number"].cast("string").cast("bigint").alias("row_number"),
        "key", F.col("value").cast("string").alias("value"),
    )
