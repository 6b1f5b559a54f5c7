"""Streaming and loading jobs.  Each runs its stream to completion over the
available input (``availableNow``) in a fresh run folder under the work folder
and returns the result table it maintains.  Started again with the same
folders, a job resumes from its checkpoint and adds nothing for input it has
already processed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tanklevel.functions.timecols import wall_to_instant
from tanklevel.operators.lookup import levels_at_targets
from tanklevel.operators.messages import valid_readings
from tanklevel.plans.topic_reports import DECODED_MESSAGES_SQL
from tanklevel.settings import run_dir, tune_session
from tanklevel.sources.store import read_readings
from tanklevel.sources.tables import SCHEMAS, read_table, stream_path
from tanklevel.sources.topic import Topic, subscribe, table_topic
from tanklevel.streaming import blocks, live, requests as serving
from tanklevel.streaming.ingest import IngestTarget, start_ingest
from tanklevel.streaming.loads import LoadState, load_workbooks, published_rows

KEY = "device_id"


def _run(start) -> None:
    start().awaitTermination()


def ingest_topic(spark: SparkSession, topic: Topic, base: str, max_broken: int | None, store: str | None = None) -> str:
    """Ingest a topic into ``store``, else into one under ``base``; returns the store path."""
    target = IngestTarget(
        store=store or os.path.join(base, "store"), quarantine=os.path.join(base, "quarantine"),
        checkpoint=os.path.join(base, "checkpoint"), max_broken=max_broken,
    )
    _run(lambda: start_ingest(spark, topic, target, available_now=True))
    return target.store


def continuous_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the reading topic into a month-partitioned store; budget set high enough
    that no batch of this input fails."""
    tune_session(spark)
    store = ingest_topic(spark, table_topic(data_dir), run_dir(spark, "continuous_ingest"), max_broken=None)
    return read_readings(spark, store).select(KEY, "ts", "analog_in1", "ym")


def block_budget_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the readings of every block of messages that keeps the broken-message budget."""
    tune_session(spark)
    base = run_dir(spark, "block_budget_ingest")
    _run(lambda: blocks.start_block_ingest(spark, table_topic(data_dir), base))
    blocks.end_block_ingest(spark, base)
    return spark.read.schema(blocks.STORED_SCHEMA).parquet(f"{base}/store").drop("batch")


def topic_subscribe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid messages with their topic position, via the exactly-once file sink."""
    tune_session(spark)
    base = run_dir(spark, "topic_subscribe")
    out, ck = os.path.join(base, "out"), os.path.join(base, "checkpoint")
    rows = valid_readings(subscribe(spark, table_topic(data_dir)))
    _run(lambda: rows.writeStream.format("parquet").option("checkpointLocation", ck).trigger(availableNow=True).start(out))
    return spark.read.parquet(out).select("topic", "partition", "offset", "broker_ts", KEY, "ts", "analog_in1")


def _view(spark: SparkSession, data_dir: str, name: str, aggregate, merge) -> str:
    tune_session(spark)
    base = run_dir(spark, name)
    out, ck = os.path.join(base, "out"), os.path.join(base, "checkpoint")
    agg = aggregate(subscribe(spark, table_topic(data_dir)))
    _run(lambda: live.start_view(agg, merge, out, ck, available_now=True))
    return out


def message_stream_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _view(spark, data_dir, "message_stream_counts", live.daily_counts, live.merge_daily_counts)
    return spark.read.parquet(out).select(KEY, "day", "readings", "first_ts", "last_ts")


def live_latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _view(spark, data_dir, "live_latest_reading", live.latest_reading, live.merge_latest_reading)
    return spark.read.parquet(out).select(KEY, "last_ts", "analog_in1", "litres")


def restated_day_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _view(spark, data_dir, "restated_day_levels", live.day_level_sums, live.merge_day_levels)
    return spark.read.parquet(out).select(KEY, "day", "readings", "last_ts", "level")


def stream_level_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the logged requests as a stream against the reading store."""
    tune_session(spark)
    base = run_dir(spark, "stream_level_answers")
    answers, ck = os.path.join(base, "answers"), os.path.join(base, "checkpoint")
    reqs = spark.readStream.schema(SCHEMAS["level_requests"]).parquet(stream_path(data_dir, "level_requests"))

    def store() -> DataFrame:
        return read_table(spark, data_dir, "fuel_readings").select(KEY, "ts", "analog_in1", "ym")

    _run(lambda: serving.start_serving(reqs, store, answers, ck, available_now=True))
    return spark.read.parquet(answers).select(*serving.ANSWER_COLUMNS)


# ------------------------------------------------------------------ workbook loads


def _workbook_tables(spark: SparkSession, data_dir: str):
    tune_session(spark)
    return read_table(spark, data_dir, "workbooks"), read_table(spark, data_dir, "sheet_cells")


def publish_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Historical load of every landed workbook into a message folder."""
    books, cells = _workbook_tables(spark, data_dir)
    base = run_dir(spark, "publish_workbooks")
    topic = Topic("files", os.path.join(base, "topic"))
    load_workbooks(spark, books, cells, topic, LoadState(os.path.join(base, "state")))
    return published_rows(spark, topic)


def load_new_workbooks(spark: SparkSession, data_dir: str, cutoff: str = "2025-02-15 00:00:00") -> DataFrame:
    """Two runs of the restartable load: files landed before ``cutoff`` (UTC), then all."""
    books, cells = _workbook_tables(spark, data_dir)
    base = run_dir(spark, "load_new_workbooks")
    topic = Topic("files", os.path.join(base, "topic"))
    state = LoadState(os.path.join(base, "state"))
    cutoff_instant = wall_to_instant(F.lit(cutoff).cast("timestamp_ntz"), "UTC")
    load_workbooks(spark, books, cells, topic, state, landed_before=F.col("landed_at") < cutoff_instant)
    load_workbooks(spark, books, cells, topic, state)
    return published_rows(spark, topic)


def backfill(spark: SparkSession, data_dir: str, base: str, max_broken: int | None = None, store: str | None = None) -> str:
    """Workbooks -> messages -> ingest -> store.  Returns the store path.

    The load publishes each workbook once; the ingest stream then copies the
    message folder into the store.  Negative counts pass cleaning but are refused
    as messages; they go to the quarantine table and, however many, do not stop it.
    """
    books, cells = _workbook_tables(spark, data_dir)
    topic = Topic("files", os.path.join(base, "topic"))
    load_workbooks(spark, books, cells, topic, LoadState(os.path.join(base, "state")))
    store = ingest_topic(spark, topic, os.path.join(base, "ingest"), max_broken=max_broken, store=store)
    ranges = read_readings(spark, store).groupBy(KEY).agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    ranges.write.mode("overwrite").parquet(os.path.join(base, "stored_ranges"))
    return store


def backfill_store(spark: SparkSession, data_dir: str) -> DataFrame:
    store = backfill(spark, data_dir, run_dir(spark, "backfill_store"))
    return read_readings(spark, store).select(KEY, "ts", "analog_in1", "ym")


def end_to_end_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill workbooks and ingest the topic next to the stored readings, then
    answer every logged request over the combined store."""
    tune_session(spark)
    base = run_dir(spark, "end_to_end_levels")
    store = os.path.join(base, "store")
    backfill(spark, data_dir, os.path.join(base, "backfill"), store=store)
    ingest_topic(spark, table_topic(data_dir), os.path.join(base, "ingest"), max_broken=None, store=store)
    cols = [KEY, "ts", "analog_in1", "ym"]
    combined = read_table(spark, data_dir, "fuel_readings").select(*cols).unionByName(read_readings(spark, store).select(*cols))
    requests = read_table(spark, data_dir, "level_requests").dropDuplicates(["request_id"])
    answers = levels_at_targets(combined, requests.select("request_id", KEY, "target_ts"))
    return answers.select("request_id", KEY, "target_ts", "fuel_level", "message")


# ------------------------------------------------------------- reference SQL
# DuckDB statements of what the stream jobs above leave behind, over the same tables.

_VALID_READINGS_SQL = f"""SELECT topic, partition, "offset", broker_ts, decode(key) AS device_id, ts, analog_in1
FROM ({DECODED_MESSAGES_SQL}) WHERE valid"""

CONTINUOUS_INGEST_SQL = f"""SELECT device_id, ts, analog_in1, CAST(year(ts) * 100 + month(ts) AS INTEGER) AS ym
FROM ({_VALID_READINGS_SQL})"""

TOPIC_SUBSCRIBE_SQL = _VALID_READINGS_SQL

MESSAGE_STREAM_COUNTS_SQL = f"""SELECT device_id, CAST(ts AS DATE) AS day, count(*) AS readings, min(ts) AS first_ts, max(ts) AS last_ts
FROM ({_VALID_READINGS_SQL}) GROUP BY 1, 2"""

LIVE_LATEST_READING_SQL = f"""SELECT device_id, max(ts) AS last_ts, arg_max(analog_in1, (ts, analog_in1)) AS analog_in1,
  CASE WHEN arg_max(analog_in1, (ts, analog_in1)) <= 477 THEN 70.0::DOUBLE
       WHEN arg_max(analog_in1, (ts, analog_in1)) <= 2561 THEN 40.0::DOUBLE + 30.0::DOUBLE * (2561 - arg_max(analog_in1, (ts, analog_in1)))::DOUBLE / 2084.0::DOUBLE
       WHEN arg_max(analog_in1, (ts, analog_in1)) <= 4464 THEN 20.0::DOUBLE + 20.0::DOUBLE * (4464 - arg_max(analog_in1, (ts, analog_in1)))::DOUBLE / 1903.0::DOUBLE
       WHEN arg_max(analog_in1, (ts, analog_in1)) < 5836 THEN 20.0::DOUBLE * (5836 - arg_max(analog_in1, (ts, analog_in1)))::DOUBLE / 1372.0::DOUBLE
       ELSE 0.0::DOUBLE END AS litres
FROM ({_VALID_READINGS_SQL}) GROUP BY device_id"""

RESTATED_DAY_LEVELS_SQL = f"""WITH r AS (
  SELECT device_id, coalesce(device_id, '') AS k, ts, CAST(ts AS DATE) AS day,
         CASE WHEN analog_in1 <= 477 THEN 70.0::DOUBLE
              WHEN analog_in1 <= 2561 THEN 40.0::DOUBLE + 30.0::DOUBLE * (2561 - analog_in1)::DOUBLE / 2084.0::DOUBLE
              WHEN analog_in1 <= 4464 THEN 20.0::DOUBLE + 20.0::DOUBLE * (4464 - analog_in1)::DOUBLE / 1903.0::DOUBLE
              WHEN analog_in1 < 5836 THEN 20.0::DOUBLE * (5836 - analog_in1)::DOUBLE / 1372.0::DOUBLE
              ELSE 0.0::DOUBLE END AS litres
  FROM ({_VALID_READINGS_SQL})),
d AS (SELECT k, day, max(ts) AS last_ts, count(*) AS readings, any_value(device_id) AS device_id FROM r GROUP BY k, day)
SELECT d.device_id, d.day, d.readings, d.last_ts,
       round_even(sum(r.litres * exp(-(epoch_us(d.last_ts) - epoch_us(r.ts)) / 3600e6))
                  / sum(exp(-(epoch_us(d.last_ts) - epoch_us(r.ts)) / 3600e6)) * 100, 0) / 100 AS level
FROM d JOIN r ON r.k = d.k AND r.day = d.day
GROUP BY d.device_id, d.day, d.readings, d.last_ts"""

BLOCK_BUDGET_INGEST_SQL = f"""SELECT partition, "offset", decode(key) AS device_id, ts, analog_in1, CAST(year(ts) * 100 + month(ts) AS INTEGER) AS ym
FROM (SELECT *, count(*) FILTER (NOT valid) OVER (PARTITION BY partition, "offset" // 1000) AS broken FROM ({DECODED_MESSAGES_SQL}))
WHERE valid AND broken <= 10"""

REFERENCE_CASES = {
    "block_budget_ingest": (block_budget_ingest, BLOCK_BUDGET_INGEST_SQL),
    "continuous_ingest": (continuous_ingest, CONTINUOUS_INGEST_SQL),
    "topic_subscribe": (topic_subscribe, TOPIC_SUBSCRIBE_SQL),
    "message_stream_counts": (message_stream_counts, MESSAGE_STREAM_COUNTS_SQL),
    "live_latest_reading": (live_latest_reading, LIVE_LATEST_READING_SQL),
    "restated_day_levels": (restated_day_levels, RESTATED_DAY_LEVELS_SQL),
}
