"""Jobs over the reading topic (``sensor_messages``) and its encoding."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tanklevel.functions.messages import encode_key, encode_value
from tanklevel.operators import messages as ops
from tanklevel.settings import BROKEN_MESSAGE_BUDGET, run_dir, tune_session
from tanklevel.sources.tables import read_table
from tanklevel.sources.topic import Topic, publish

KEY = "device_id"


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    tune_session(spark)
    return read_table(spark, data_dir, "sensor_messages")


def decode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.decoded(_messages(spark, data_dir))


def encode_json(spark: SparkSession, data_dir: str, topic: Topic | None = None) -> DataFrame:
    """Encode every stored reading as a message and publish it to ``topic`` (by
    default a fresh message folder under the work folder)."""
    tune_session(spark)
    readings = read_table(spark, data_dir, "fuel_readings")
    encoded = readings.select(KEY, "ts", encode_key(KEY).alias("key"), encode_value("ts", "analog_in1").alias("value"))
    publish(encoded, topic or Topic("files", os.path.join(run_dir(spark, "encode_json"), "topic")))
    return encoded


def broken_messages(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Quarantine broken messages as a table and return it."""
    out = ops.broken_messages(_messages(spark, data_dir))
    path = quarantine or os.path.join(run_dir(spark, "broken_messages"), "quarantine")
    out.write.mode("append").parquet(path)
    return spark.read.schema(out.schema).parquet(path)


def skip_broken_messages(spark: SparkSession, data_dir: str, budget: int = BROKEN_MESSAGE_BUDGET) -> DataFrame:
    return ops.block_budget(_messages(spark, data_dir), budget)


def replayed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.replayed_messages(_messages(spark, data_dir))


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.late_messages(_messages(spark, data_dir))


def partition_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.partition_progress(_messages(spark, data_dir))


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.ingest_reconciliation(_messages(spark, data_dir), read_table(spark, data_dir, "fuel_readings"))


# ------------------------------------------------------------- reference SQL
# DuckDB statements of what the jobs above return, over the same tables.

# Every message decoded: the key as text, the time cut to milliseconds and the count, when valid.
DECODED_MESSAGES_SQL = r"""WITH m AS (
  SELECT partition, "offset", key, value, broker_ts, topic, TRY(decode(value)) AS txt FROM sensor_messages),
j AS (
  SELECT *, coalesce(TRY(json_valid(txt) AND json_type(txt) = 'OBJECT'), false) AS is_obj FROM m),
f AS (
  SELECT *, CASE WHEN is_obj THEN TRY(json_type(txt, '$.ServerDateTime')) END AS tt,
            CASE WHEN is_obj THEN TRY(json_type(txt, '$.AnalogIN1')) END AS ct,
            CASE WHEN is_obj THEN TRY(json_extract_string(txt, '$.ServerDateTime')) END AS t FROM j),
p AS (
  SELECT *, CASE WHEN tt = 'VARCHAR' AND regexp_matches(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?$')
                 THEN try_strptime(substr(t, 1, 19), '%Y-%m-%d %H:%M:%S')
                      + to_milliseconds(CAST(coalesce(rpad(substr(t, 21, 3), 3, '0'), '0') AS BIGINT)) END AS ts,
            CASE WHEN ct IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(TRY(json_extract(txt, '$.AnalogIN1')) AS BIGINT) END AS n
  FROM f),
r AS (
  SELECT *, CASE WHEN NOT coalesce(is_obj, false) THEN 'malformed'
                 WHEN tt IS NULL OR ct IS NULL OR tt = 'NULL' OR ct = 'NULL' THEN 'missing_field'
                 WHEN ts IS NULL THEN 'bad_timestamp'
                 WHEN n IS NULL OR n < 0 OR n > 65535 THEN 'bad_count' END AS reason
  FROM p)
SELECT partition, "offset", key, value, broker_ts, topic, CAST(key AS VARCHAR) AS device_id, reason, reason IS NULL AS valid,
       CASE WHEN reason IS NULL THEN ts END AS ts, CASE WHEN reason IS NULL THEN CAST(n AS INTEGER) END AS analog_in1
FROM r"""

DECODE_JSON_SQL = f"""SELECT partition, "offset", decode(key) AS device_id, ts, analog_in1, valid FROM ({DECODED_MESSAGES_SQL})"""

SKIP_BROKEN_MESSAGES_SQL = f"""SELECT partition, ("offset" // 1000) * 1000 AS block_start, count(*) AS messages,
       count(*) FILTER (WHERE NOT valid) AS broken, count(*) FILTER (WHERE NOT valid) <= 10 AS accepted,
       CASE WHEN count(*) FILTER (WHERE NOT valid) <= 10 THEN count(*) FILTER (WHERE valid) ELSE 0 END AS stored
FROM ({DECODED_MESSAGES_SQL}) GROUP BY 1, 2"""

PARTITION_PROGRESS_SQL = f"""SELECT topic, partition, count(*) AS messages, min("offset") AS first_offset, max("offset") AS last_offset,
       min(broker_ts) AS first_broker_ts, max(broker_ts) AS last_broker_ts, count(*) FILTER (WHERE valid) AS valid
FROM ({DECODED_MESSAGES_SQL}) GROUP BY 1, 2"""

LATE_MESSAGES_SQL = f"""SELECT partition, "offset", decode(key) AS device_id, ts, broker_ts,
       (epoch_us(broker_ts) - epoch_us(CAST(CAST(ts AS DATE) + 1 AS TIMESTAMP) AT TIME ZONE 'Asia/Tehran')) / 3600e6 AS hours_late
FROM ({DECODED_MESSAGES_SQL})
WHERE valid AND epoch_us(broker_ts) > epoch_us(CAST(CAST(ts AS DATE) + 1 AS TIMESTAMP) AT TIME ZONE 'Asia/Tehran')"""

INGEST_RECONCILIATION_SQL = f"""WITH t AS (SELECT decode(key) AS device_id, CAST(year(ts) * 100 + month(ts) AS INTEGER) AS ym, count(*) AS n
           FROM ({DECODED_MESSAGES_SQL}) WHERE valid GROUP BY 1, 2),
s AS (SELECT device_id, ym, count(*) AS n FROM fuel_readings GROUP BY 1, 2)
SELECT coalesce(t.device_id, s.device_id) AS device_id, coalesce(t.ym, s.ym) AS ym,
       coalesce(t.n, 0) AS topic_rows, coalesce(s.n, 0) AS store_rows, coalesce(s.n, 0) - coalesce(t.n, 0) AS difference
FROM t FULL JOIN s ON t.device_id IS NOT DISTINCT FROM s.device_id AND t.ym = s.ym"""

REPLAYED_MESSAGES_SQL = """WITH o AS (
  SELECT partition, "offset", key, value,
         first(partition) OVER w AS original_partition, first("offset") OVER w AS original_offset,
         row_number() OVER w AS k
  FROM sensor_messages
  WINDOW w AS (PARTITION BY key, value ORDER BY broker_ts, partition, "offset"
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT partition, "offset", original_partition, original_offset FROM o WHERE k > 1"""

ENCODE_JSON_SQL = """SELECT device_id, ts, encode(device_id) AS key,
       '{"ServerDateTime":"' || strftime(ts, '%Y-%m-%d %H:%M:%S.%g') || '","AnalogIN1":' || CAST(analog_in1 AS VARCHAR) || '}' AS value
FROM fuel_readings"""

REFERENCE_CASES = {
    "encode_json": (encode_json, ENCODE_JSON_SQL),
    "decode_json": (decode_json, DECODE_JSON_SQL),
    "skip_broken_messages": (skip_broken_messages, SKIP_BROKEN_MESSAGES_SQL),
    "partition_progress": (partition_progress, PARTITION_PROGRESS_SQL),
    "late_messages": (late_messages, LATE_MESSAGES_SQL),
    "ingest_reconciliation": (ingest_reconciliation, INGEST_RECONCILIATION_SQL),
    "replayed_messages": (replayed_messages, REPLAYED_MESSAGES_SQL),
}
