"""The reading store, the topic ingest stream, live views and workbook loads:
restarts add nothing, replays are harmless, budgets hold, plans prune."""

import datetime as dt
import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tanklevel.functions.messages import encode_key, encode_value
from tanklevel.plans import store_reports, stream_jobs
from tanklevel.sources.tables import read_table
from tanklevel.sources.topic import Topic, publish, read_topic
from tanklevel.streaming import live
from tanklevel.streaming.ingest import BrokenBudgetExceeded, IngestTarget, start_ingest


def _scratch():
    return tempfile.mkdtemp(prefix="tanklevel-test-")


def _two_days(spark, data_dir):
    """Stored readings of two days, plus the stray clock rows: every store
    partition costs a file, so layout tests use a slice of days."""
    r = read_table(spark, data_dir, "fuel_readings")
    day = F.col("ts").cast("date")
    return r.where(day.between(F.lit("2025-01-07").cast("date"), F.lit("2025-01-08").cast("date")) | (F.year("ts") != 2025) & (F.year("ts") != 2024))


def _messages(spark, rows):
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, broker_ts timestamp, timestamp_type int")


def _topic_with(spark, n_good, n_bad):
    base = _scratch()
    topic = Topic("files", os.path.join(base, "topic"))
    now = dt.datetime(2025, 1, 7, 12, 0)
    rows = []
    for i in range(n_good):
        v = '{"ServerDateTime":"2025-01-07 10:%02d:00.000","AnalogIN1":%d}' % (i % 60, 1000 + i)
        rows.append((b"dev", v.encode(), "t", 0, i, now, 0))
    for j in range(n_bad):
        rows.append((b"dev", b'{"ServerDateTime":"broken', "t", 0, n_good + j, now, 0))  # made up for the test
    _messages(spark, rows).write.parquet(topic.location)
    return base, topic


def test_ingest_restart_adds_nothing(spark):
    base, topic = _topic_with(spark, 30, 10)
    target = IngestTarget(os.path.join(base, "store"), os.path.join(base, "q"), os.path.join(base, "ck"))
    for _ in range(2):
        start_ingest(spark, topic, target, available_now=True).awaitTermination()
    assert spark.read.parquet(target.store).count() == 30
    assert spark.read.parquet(target.quarantine).count() == 10


def test_ingest_budget_fails_before_writing(spark):
    base, topic = _topic_with(spark, 30, 11)
    target = IngestTarget(os.path.join(base, "store"), os.path.join(base, "q"), os.path.join(base, "ck"))
    q = start_ingest(spark, topic, target, available_now=True)
    with pytest.raises(Exception) as info:
        q.awaitTermination()
    assert "broken messages" in str(info.value) or isinstance(info.value, BrokenBudgetExceeded)
    assert not os.path.exists(target.store)


def test_live_day_levels_restate_late_days(spark):
    base = _scratch()
    src = os.path.join(base, "topic")
    out, ck = os.path.join(base, "out"), os.path.join(base, "ck")
    topic = Topic("files", src)
    day1 = [(b"d", b'{"ServerDateTime":"2025-01-07 10:00:00.000","AnalogIN1":477}', "t", 0, 0, dt.datetime(2025, 1, 7), 0)]
    _messages(spark, day1).write.mode("append").parquet(src)
    from tanklevel.sources.topic import subscribe

    agg = live.day_level_sums(subscribe(spark, topic))
    live.start_view(agg, live.merge_day_levels, out, ck, available_now=True).awaitTermination()
    late = [(b"d", b'{"ServerDateTime":"2025-01-07 11:00:00.000","AnalogIN1":5836}', "t", 0, 1, dt.datetime(2025, 1, 9), 0),
            (b"d", b'{"ServerDateTime":"2025-01-08 11:00:00.000","AnalogIN1":477}', "t", 0, 2, dt.datetime(2025, 1, 9), 0)]
    _messages(spark, late).write.mode("append").parquet(src)
    agg = live.day_level_sums(subscribe(spark, topic))
    live.start_view(agg, live.merge_day_levels, out, ck, available_now=True).awaitTermination()
    rows = {(r.day, r.readings, r.level) for r in spark.read.parquet(out).collect()}
    # 20/(1+1/e) after the late reading with weight e against 1
    assert rows == {(dt.date(2025, 1, 7), 2, round(70 / (1 + 2.718281828459045), 2)), (dt.date(2025, 1, 8), 1, 70.0)}


def test_topic_publish_round_trip(spark, small_dir):
    readings = read_table(spark, small_dir, "fuel_readings").limit(200)
    topic = Topic("files", os.path.join(_scratch(), "topic"))
    publish(readings.select(encode_key("device_id").alias("key"), encode_value("ts", "analog_in1").alias("value")), topic)
    back = read_topic(spark, topic)
    assert back.count() == 200


def test_workbook_load_runs_once_per_file(spark, small_dir):
    rows = stream_jobs.load_new_workbooks(spark, small_dir)
    once = stream_jobs.publish_workbooks(spark, small_dir)
    assert rows.count() == once.count()
    assert rows.groupBy("file_id", "row_number").count().where("count > 1").count() == 0


def test_flagship_reads_only_its_month(spark, small_dir):
    df = store_reports.fuel_level_at(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "202501" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Tehran"])
def test_results_do_not_depend_on_session_zone(spark, small_dir, zone):
    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=repr)

    base = rows(store_reports.calendar_keys(spark, small_dir))
    levels = rows(store_reports.fuel_level_at(spark, small_dir))
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert rows(store_reports.calendar_keys(spark, small_dir)) == base
        assert rows(store_reports.fuel_level_at(spark, small_dir)) == levels
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_streamed_requests_are_answered_once(spark, small_dir):
    from tanklevel.sources.tables import SCHEMAS
    from tanklevel.streaming.requests import start_serving

    base = _scratch()
    src = os.path.join(base, "requests")
    reqs = read_table(spark, small_dir, "level_requests").distinct().orderBy("request_id").limit(40).collect()
    first, second = reqs[:30], reqs[20:]  # ids 20-29 arrive twice, in different batches
    spark.createDataFrame(first, SCHEMAS["level_requests"]).coalesce(1).write.parquet(os.path.join(src, "a"))
    spark.createDataFrame(second, SCHEMAS["level_requests"]).coalesce(1).write.parquet(os.path.join(src, "b"))
    stream = (
        spark.readStream.schema(SCHEMAS["level_requests"]).option("maxFilesPerTrigger", 1)
        .option("recursiveFileLookup", "true").parquet(src)
    )
    answers = os.path.join(base, "answers")

    def store():
        return read_table(spark, small_dir, "fuel_readings").select("device_id", "ts", "analog_in1")

    for _ in range(2):
        start_serving(stream, store, answers, os.path.join(base, "ck"), available_now=True).awaitTermination()
    out = spark.read.parquet(answers)
    assert out.count() == 40
    assert out.select("request_id").distinct().count() == 40
    assert out.select("batch_id").distinct().count() == 2


def test_backfill_rerun_adds_nothing(spark, small_dir):
    base = _scratch()
    store = stream_jobs.backfill(spark, small_dir, base)
    first = spark.read.parquet(store).count()
    stream_jobs.backfill(spark, small_dir, base)
    assert spark.read.parquet(store).count() == first > 0
    totals = spark.read.parquet(os.path.join(base, "state", "load_totals")).collect()
    assert sum(r.accepted for r in totals) >= first
    assert sum(r.workbooks for r in totals) == read_table(spark, small_dir, "workbooks").count()


def test_block_budget_ten_pass_eleven_fail(spark):
    from tanklevel.operators.messages import block_budget

    now = dt.datetime(2025, 1, 7, 12, 0)
    good = b'{"ServerDateTime":"2025-01-07 10:00:00.000","AnalogIN1":1000}'
    bad = b'{"ServerDateTime":"2025-01-07 10:00:00.000","AnalogIN1":-1}'  # made up for the test: a refused count
    rows = [(b"d", bad if i < 10 else good, "t", 0, i, now, 0) for i in range(50)]
    rows += [(b"d", bad if i < 1011 else good, "t", 0, i, now, 0) for i in range(1000, 1050)]
    out = {(r.partition, r.block_start): (r.messages, r.broken, r.accepted, r.stored) for r in block_budget(_messages(spark, rows)).collect()}
    assert out == {(0, 0): (50, 10, True, 40), (0, 1000): (50, 11, False, 0)}
