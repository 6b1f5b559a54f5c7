"""Broken input is refused, table layouts don't matter, and work goes to a shared folder."""

from types import SimpleNamespace

import pytest

from tanklevel.functions.messages import decode_messages
from tanklevel.plans import stream_jobs
from tanklevel.settings import work_dir

GOOD = '{"ServerDateTime":"2025-01-07 13:23:23.000","AnalogIN1":4114}'


@pytest.mark.parametrize(
    ("value", "reason"),
    [
        (GOOD, None),
        (f" {GOOD}\n", None),
        (GOOD + " trailing", "malformed"),
        (GOOD + GOOD, "malformed"),
        (f"{GOOD},{GOOD}", "malformed"),
        (GOOD + "]", "malformed"),
        (f"[{GOOD}]", "malformed"),
        (GOOD.replace(".000", ".000\\n"), "bad_timestamp"),
    ],
)
def test_a_message_is_one_object(spark, value, reason):
    row = spark.createDataFrame([(None, value.encode())], "key binary, value binary")
    assert decode_messages(row).first()["_reason"] == reason


@pytest.mark.parametrize("job", [stream_jobs.topic_subscribe, stream_jobs.stream_level_answers, stream_jobs.live_latest_reading], ids=lambda job: job.__name__)
def test_streams_read_files_and_folders_alike(spark, small_dir, tmp_path, job):
    for name in ("sensor_messages", "level_requests", "fuel_readings"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    one, other = job(spark, small_dir), job(spark, str(tmp_path))
    assert one.count() > 0
    assert one.exceptAll(other).count() == other.exceptAll(one).count() == 0


def test_a_cluster_needs_a_shared_folder():
    nowhere = SimpleNamespace(get=lambda key, default: default)
    context = SimpleNamespace(getConf=lambda: nowhere, getCheckpointDir=lambda: None, master="spark://host:7077")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        work_dir(SimpleNamespace(sparkContext=context, conf=nowhere))
    context.getCheckpointDir = lambda: "/shared"
    assert work_dir(SimpleNamespace(sparkContext=context, conf=nowhere)) == "/shared"
