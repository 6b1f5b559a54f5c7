"""Only blocks that keep the budget are stored, also when they arrive in parts or twice."""

import pytest
from pyspark.sql import functions as F

from tanklevel.sources.topic import Topic
from tanklevel.streaming.blocks import STORED_SCHEMA, end_block_ingest, settle_blocks, start_block_ingest

GOOD = '{"ServerDateTime":"2025-01-07 13:23:23.000","AnalogIN1":4114}'


def messages(spark, first, last):
    """Made-up messages of one partition; block 0 has 11 broken ones, block 1 has 10."""
    broken = F.col("id").between(0, 10) | F.col("id").between(1000, 1009)
    value = F.when(broken, "{").otherwise(GOOD).cast("binary")
    return spark.range(first, last).select(F.lit(0).alias("partition"), F.col("id").alias("offset"), F.lit(b"7").alias("key"), value.alias("value"))


def test_a_bad_block_holds_up_no_other(spark, tmp_path):
    base = str(tmp_path)
    batches = [(0, 5, 700), (1, 700, 1500), (2, 1500, 2500), (3, 0, 5)]
    for batch_id, first, last in batches:
        settle_blocks(messages(spark, first, last), batch_id, base)
        settle_blocks(messages(spark, first, last), batch_id, base)  # as after a failure
    end_block_ingest(spark, base)
    stored = spark.read.schema(STORED_SCHEMA).parquet(f"{base}/store")
    assert sorted(row["offset"] for row in stored.collect()) == list(range(1010, 2500))
    assert [(row["block"], row["broken"]) for row in spark.read.parquet(f"{base}/refused").collect()] == [(0, 11)]
    assert spark.read.parquet(f"{base}/quarantine").count() == 10


def test_blocks_with_missing_offsets_are_judged_while_the_stream_runs(spark, tmp_path):
    base = str(tmp_path)
    gaps = messages(spark, 0, 6000).where("offset % 8 = 0 AND offset != 2000")
    for batch_id in range(6):
        settle_blocks(gaps.where(F.floor(F.col("offset") / 1000) == batch_id), batch_id, base)
    stored = spark.read.schema(STORED_SCHEMA).parquet(f"{base}/store")
    judged = {row["offset"] for row in stored.collect()}
    assert judged == {offset for offset in range(16, 3000, 8) if offset not in (1000, 1008, 2000)}
    end_block_ingest(spark, base)
    assert stored.sparkSession.read.schema(STORED_SCHEMA).parquet(f"{base}/store").count() == 6000 // 8 - 5
    with pytest.raises(ValueError):
        start_block_ingest(spark, Topic("files", base), base)
