"""Raw documents to packed training sequences, one written table per stage.

Documents that a quality rule rejects go; of near copies one stays; secrets are masked;
the rest is put into an order that keeps every source at its target share, and packed
so that the sequences, read by number, keep it too.
Every stage takes (spark, docs, data_dir) and works on all that the stage before kept.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tanklevel.llm import packing, quality_rules, secret_scan, simhash_dedup, source_mixing
from tanklevel.settings import run_dir


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return simhash_dedup.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return secret_scan.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return source_mixing.in_training_order(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packing.pack_in_training_order(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicate removal", drop_near_duplicates),
    ("secret masking", mask_secrets),
    ("source mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written and read again as the next one's input."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{i}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
