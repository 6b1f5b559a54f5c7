"""Keyed merge of a micro-batch into a Parquet table, without a table format.

The table is partitioned by one column (a day, or a hash bucket of the key).
For each batch only the partitions that the batch touches are rewritten:

1. rows of those partitions whose key is not in the batch are kept;
2. the batch rows are added (a newer row replaces the older one of its key);
3. the result is staged, then written back with dynamic partition overwrite.

A batch replayed after a failure yields the same table, so the merge can be
used from ``foreachBatch`` for exactly-once results.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tanklevel.streaming.files import exists, remove_own


def key_bucket(keys: Sequence[str], buckets: int) -> Column:
    """A stable hash bucket of the key columns, for partitioning keyed tables."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def merge_into(batch: DataFrame, path: str, keys: Sequence[str], partition_col: str, batch_id: int) -> None:
    """Upsert ``batch`` (one row per key) into the table at ``path``."""
    spark = batch.sparkSession
    key = F.struct(*keys)
    batch = batch.persist()
    if exists(spark, path):
        touched = batch.select(partition_col).distinct()
        existing = spark.read.schema(batch.schema).parquet(path).join(touched, partition_col, "left_semi")
        kept = existing.withColumn("_key", key).join(batch.select(key.alias("_key")), "_key", "left_anti").drop("_key")
        merged = kept.unionByName(batch)
    else:
        merged = batch
    staging = os.path.join(path, "_staging", f"batch={batch_id}")
    merged.write.mode("overwrite").parquet(staging)
    batch.unpersist()
    (
        spark.read.schema(batch.schema).parquet(staging)
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col).parquet(path)
    )
    remove_own(spark, staging)


def read_merged(spark, path: str, schema) -> DataFrame:
    """The current contents of a merged table."""
    return spark.read.schema(schema).parquet(path)
