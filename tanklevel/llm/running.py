"""Running totals that never put a large group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one key that one task sorts, about.
ROWS_PER_TASK = 10_000


def running_total(rows: DataFrame, key: str, value: str, order: list[str], largest: int, name: str) -> DataFrame:
    """``rows`` with ``name``: the sum of ``value`` over the rows of the same key before it.

    The rows of a key are dealt by a hash of ``order`` into buckets, which follow one
    another; each bucket is summed by itself and starts from the total of the buckets
    before it.  ``largest`` is the row count of the largest key and sets how many
    buckets there are.  Rows that are equal in ``order`` count in any order.
    """
    buckets = largest // ROWS_PER_TASK + 1
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    inside = Window.partitionBy(key, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    counted = dealt.withColumn(name, F.coalesce(F.sum(value).over(inside), F.lit(0)))
    if buckets == 1:
        return counted.drop("_bucket")
    earlier = Window.partitionBy("_key").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(F.col(key).alias("_key"), F.col("_bucket").alias("_b"))
        .agg(F.sum(value).alias("_sum"))
        .select("_key", "_b", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    )
    same = F.col(key).eqNullSafe(F.col("_key")) & (F.col("_bucket") == F.col("_b"))
    return counted.join(starts, same).withColumn(name, F.col(name) + F.col("_start")).drop("_bucket", "_key", "_b", "_start")
