"""The whole corpus pipeline on small tables."""

import tempfile

from pyspark.sql import functions as F

import corpus_pipeline


def test_run_packs_what_is_kept(spark, small_dir):
    packed = corpus_pipeline.run(spark, small_dir)
    assert packed.where("start = 0").count() > 50
    assert packed.groupBy("sequence_id").agg({"length": "sum"}).where("`sum(length)` > 4096").count() == 0


def _stored(spark, docs):
    path = f"{tempfile.mkdtemp(prefix='tanklevel-test-')}/docs"
    docs.write.parquet(path)
    return spark.read.parquet(path)


def test_sources_keep_their_shares_over_the_sequences(spark):
    source = F.when(F.col("id") % 21 == 0, "small").when(F.col("id") % 21 < 5, "middle").otherwise("large")
    text = F.repeat(F.lit("river stone "), (F.pmod(F.xxhash64("id"), F.lit(400)) + 100).cast("int"))
    docs = spark.range(4200).select(F.col("id").alias("doc_id"), source.alias("source"), text.alias("text"))
    mixed = _stored(spark, corpus_pipeline.mix_sources(spark, docs, ""))
    packed = corpus_pipeline.pack(spark, mixed, "").join(docs.select("doc_id", "source"), "doc_id").toPandas()
    assert packed.doc_id.nunique() == 4200
    ends = packed.sort_values("offset").groupby("sequence_id").length.sum()
    assert ends.index.tolist() == list(range(len(ends))) and ends.max() <= 4096 and ends.mean() > 0.97 * 4096
    tokens = packed.pivot_table(index="sequence_id", columns="source", values="length", aggfunc="sum", fill_value=0).cumsum()
    shares = tokens.div(tokens.sum(axis=1), axis=0)
    # Sources of 1, 4 and 16 parts weigh 1, 2 and 4 until the smallest is used up, after a third of all.
    early = shares.iloc[len(shares) // 10 : len(shares) // 3]
    assert (early - [4 / 7, 2 / 7, 1 / 7]).abs().max().max() < 0.06


def test_packing_follows_the_order_of_the_stage_before(spark):
    """Without the mixing stage, documents sorted by source stay so in the sequences."""
    source = F.when(F.col("id") < 1000, "first").otherwise("second")
    docs = spark.range(0, 2000, 1, 4).select(F.col("id").alias("doc_id"), source.alias("source"), F.repeat(F.lit("river stone "), 150).alias("text"))

    def sequences_of_first(stored):
        packed = corpus_pipeline.pack(spark, stored, "").where("doc_id < 1000")
        return packed.agg(F.max("sequence_id"), F.countDistinct("sequence_id")).first()

    last, n = sequences_of_first(_stored(spark, docs))
    mixed_last, mixed_n = sequences_of_first(_stored(spark, corpus_pipeline.mix_sources(spark, docs, "")))
    assert last == n - 1 and mixed_last > 1.5 * last and mixed_n > 1.5 * n
