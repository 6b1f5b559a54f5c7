"""The operators applied to whole tables: each job takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tanklevel.llm import (
    language_id,
    license_scan,
    nearest,
    packing,
    pii_scan,
    quality_classifier,
    quality_rules,
    secret_scan,
    simhash_dedup,
    source_divergence,
    source_mixing,
    substring_dedup,
)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality_rules.quality_report(_documents(spark, data_dir))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return license_scan.license_report(_documents(spark, data_dir))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return pii_scan.pii_report(_documents(spark, data_dir))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    return secret_scan.secret_report(_documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return simhash_dedup.near_duplicate_groups(_documents(spark, data_dir))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every token of every document in sequences of a fixed length."""
    return packing.pack_documents(_documents(spark, data_dir))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training order in which every source keeps its target share."""
    return source_mixing.mix_sources(_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from three quarters of the labelled ones.

    ``held_out`` marks the other quarter, by which the predictions can be judged.
    """
    docs = _documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    predicted = language_id.predict_languages(docs, language_id.learn_languages(docs.where(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one."""
    return nearest.nearest_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from heuristics that vote on all of them."""
    return quality_classifier.quality_scores(_documents(spark, data_dir))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without the passages that an earlier one holds."""
    return substring_dedup.remove_repeats(_documents(spark, data_dir))


def source_word_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the word use of every source lies from the others' and its language's."""
    return source_divergence.source_divergence(_documents(spark, data_dir))
