"""Quality scores for documents, learnt without labels.

A few heuristics look at each text and vote good or bad, or abstain.  They overlap and err.
Expectation-maximisation estimates from the votes of all documents how often each errs, and
with that how likely a document with given votes is good.  The votes are first counted by
pattern, so this step sees a short table however many documents there are.

The posterior labels then train a linear scorer on hashed words and word marks of a bounded
sample, :data:`SAMPLE_TEXTS` texts.  It scores every whole text, and so also judges
documents on which the heuristics abstain.

A null, empty or blank text has score 0.  Rows are judged one by one, so repeated rows get
the same score.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tanklevel.llm.columns import let, words_of
from tanklevel.llm.quality_rules import with_measures

SAMPLE_TEXTS = 20_000
FEATURES = 1 << 16
LEARNING_ROUNDS = 100

Measure = Callable[[str], Column]


def _vote(value: Column, good: float, bad: float) -> Column:
    """1 below ``good``, 0 above ``bad``, else null."""
    return F.when(value <= good, 1).when(value >= bad, 0)


#: Each votes 1 for a good text, 0 for a bad one, or null.  No text here is without words.
LABELLERS: Mapping[str, Callable[[Measure], Column]] = {
    "symbols": lambda m: _vote(m("n_symbols") / m("n_words"), 0.01, 0.1),
    "marks": lambda m: _vote(m("n_marks") / m("word_chars"), 0.1, 0.14),
    "capitals": lambda m: _vote(m("n_capitals") / m("word_chars"), 0.2, 0.4),
    "echoes": lambda m: _vote(m("n_echoes") / m("n_words"), 0.05, 0.2),
    "variety": lambda m: _vote(-m("n_distinct") / m("n_words"), -0.4, -0.3),
    "lines": lambda m: _vote(m("n_dup_lines") / m("n_lines"), 0.1, 0.3),
}


def votes(text: Column) -> Column:
    """The labellers' votes as an array, in their order."""
    return with_measures(text, lambda m: F.array(*[labeller(m).cast("int") for labeller in LABELLERS.values()]))


def posterior(patterns: list[tuple[int | None, ...]], counts: list[int], rounds: int = LEARNING_ROUNDS) -> np.ndarray:
    """Probability that a document with each pattern of votes is good.

    Labellers are taken as independent given the quality.  To begin with, each finds a part
    of the bad texts and seldom blames a good one.  An imagined vote of either kind keeps
    every estimate off 0 and 1.
    """
    said = np.array([[np.nan if v is None else v for v in p] for p in patterns], float).reshape(len(patterns), -1)
    n, voted = np.array(counts, float), ~np.isnan(said)
    said = np.where(voted, said, 0)
    says_good = np.array([0.7, 0.999])[:, None] * np.ones(said.shape[1])  # by true quality: bad, good
    share = np.array([0.1, 0.9])
    for _ in range(rounds):
        logs = said @ np.log(says_good).T + (voted * (1 - said)) @ np.log(1 - says_good).T + np.log(share)
        chance = np.exp(logs - logs.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        weight = chance * n[:, None]
        says_good = (weight.T @ said + 1) / (weight.T @ voted + 2)
        share = (weight.sum(axis=0) + 1) / (n.sum() + 2)
    return chance[:, 1]


def _features(text: Column) -> Column:
    """Lower-case words, and marks for echoes, capitals and words without letters."""

    def marks(words: Column) -> Column:
        echo = F.transform(words, lambda w, i: F.when((i > 0) & (F.get(words, i - 1) == w), "<echo>"))
        shape = F.transform(words, lambda w: F.when(w.rlike(r"^\P{L}+$"), "<mark>").when(w.rlike(r"^\P{L}*\p{Lu}{2}"), "<capitals>"))
        return F.concat(F.transform(words, F.lower), F.array_compact(echo), F.array_compact(shape))

    return let(words_of(text), marks)


def quality_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_texts: int = SAMPLE_TEXTS) -> DataFrame:
    """Per document: id, ``votes`` by labeller, ``score`` (0 to 1) and ``kept`` (a score of at least a half)."""
    texts = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    with_words = texts.where(F.col("text").rlike(r"[^ \t-\r]"))
    filled = with_words.withColumn("votes", votes(F.col("text")))
    patterns = filled.groupBy("votes").count().collect()
    empty = texts.where(~F.col("text").rlike(r"[^ \t-\r]")).select(
        id_col, F.lit(None).cast("array<int>").alias("votes"), F.lit(0.0).alias("score"), F.lit(False).alias("kept")
    )
    if not patterns:
        return empty
    total = sum(row["count"] for row in patterns)
    good = posterior([tuple(row["votes"]) for row in patterns], [row["count"] for row in patterns])
    labels = texts.sparkSession.createDataFrame([(row["votes"], float(p)) for row, p in zip(patterns, good)], "votes array<int>, good double")

    hashing, scaling = HashingTF(numFeatures=FEATURES, inputCol="words", outputCol="counts"), Normalizer(inputCol="counts", outputCol="features")
    sample = with_words.sample(min(1.0, sample_texts / total), seed=1).withColumn("votes", votes(F.col("text")))
    sample = sample.join(F.broadcast(labels), "votes")
    sides = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("good").alias("weight")), F.struct(F.lit(0.0).alias("label"), (1 - F.col("good")).alias("weight"))))
    prepared = scaling.transform(hashing.transform(sample.select(_features(F.col("text")).alias("words"), "good")))
    training = prepared.select("features", sides.alias("side")).select("features", "side.*").where("weight > 0.001").persist()
    try:
        scorer = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=30).fit(training)
    finally:
        training.unpersist()
    scored = PipelineModel([hashing, scaling, scorer]).transform(filled.withColumn("words", _features(F.col("text"))))
    score = vector_to_array("probability")[1]
    return scored.select(id_col, "votes", score.alias("score"), (score >= 0.5).alias("kept")).unionByName(empty)
