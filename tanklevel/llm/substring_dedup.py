"""Removal of passages that an earlier document holds too, by seed and extend.

A passage counts from ``min_words`` words in a row.  "Earlier" is a smaller id.

1. Seeds.  Every run of ``min_words`` words is represented by one of the shorter grams in
   it, the one with the least hash (winnowing).  Equal passages choose equal grams, so only
   grams found in two different texts can lie in a repeat; most text ends here.
2. Extension.  Around each shared gram, the runs it represents are compared from the one
   that reaches furthest left to the one that reaches furthest right, each under the
   gram's hash and its own, 128 bits together.  The least id with a run is all that later
   holders need to know, so a passage in a million documents gives no pairs.
3. Runs found earlier are joined into maximal passages, and their words go.

Whole copies need no seeds: a text that an earlier document has too is one long repeat.

Words lie between ASCII white space and are compared as they are.  Null texts have none.
Repeats inside one document stay.  Rows that share an id are judged by themselves and never
remove words from one another.  An empty table gives an empty result.  A text's words are
held as one number each, 24 bytes a word at the most, besides the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tanklevel.llm.shipping import ship_package
from tanklevel.settings import run_dir

MIN_WORDS = 13
SEED_WORDS = 7

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)


def _gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` words in a row, from the words' own hashes."""
    count = len(words) - size + 1
    hashes = words[:count].copy()
    for i in range(1, size):
        hashes = hashes * _MULTIPLIER + words[i : count + i]
        hashes ^= hashes >> _HALF
    return hashes


def seeded_runs(text: bytes, min_words: int = MIN_WORDS, seed_words: int = SEED_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """For every ``min_words`` words in a row: the hash of the gram that represents them, and their own."""
    words = np.array(text.split(), object)
    if len(words) < min_words:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    words = pd.util.hash_array(words, categorize=False)
    grams = _gram_hashes(words, seed_words)
    nearest = sliding_window_view(grams, min_words - seed_words + 1).argmin(axis=1)
    return grams[nearest + np.arange(len(nearest))].view(np.int64), _gram_hashes(words, min_words).view(np.int64)


def _without(text: bytes, starts: np.ndarray, whole: bool, min_words: int) -> tuple[int, int, str]:
    """Words of a text, how many of them lie in repeats, and the SHA-256 of the others."""
    words = text.split()
    if whole and len(words) >= min_words:
        return len(words), len(words), hashlib.sha256().hexdigest()
    if not len(starts):
        return len(words), 0, hashlib.sha256(b" ".join(words)).hexdigest()
    change = np.zeros(len(words) + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + min_words, -1)
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    return len(words), len(words) - len(kept), hashlib.sha256(b" ".join([words[i] for i in kept])).hexdigest()


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS, seed_words: int = SEED_WORDS) -> DataFrame:
    """Per document: id, ``n_words``, ``n_removed`` and ``kept_sha256`` of the words that stay, joined by single spaces."""
    if not 0 < seed_words <= min_words:
        raise ValueError("a seed must fit into the shortest repeat")
    spark = docs.sparkSession
    ship_package(spark)
    folder = run_dir(spark, "repeats")
    text = F.coalesce(F.col(text_col), F.lit(""))
    # Rows that share an id are told apart by a hash of their text.
    texts = docs.select(F.col(id_col).alias("doc"), F.xxhash64(text).alias("print"), text.cast("binary").alias("text"))
    doc_type = texts.schema["doc"].dataType.simpleString()
    row = ["doc", "print"]

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    def seeds_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seeds = [np.unique(seeded_runs(bytes(t), min_words, seed_words)[0]) for t in batch["text"]]
            yield batch[row].loc[batch.index.repeat([len(s) for s in seeds])].assign(seed=np.concatenate(seeds))

    def runs_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for t, shared in zip(batch["text"], batch["seeds"], strict=True):
                seeds, runs = seeded_runs(bytes(t), min_words, seed_words)
                at = np.flatnonzero(np.isin(seeds, shared))
                found.append((at, seeds[at], runs[at]))
            starts, seeds, runs = (np.concatenate(part) for part in zip(*found, strict=True))
            rows = batch[row].loc[batch.index.repeat([len(at) for at, _, _ in found])]
            yield rows.assign(start=starts, seed=seeds, run=runs)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            starts = [np.zeros(0, np.int64) if s is None else np.asarray(s) for s in batch["starts"]]
            found = [_without(bytes(t), s, w, min_words) for t, s, w in zip(batch["text"], starts, batch["whole"], strict=True)]
            yield pd.DataFrame(found, columns=["n_words", "n_removed", "kept_sha256"]).assign(**{id_col: batch["doc"].to_numpy()})

    digests = stored(texts.select(*row, F.md5("text").alias("digest")), "digests")
    firsts = digests.groupBy("digest").agg(F.min("doc").alias("first"))
    copies = digests.join(firsts, "digest").where("first < doc").select(*row).distinct()

    seeds = stored(texts.mapInPandas(seeds_of, f"doc {doc_type}, print long, seed long"), "seeds")
    shared = seeds.groupBy("seed").agg(F.min("print").alias("a"), F.max("print").alias("b")).where("a < b").select("seed")
    wanted = seeds.join(shared, "seed").groupBy(*row).agg(F.collect_list("seed").alias("seeds"))
    wanted = stored(wanted.join(copies, row, "left_anti"), "shared")

    runs = stored(texts.join(wanted, row).mapInPandas(runs_of, f"doc {doc_type}, print long, start int, seed long, run long"), "runs")
    firsts = runs.groupBy("seed", "run").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    repeats = runs.join(firsts, ["seed", "run"]).where("first < doc").groupBy(*row).agg(F.collect_set("start").alias("starts"), F.lit(False).alias("whole"))
    gone = stored(repeats.unionByName(copies.select("*", F.lit(None).cast("array<int>").alias("starts"), F.lit(True).alias("whole"))), "repeats")
    judged = texts.join(gone, row, "left").select("doc", "text", "starts", F.coalesce("whole", F.lit(False)).alias("whole"))
    return judged.mapInPandas(cut, f"n_words long, n_removed long, kept_sha256 string, `{id_col}` {doc_type}").select(id_col, "n_words", "n_removed", "kept_sha256")
