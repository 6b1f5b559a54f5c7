"""Operators over many rows give what brute force gives, or can be undone exactly."""

import os
import re
import zlib
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tanklevel.llm.components import connected_components
from tanklevel.llm.language_id import learn_languages, predict_languages
from tanklevel.llm.nearest import RECALL, fit_index, nearest_vectors
from tanklevel.llm.packing import pack, pack_documents
from tanklevel.llm.quality_classifier import posterior, quality_scores
from tanklevel.llm.running import running_total
from tanklevel.llm.simhash_dedup import drop_near_duplicates, near_duplicate_groups
from tanklevel.llm.source_mixing import in_training_order, mix_sources, slots_of_period


def print_of(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups_of(prints):
    """Least id reachable over fingerprints at most two bits apart, by comparing all pairs."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a, b in combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return group


def test_long_chains_are_one_component(spark):
    links = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {row["component"] for row in connected_components(links).collect()} == {0}


def assert_gapless(pieces, capacity=4096):
    ordered = pieces.sort_values(["sequence_id", "offset"])
    ends = ordered.offset + ordered.length
    expected = ends.groupby(ordered.sequence_id).shift(fill_value=0)
    assert (ordered.offset == expected).all() and ends.max() <= capacity


def test_many_pieces_leave_little_padding(spark):
    lengths = spark.range(5000).select("id", (F.pmod(F.xxhash64("id"), F.lit(900)) + 1).alias("length"))
    pieces = pack(lengths, 1000).toPandas()
    assert_gapless(pieces, 1000)
    assert pieces.length.sum() > 0.97 * 1000 * pieces.sequence_id.nunique()


def test_running_totals_over_split_keys(spark, monkeypatch):
    monkeypatch.setattr("tanklevel.llm.running.ROWS_PER_TASK", 10)
    rows = spark.range(100).select("id", (F.col("id") % 2).alias("key"), F.lit(3).alias("value"))
    totals = running_total(rows, "key", "value", ["id"], 50, "before").collect()
    for key in (0, 1):
        assert sorted(row["before"] for row in totals if row["key"] == key) == list(range(0, 150, 3))


def test_sources_stay_within_a_block_of_their_share():
    weights = {"a": 5.0, "b": 2.5, None: 1.5, "c": 1.0}
    given = slots_of_period(weights, 1000)
    assert sorted(slot for slots in given.values() for slot in slots) == list(range(1000))
    for source, slots in given.items():
        served = np.isin(np.arange(1000), slots).cumsum()
        assert np.abs(served - len(slots) / 1000 * np.arange(1, 1001)).max() < 1
        assert len(slots) == 100 * weights[source]


def test_overlapping_votes_name_the_bad_pattern():
    good = posterior([(1, 1, 1), (0, 0, 1), (None, 1, 1), (0, 0, 0)], [900, 60, 20, 20])
    assert good[0] > 0.9 and good[2] > 0.9 and max(good[1], good[3]) < 0.1


def test_nearest_vectors_match_brute_force(spark):
    random = np.random.default_rng(0)
    centres = random.normal(size=(30, 16))
    vectors = (centres[random.integers(0, 30, 2000)] + 0.3 * random.normal(size=(2000, 16))).round(3)
    vectors[100:160] = vectors[100]  # one vector many times
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] + [1.0] * 15), (5060, [None] + [1.0] * 15), rows[7]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest_vectors(table, F.col("vec_id") % 20 == 0).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        own = own.sort_values("rank")
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(2000), -scores))[:20]
        hits += len(set(best) & set(own.vec_id))
        assert own["rank"].tolist() == list(range(1, 21))
        assert np.allclose(own.score, scores[own.vec_id])
    assert found.query_id.nunique() == 100 and hits >= 0.9 * 2000


def test_cells_of_a_huge_table_still_hold_the_neighbours():
    sample = np.random.default_rng(0).normal(size=(1000, 32))
    index = fit_index(sample, 10**10, np.linalg.norm(sample, axis=1).max(), 20)
    products = sample[:50] @ sample.T
    np.fill_diagonal(products, -np.inf)
    near = np.argsort(-products, axis=1)[:, :20]
    stored, asked = index.stored(sample), index.asked(sample[:50])
    visited = [(t.cells(stored)[near][:, :, None] == t.probes(asked, index.n_probes)[:, None, :]).any(axis=2) for t in index.tables]
    assert np.any(visited, axis=0).mean() >= RECALL - 0.02


def test_few_vectors_are_all_returned(spark):
    rows = [(i, [1.0, float(i)]) for i in range(5)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors(table, F.col("vec_id") == 4).orderBy("rank").collect()
    assert [row["vec_id"] for row in found] == [3, 2, 1, 0]
    assert nearest_vectors(table.where("false"), F.col("vec_id") == 4).count() == 0
