"""Nearest vectors by largest inner product, with multiprobe p-stable hashing.

Every vector gets one more component that brings it to the length of the longest, so that
the largest inner product is the least distance.  Its place along a few random directions,
cut into slots, names its cell in each of :data:`TABLES` tables.  A query visits the cells
that a near vector most likely fell into, likeliest first; what the tables give it is
compared by exact inner products.

Slot widths and the number of cells to visit are fitted on a bounded sample of the vectors,
so that :data:`RECALL` of the sample's own neighbours are found.  The number of directions
grows with the logarithm of the table, which keeps cells equally full; where more than
:data:`MOST_PROBES` of them would have to be visited, it is lowered until fewer, fuller
cells are enough.  A query that finds
fewer vectors than the sample shows there to be is compared with all.

Equal vectors are searched once and share their neighbours; of each, only the ``k + 1``
least ids can be an answer.  Crowded cells are compared in blocks.

Vectors that are null, zero, or hold null or non-finite components take no part, nor do
those whose length is not the table's most common one.  Rows that share an id and a vector
are one.  An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tanklevel.llm.shipping import ship_package
from tanklevel.settings import work_dir

TABLES = 2
CELL_ROWS = 250
SAMPLE_ROWS = 10_000
SAMPLE_QUERIES = 200
RECALL = 0.97
MOST_PROBES = 4096
#: Slots to either side that are considered, and their width in standard deviations.
REACH = 3
WIDTH = 2.0
BLOCK_ROWS = 5_000
QUERIES_AT_ONCE = 500

_normal = np.vectorize(lambda x: (1 + math.erf(x / math.sqrt(2))) / 2, otypes=[float])


class Table(NamedTuple):
    """One hash table: slots along each direction, and how far neighbours lie apart there."""

    directions: np.ndarray
    shift: np.ndarray
    apart: np.ndarray

    def cells(self, points: np.ndarray) -> np.ndarray:
        code = np.zeros(len(points), np.int64)
        for slot in np.floor(points @ self.directions + self.shift).astype(np.int64).T:
            code = _next_code(code, slot)
        return code

    def probes(self, points: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` cells where a neighbour of each point is likeliest, likeliest first.

        The best choices for some directions extend the best ones for fewer, so only
        ``n`` have to be kept on the way.
        """
        chance, code = np.ones((len(points), 1)), np.zeros((len(points), 1), np.int64)
        offsets = np.arange(-REACH, REACH + 1)
        for place, apart in zip((points @ self.directions + self.shift).T, self.apart):
            slots = np.floor(place).astype(np.int64)[:, None] + offsets
            edges = _normal((np.column_stack([slots, slots[:, -1] + 1]) - place[:, None]) / apart)
            chance = (chance[:, :, None] * np.diff(edges)[:, None, :]).reshape(len(points), -1)
            code = _next_code(code[:, :, None], slots[:, None, :]).reshape(len(points), -1)
            best = np.argsort(-chance, axis=1, kind="stable")[:, :n]
            chance, code = np.take_along_axis(chance, best, 1), np.take_along_axis(code, best, 1)
        return code


def _next_code(code: np.ndarray, slot: np.ndarray) -> np.ndarray:
    """Mixes one more slot into a cell's code; a rare clash only merges two cells."""
    return (code + slot + 1) * np.int64(6_364_136_223_846_793_005)


class Index(NamedTuple):
    sample: np.ndarray
    longest: float
    tables: list[Table]
    n_probes: int

    def stored(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0)
        return np.column_stack([vectors, np.sqrt(rest)])

    def asked(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors * (self.longest / np.linalg.norm(vectors, axis=1))[:, None]
        return np.column_stack([scaled, np.zeros(len(vectors))])

    def least_scores(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """A score that at least ``k`` vectors reach with each of these: those of the sample alone do."""
        if len(self.sample) < k:
            return np.full(len(vectors), -np.inf)
        products = vectors @ self.sample.T
        return np.partition(products, -k, axis=1)[:, -k] - 1e-9 * self.longest * np.linalg.norm(vectors, axis=1)


def fit_index(sample: np.ndarray, rows: int, longest: float, k: int, seed: int = 1) -> Index:
    """Tables for ``rows`` vectors like those of ``sample``."""
    index = Index(sample, longest, [], 1)
    n_directions = max(0, round(math.log(max(rows, 1) / CELL_ROWS) / math.log(2 * WIDTH))) if len(sample) > 1 else 0
    random = np.random.default_rng(seed)
    queries = sample[:SAMPLE_QUERIES]
    products = queries @ sample.T
    np.fill_diagonal(products, -np.inf)
    near = np.argsort(-products, axis=1)[:, : min(k, len(sample) - 1)]
    stored, asked = index.stored(sample), index.asked(queries)
    for n in range(min(n_directions, stored.shape[1]), 0, -1):
        tables, found = [], np.full(near.shape, MOST_PROBES)
        for _ in range(TABLES):
            directions = np.linalg.qr(random.normal(size=(stored.shape[1], n)))[0]
            spread = (stored @ directions).std(axis=0)
            directions = directions / (WIDTH * np.where(spread > 0, spread, 1))
            apart = (stored[near] @ directions - (asked @ directions)[:, None]).std(axis=(0, 1))
            table = Table(directions, random.uniform(size=n), np.maximum(apart, 1e-3))
            tables.append(table)
            probes, cells = table.probes(asked, MOST_PROBES), table.cells(stored)[near]
            for i, row in enumerate(probes):
                order = np.argsort(row, kind="stable")
                at = order[np.minimum(np.searchsorted(row, cells[i], sorter=order), len(row) - 1)]
                found[i] = np.minimum(found[i], np.where(row[at] == cells[i], at, MOST_PROBES))
        if (found < MOST_PROBES).mean() >= RECALL:
            return index._replace(tables=tables, n_probes=min(int(np.quantile(found, RECALL)) + 1, MOST_PROBES))
    return index._replace(tables=[Table(np.zeros((sample.shape[1] + 1, 0)), np.zeros(0), np.zeros(0))])


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _best(rows: DataFrame, group: str, order: list[Column], n: int, name: str = "place") -> DataFrame:
    """The first ``n`` rows of each group; Spark keeps only so many of each before it shuffles them."""
    at = Window.partitionBy(group).orderBy(*order)
    return rows.withColumn(name, F.row_number().over(at)).where(F.col(name) <= n)


def _compare(asked: DataFrame, stored: DataFrame, k: int) -> DataFrame:
    """(query, found, score): the ``k`` best of every cell for each query that visits it.

    Takes (cell, query, vector, least) and (cell, key, vector); scores under ``least`` are left out.  Full cells are cut into blocks
    on either side, and each block of queries meets each block of vectors.
    """

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias(name))

    cells = blocks(asked, "q").join(blocks(stored, "s"), "cell")

    def dealt(rows: DataFrame, key: str, own: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64(key), own).cast("int").alias(f"{own}_block")
        every = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(f"{other}_block")
        return rows.join(cells, "cell").select(*rows.columns, block, every)

    def best(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(vectors):
            return pd.DataFrame(columns=["query", "found", "score"], dtype=object)
        matrix, n = np.stack(vectors["vector"]).T, min(k, len(vectors))
        askers, keys, least = queries["query"].to_numpy(), vectors["key"].to_numpy(), queries["least"].to_numpy()
        hits = []
        for at in range(0, len(queries), QUERIES_AT_ONCE):
            products = np.stack(queries["vector"].iloc[at : at + QUERIES_AT_ONCE]) @ matrix
            top = np.argpartition(-products, n - 1, axis=1)[:, :n]
            scores = np.take_along_axis(products, top, 1)
            row, column = np.nonzero(scores >= least[at : at + QUERIES_AT_ONCE, None])
            hits.append((askers[at + row], keys[top[row, column]], scores[row, column]))
        query, found, score = (pd.Series(np.concatenate(x), dtype=kind) for x, kind in zip(zip(*hits), (object, object, float)))
        return pd.DataFrame({"query": query, "found": found, "score": score})

    keys = ["cell", "q_block", "s_block"]
    left, right = dealt(asked, "query", "q", "s"), dealt(stored, "key", "s", "q")
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(best, "query string, found string, score double")


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors of each row where ``is_query``: query_id, rank, the id, score.

    ``rank`` counts from 1; equal scores go by id.
    """
    spark = vectors.sparkSession
    work_dir(spark)
    ship_package(spark)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("asked"))
    rows = rows.where(_usable(F.col("vector")) & F.col("id").isNotNull())
    size = rows.agg(F.mode(F.size("vector"), True)).first()[0]
    rows = rows.where(F.size("vector") == F.lit(size)).withColumn("key", F.md5(F.array_join(F.col("vector").cast("array<string>"), ",")))
    members = _best(rows.select("key", "id", "vector").distinct(), "key", [F.col("id")], k + 1).checkpoint()
    stored = members.where("place = 1").select("key", "vector")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    n, longest = stored.agg(F.count("*"), F.coalesce(F.max(norm), F.lit(0.0))).first()
    sample = stored.sample(min(1.0, SAMPLE_ROWS / max(n, 1)), seed=1).select("vector").toPandas()["vector"]
    index = spark.sparkContext.broadcast(fit_index(np.stack(sample) if len(sample) else np.zeros((0, size or 1)), n, longest, k))

    def cells_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                places = index.value.stored(np.stack(batch["vector"]))
                yield batch.assign(cells=list(np.column_stack([t.cells(places) + i for i, t in enumerate(index.value.tables)])))

    def cells_to_visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                own = np.stack(batch["vector"])
                places, n = index.value.asked(own), index.value.n_probes
                cells = np.column_stack([t.probes(places, n) + i for i, t in enumerate(index.value.tables)])
                yield batch.assign(least=index.value.least_scores(own, k + 1), cells=list(cells))

    queries = rows.where("asked").select("id", "key").distinct()
    asked = queries.select("key").distinct().join(stored, "key").withColumnRenamed("key", "query")
    asked = asked.mapInPandas(cells_to_visit, "query string, vector array<double>, least double, cells array<long>").checkpoint()
    indexed = stored.mapInPandas(cells_of, "key string, vector array<double>, cells array<long>")
    found = _compare(asked.withColumn("cell", F.explode("cells")).drop("cells"), indexed.withColumn("cell", F.explode("cells")).drop("cells"), k + 1)

    def merged(found: DataFrame) -> DataFrame:
        """The k + 1 nearest ids of every query vector, itself among them."""
        once = found.groupBy("query", "found").agg(F.max("score").alias("score"))
        near = _best(once, "query", [F.desc("score"), F.col("found")], k + 1).drop("place")
        ids = near.join(members.select(F.col("key").alias("found"), "id"), "found")
        return _best(ids, "query", [F.desc("score"), F.col("id")], k + 1).select("query", "id", "score")

    near = merged(found).checkpoint()
    enough = near.groupBy("query").count().where(F.col("count") > k).select("query")
    rest = asked.join(enough, "query", "left_anti").drop("cells").withColumn("cell", F.lit(0))
    near = near.join(enough, "query", "left_semi").unionByName(merged(_compare(rest, stored.withColumn("cell", F.lit(0)), k + 1)))
    lists = near.groupBy("query").agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("minus"), "id"))).alias("near"))
    others = F.slice(F.filter("near", lambda x: x["id"] != F.col("query_id")), 1, k)
    return (
        queries.select(F.col("id").alias("query_id"), F.col("key").alias("query"))
        .join(lists, "query")
        .select("query_id", F.posexplode(others).alias("at", "hit"))
        .select("query_id", (F.col("at") + 1).alias("rank"), F.col("hit.id").alias(id_col), (-F.col("hit.minus")).alias("score"))
    )
