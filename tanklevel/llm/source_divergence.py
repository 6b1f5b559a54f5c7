"""How far the word use of every source lies from that of its language and of the other sources.

Each (language, source) group gives every kept term a smoothed share ``p`` of its words, in
parts of a billion.  The distance between two shares is ``(p - q)² / (p + q)``, rounded
down; between two groups it is the sum over all kept terms of their language.

Most terms are missing from most groups.  Let ``z`` be a group's share of a term that it
lacks.  A pair of groups starts from the distance of their ``z`` times the number of terms.
What their words change is added row by row, as in sparse matrix multiplication: terms are
dealt into blocks, each block holds an index from terms to the groups that use them, and
each group runs its terms through the index and adds the differences to one number per peer.
So a task passes on one row per pair of groups, however many terms they share, and a
language that holds most of the corpus is split over many blocks.

All arithmetic is on integers.  Null texts, languages and sources count as empty; a group
without terms is compared like any other; repeated rows count as often as they occur; an
empty table gives an empty result.  Long texts are counted in pieces.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tanklevel.llm.shipping import ship_package
from tanklevel.settings import run_dir

MIN_DOCUMENTS = 10
TOP_TERMS = 10
PARTS = 1_000_000_000
#: Entries of the term index in one block, about.
BLOCK_ENTRIES = 100_000
#: Counts that a task holds before it passes them on.
HELD_COUNTS = 400_000
#: Bytes of a text that are split at once.
PIECE_BYTES = 1 << 22

_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def terms_in_pieces(text: bytes) -> Iterator[list[bytes]]:
    """Terms of a UTF-8 text: runs of ASCII letters and non-ASCII characters, A-Z in lower case."""
    rest = b""
    for at in range(0, len(text), PIECE_BYTES):
        piece = rest + text[at : at + PIECE_BYTES].translate(_LETTERS)
        cut = len(piece) if at + PIECE_BYTES >= len(text) else piece.rfind(b" ") + 1
        yield piece[:cut].split()
        rest = piece[cut:]


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, times, documents) of a table with lang, source and text."""
    ship_package(docs.sparkSession)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[tuple[str, str], tuple[Counter[bytes], Counter[bytes]]] = {}
        size = 0

        def passed_on() -> Iterator[pd.DataFrame]:
            for (lang, source), (times, documents) in held.items():
                found = pd.DataFrame({"term": list(times), "times": list(times.values()), "documents": [documents[term] for term in times]})
                yield found.assign(lang=lang, source=source)
            held.clear()

        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"], strict=True):
                times, documents = held.setdefault((lang, source), (Counter(), Counter()))
                size -= len(times)
                found: set[bytes] = set()
                for terms in terms_in_pieces(bytes(text)):
                    times.update(terms)
                    found.update(terms)
                documents.update(found)
                size += len(times)
                if size > HELD_COUNTS:
                    yield from passed_on()
                    size = 0
        yield from passed_on()

    texts = docs.select("lang", "source", F.col("text").cast("binary").alias("text"))
    parts = texts.mapInPandas(counted, "lang string, source string, term binary, times long, documents long")
    parts = parts.groupBy("lang", "source", F.col("term").cast("string").alias("term"))
    return parts.agg(F.sum("times").alias("times"), F.sum("documents").alias("documents"))


def _share(times: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in parts of a billion, at least 1."""
    whole = (total + 2 * terms).cast("decimal(28,0)")
    return F.call_function("div", (times + 2).cast("decimal(28,0)") * F.lit(PARTS).cast("decimal(10,0)"), whole) + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _block_distances(block: pd.DataFrame) -> pd.DataFrame:
    """What the terms of one block add to the distance of every two groups of a language.

    Rows without a term name the groups, with their share of a term that they lack.
    """
    groups = block[block["term"].isna()].sort_values("source", ignore_index=True)
    zero = groups["share"].to_numpy()
    index = block[block["term"].notna()]
    peer = groups["source"].searchsorted(index["source"]) if len(index) else np.zeros(0, np.int64)
    term = pd.factorize(index["term"])[0]
    order = np.argsort(term, kind="stable")
    term, peer, share = term[order], np.asarray(peer)[order], index["share"].to_numpy()[order]
    starts = np.searchsorted(term, np.arange(term.max(initial=-1) + 2))
    by_group = np.argsort(peer, kind="stable")
    own_entries = np.split(by_group, np.searchsorted(peer[by_group], np.arange(1, len(groups))))
    found = []
    for g, own in enumerate(own_entries):
        values, times = np.unique(share[own], return_counts=True)
        both_lack = distance(zero[g], zero)
        sums = np.zeros(len(groups), np.int64)
        for value, n in zip(values, times, strict=True):
            sums += n * (distance(value, zero) - both_lack)
        # The entries of the group's own terms: places ``first`` to ``first + users`` of the index.
        first, users = starts[term[own]], np.diff(starts)[term[own]]
        entries = np.arange(users.sum()) + np.repeat(first - np.cumsum(users) + users, users)
        mine = np.repeat(share[own], users)
        later = peer[entries] > g
        entries, mine = entries[later], mine[later]
        other, theirs = peer[entries], share[entries]
        change = distance(mine, theirs) - distance(mine, zero[other]) - distance(zero[g], theirs) + both_lack[other]
        np.add.at(sums, other, change)
        found.append(pd.DataFrame({"source": groups["source"][g], "peer": groups["source"], "added": sums}))
    rows = pd.concat(found, ignore_index=True)
    rows.insert(0, "lang", block["lang"].iloc[0])
    return rows[rows["source"] != rows["peer"]]


def source_divergence(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
                      min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS, block_entries: int = BLOCK_ENTRIES) -> DataFrame:
    """Distances of every source, as (lang, source, part, item, value, rank), the largest first.

    Part ``pair`` has the distance to each other source of the language.  Part ``term`` has
    the ``top_terms`` terms that the source uses more than its language, by their distance.
    Terms found in fewer than ``min_documents`` documents of the language are left out.
    """
    spark = docs.sparkSession
    texts = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    folder = run_dir(spark, "divergence")
    of_term = Window.partitionBy("lang", "term")
    index = term_counts(texts).withColumn("spread", F.sum("documents").over(of_term)).where(F.col("spread") >= min_documents)
    index = index.select("lang", "source", "term", "times", F.sum("times").over(of_term).alias("lang_times"))
    index.write.parquet(f"{folder}/index")
    index = spark.read.schema(index.schema).parquet(f"{folder}/index")

    terms = index.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("times").alias("lang_total"))
    totals = index.groupBy("lang", "source").agg(F.sum("times").alias("total"))
    groups = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(terms, "lang", "left")
    groups = groups.fillna(0, ["total", "terms", "lang_total"])
    groups = groups.withColumn("zero", F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms"))))
    groups.write.parquet(f"{folder}/groups")
    groups = spark.read.schema(groups.schema).parquet(f"{folder}/groups")

    shares = index.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", _share(F.col("times"), F.col("total"), F.col("terms")).alias("share"),
        _share(F.col("lang_times"), F.col("lang_total"), F.col("terms")).alias("lang_share"),
    )
    blocks = index.count() // block_entries + 1
    entries = shares.select("lang", "source", "term", "share", F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block"))
    heads = groups.where("terms > 0").select(
        "lang", "source", F.lit(None).cast("string").alias("term"), F.col("zero").alias("share"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
    )
    ship_package(spark)
    added = entries.unionByName(heads).groupBy("lang", "block").applyInPandas(_block_distances, "lang string, source string, peer string, added long")
    added = added.groupBy("lang", F.least("source", "peer").alias("a"), F.greatest("source", "peer").alias("b")).agg(F.sum("added").alias("added"))

    one, two = (groups.select("lang", F.col("source").alias(s), F.col("zero").alias(f"zero_{s}"), F.col("terms").alias(f"terms_{s}")) for s in "ab")
    pairs = one.join(two, "lang").where("a < b").join(added, ["lang", "a", "b"], "left")
    value = F.expr("coalesce(terms_a * ((zero_a - zero_b) * (zero_a - zero_b) div (zero_a + zero_b)) + added, 0)")
    pairs = pairs.select("lang", value.alias("value"), F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item")))).alias("of"))
    pairs = pairs.select("lang", "of.source", F.lit("pair").alias("part"), "of.item", "value")

    own = shares.where("share > lang_share").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        F.expr("(share - lang_share) * (share - lang_share) div (share + lang_share)").alias("value"),
    )
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(ranked).alias("rank")
    return pairs.select("*", rank).unionByName(own.select("*", rank).where(F.col("rank") <= top_terms))
