"""Near-duplicate documents by SimHash fingerprints at most two bits apart.

A 64-bit fingerprint is cut into two halves.  If two fingerprints differ in at most two
bits, one of the halves differs in at most one.  So each distinct fingerprint is indexed
under every half with every single bit left out, 64 keys in all, and fingerprints that
share a key are compared.

Keys with exactly two fingerprints, nearly all that are shared, give their pair at once.
Where near copies crowd one key, comparing all pairs would cost the square of the crowd.
There, each fingerprint is listed instead under itself and its 64 neighbours at one bit:
two fingerprints are at most two bits apart exactly if they share a neighbour, and no
more than 65 can.  Linking all under a neighbour to the first one keeps every component.

Null and blank texts have fingerprint zero and are linked like any other.  Rows that
share an id are one document.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tanklevel.llm.components import connected_components
from tanklevel.llm.shipping import ship_package
from tanklevel.settings import work_dir

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
#: Shingles counted at once; bounds the memory that a long text takes.
COUNTED_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of a UTF-8 text over its word shingles, ASCII case ignored.

    A bit is set if more than half of the shingles' XXH64 hashes have it.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    spans = list(zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(spans), COUNTED_AT_ONCE):
        hashes = np.array([xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans[at : at + COUNTED_AT_ONCE]], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(spans)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fingerprint) of every document, the fingerprint as a signed long."""
    ship_package(docs.sparkSession)

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({id_col: batch["_id"], "fingerprint": [fingerprint(bytes(t), shingle_words) for t in batch["_text"]]})

    texts = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("_text"))
    return texts.mapInPandas(hashed, f"`{id_col}` {texts.schema['_id'].dataType.simpleString()}, fingerprint long")


def near_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values at most two bits apart."""
    one = F.lit(1).cast("long")

    def key(fp: Column, bit: Column) -> Column:
        half = F.when(bit < 32, fp.bitwiseAND(0xFFFFFFFF)).otherwise(F.shiftrightunsigned(fp, 32))
        left_out = half.bitwiseAND(F.bitwise_not(F.expr("shiftleft(1L, bit % 32)")))
        return F.shiftleft(bit.cast("long"), 32).bitwiseOR(left_out)

    indexed = prints.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit")).select(
        key(F.col("fingerprint"), F.col("bit")).alias("key"), "fingerprint"
    )
    shared = (
        indexed.groupBy("key")
        .agg(F.count("*").alias("n"), F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b"))
        .where("n > 1")
        .checkpoint()
    )
    pairs = shared.where((F.col("n") == 2) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS)).select("a", "b")
    crowded = indexed.join(shared.where("n > 2").select("key"), "key", "left_semi").select("fingerprint").distinct()
    flips = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.call_function("shiftleft", one, i))
    near = F.concat(F.array(F.lit(0).cast("long")), flips)
    neighbours = crowded.select("fingerprint", F.explode(near).alias("flip")).select(
        F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("neighbour"), "fingerprint"
    )
    stars = (
        neighbours.groupBy("neighbour")
        .agg(F.array_sort(F.collect_list("fingerprint")).alias("near"))
        .where(F.size("near") > 1)
        .select(F.col("near")[0].alias("a"), F.explode(F.slice("near", 2, 64)).alias("b"))
    )
    return pairs.unionByName(stars).distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Per document: id, ``fingerprint`` (16 hex digits), ``component_id`` (the least id in its group)."""
    work_dir(docs.sparkSession)
    own = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    first = own.groupBy("fingerprint").agg(F.min(id_col).alias("first")).checkpoint()
    links = near_links(first.select("fingerprint"))
    a, b = (first.select(F.col("fingerprint").alias(x), F.col("first").alias(f"first_{x}")) for x in "ab")
    links = links.join(a, "a").join(b, "b").select(F.col("first_a").alias("a"), F.col("first_b").alias("b"))
    components = connected_components(links)
    named = first.join(components, F.col("first") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id")
    )
    return own.join(named, "fingerprint").select(
        id_col, F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The document with the least id of each group, with the columns it came with."""
    groups = near_duplicate_groups(docs, id_col, text_col)
    first = groups.where(F.col(id_col).eqNullSafe(F.col("component_id"))).select(F.col(id_col).alias("first_id"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("own_id"))
    return rows.join(first, F.col("own_id").eqNullSafe(F.col("first_id")), "left_semi").select("row.*")
