"""Order of training in which every source keeps its target share throughout.

Each source is cut into blocks of about equally many characters.  Time runs in slots of
one block.  A source with weight w should have had w*t blocks by time t, which gives its
k-th block a release time floor(k/w) and a deadline ceil((k+1)/w).  Serving the released
block with the earliest deadline in each slot meets every deadline, so no source is ever
a block or more away from its share (proportionate fairness).

Weights are multiples of one slot in a period, so the schedule of one period, made on the
driver from the weights alone, places every block of any amount of data.  Nothing is
dropped or repeated: when a source is used up its slots stay empty, and the others go on
in their own proportions.

A null source is a source of its own.  Null and empty texts take no room but keep their
row.  Repeated rows are documents of their own.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tanklevel.llm.running import running_total

BLOCK_CHARS = 65_536
PERIOD_SLOTS = 1_000


def slots_of_period(weights: Mapping[str | None, float], slots: int = PERIOD_SLOTS) -> dict[str | None, list[int]]:
    """Slots of one period that each source gets, by earliest deadline first.

    Every source gets at least one; the period is longer where there are many sources.
    """
    slots = max(slots, 10 * len(weights))
    total = sum(weights.values())
    shares = {source: max(1.0, slots * weight / total) for source, weight in weights.items()}
    blocks = {source: int(share) for source, share in shares.items()}
    by_rest = sorted(shares, key=lambda s: (blocks[s] - shares[s], str(s)))
    spare = slots - sum(blocks.values())
    for source in by_rest[: max(spare, 0)]:
        blocks[source] += 1
    while (over := sum(blocks.values()) - slots) > 0:  # the least shares were rounded up
        largest = max(blocks, key=lambda s: blocks[s])
        blocks[largest] -= min(over, blocks[largest] - 1)
    given: dict[str | None, list[int]] = {source: [] for source in blocks}
    for slot in range(slots):
        due = [
            (-(-(len(given[s]) + 1) * slots // n), str(s), s)
            for s, n in blocks.items()
            if len(given[s]) * slots // n <= slot and len(given[s]) < n
        ]
        given[min(due, key=lambda x: x[:2])[2]].append(slot)
    return given


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | None = None, id_col: str = "doc_id",
                source_col: str = "source", text_col: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Training order of all documents: id, source, target_share, block, slot, place.

    Documents go by ``slot``, then by ``place``, the characters before them in their
    block, then by id.  Within a source the order is random but fixed.  Without
    ``weights`` a source weighs the square root of its characters, which lifts small
    sources; one that ``weights`` leaves out gets the least weight given.
    """
    spark = docs.sparkSession
    slim = docs.select(
        F.col(id_col), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.length(text_col), F.lit(0)).cast("long").alias("_chars"),
    )
    totals = slim.groupBy("source").agg(F.count("*"), F.sum("_chars")).collect()
    if weights is None:
        weights = {source: max(chars, 1) ** 0.5 for source, _, chars in totals}
    least = min((w for w in weights.values() if w > 0), default=1.0)
    period = slots_of_period({source: max(weights.get(source, least), 0.0) for source, _, _ in totals}) if totals else {}
    length = sum(map(len, period.values()))
    schedule = spark.createDataFrame([(s, slots) for s, slots in period.items()], "_source string, _slots array<int>")
    slim = slim.withColumn("_order", F.xxhash64(id_col))
    placed = running_total(slim, "source", "_chars", ["_order", id_col, "_chars"], max((n for _, n, _ in totals), default=0), "_before")
    block = F.floor(F.col("_before") / block_chars)
    n = F.size("_slots")
    return placed.join(F.broadcast(schedule), F.col("source").eqNullSafe(F.col("_source"))).select(
        id_col,
        "source",
        (n / F.lit(max(length, 1))).alias("target_share"),
        block.alias("block"),
        (F.floor(block / n) * length + F.get("_slots", (block % n).cast("int"))).alias("slot"),
        (F.col("_before") % block_chars).alias("place"),
    )


def in_training_order(docs: DataFrame, weights: Mapping[str | None, float] | None = None, id_col: str = "doc_id",
                      source_col: str = "source", text_col: str = "text") -> DataFrame:
    """All documents with their own columns, range-partitioned and sorted by training order.

    Rows that share an id must be copies; each is returned once.
    """
    order = mix_sources(docs, weights, id_col, source_col, text_col).dropDuplicates([id_col])
    order = order.select(F.col(id_col).alias("id"), F.struct("slot", "place", id_col).alias("at"))
    return (
        docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("own_id"))
        .join(order, F.col("own_id").eqNullSafe(F.col("id")))
        .repartitionByRange("at")
        .sortWithinPartitions("at")
        .select("row.*")
    )
