"""Prefix trie of conversations: which openings they share, and what storing each once would save.

A node is a distinct sequence of first turns.  The trie is built like a burst trie:

1. Every conversation becomes its path, one cell per turn: a fingerprint of role and text,
   and the text's length.  Texts go no further.
2. Under a head, at first the root, conversations lie in containers by their next turn.  A
   container with more than ``container_size`` conversations bursts: the turns that all of
   it share become a chain, the chain's end becomes a head, and the next turn splits the
   rest into new containers.  This goes on until no container is too large.
3. Each container is sorted by path and swept into nodes in one pass, which holds only
   the path it is on.  Then heads are folded up, the deepest first: the containers below
   one are summed, and it goes into the container that burst as a single entry.

So a crowd of copies or a common opening costs one burst, whatever its length, and no task
sees more than a container.  Ids of conversations that end at a head are joined in pieces.

Null turns come first; turns with equal numbers follow their fingerprints.  Null roles and
texts count as empty, repeated rows as turns of their own; rows without a conversation id
are left out.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tanklevel.llm.shipping import ship_package
from tanklevel.settings import run_dir

CONTAINER_SIZE = 1000
#: Bytes of one cell: 16 of the fingerprint, 4 of the text's length.
CELL = 20
#: Ids joined into one piece before a crowd's ids are hashed.
PIECE_IDS = 10_000
#: Nodes that a task passes on at once.
NODES_AT_ONCE = 20_000

ENTRY = "head string, depth int, path binary, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
NODE = "head string, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
NO_ENDS = hashlib.sha256().hexdigest()


def conversation_paths(turns: DataFrame, conversations: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """(conv_id, path) of every conversation of ``conversations``; one without turns has an empty path."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    size = F.octet_length(text)
    cell = F.concat(F.md5(F.concat_ws(":", F.octet_length(role).cast("string"), role, text)), F.lpad(F.hex(size), 8, "0"))
    cells = turns.select(F.col(id_col).cast("long").alias("conv_id"), F.struct(F.col(turn_col).alias("turn"), cell.alias("cell")).alias("at"))
    joined = F.unhex(F.array_join(F.transform(F.array_sort(F.collect_list("at")), lambda x: x["cell"]), ""))
    told = cells.where("conv_id IS NOT NULL").groupBy("conv_id").agg(joined.alias("path"))
    ids = conversations.select(F.col(id_col).cast("long").alias("conv_id")).where("conv_id IS NOT NULL").distinct()
    return ids.join(told, "conv_id", "left").select("conv_id", F.coalesce("path", F.lit(b"")).alias("path"))


class _Node:
    def __init__(self, depth: int) -> None:
        self.depth, self.least, self.convs, self.children, self.leaves, self.saved = depth, None, 0, 0, 0, 0
        self.ends, self.below = None, []

    def add(self, least: int, convs: int, children: int, leaves: int, saved: int) -> None:
        self.least = least if self.least is None else min(self.least, least)
        self.convs += convs
        self.children += children
        self.leaves += leaves
        self.saved += saved

    def row(self, parent: int | None, head: str | None) -> tuple:
        ends = self.ends if isinstance(self.ends, str) else self.ends.hexdigest() if self.ends else NO_ENDS
        return head, self.least, self.depth, parent, self.convs, self.children, self.leaves, self.saved, ends


def _shared_cells(a: bytes, b: bytes) -> int:
    most = min(len(a), len(b)) // CELL
    return next((i for i in range(most) if a[i * CELL : (i + 1) * CELL] != b[i * CELL : (i + 1) * CELL]), most)


def sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Nodes of containers whose entries come sorted by path; a container's top node carries its head."""
    path, head, open_nodes, done = b"", "", [], []

    def close() -> None:
        node = open_nodes.pop()
        node.leaves = node.leaves or 1
        node.saved += (node.convs - 1) * int.from_bytes(path[node.depth * CELL - 4 : node.depth * CELL], "big")
        done.extend(child.row(node.least, None) for child in node.below)
        node.below = []
        if open_nodes:
            open_nodes[-1].add(node.least, node.convs, 1, node.leaves, node.saved)
            open_nodes[-1].below.append(node)
        else:
            done.append(node.row(None, head))

    for batch in batches:
        for entry in batch.itertuples(index=False):
            shared = _shared_cells(path, entry.path)
            while open_nodes and open_nodes[-1].depth > shared:
                close()
            path, head = bytes(entry.path), entry.head
            top = open_nodes[-1].depth if open_nodes else entry.depth
            open_nodes.extend(_Node(depth) for depth in range(top + 1, len(path) // CELL + 1))
            last = open_nodes[-1]
            last.add(entry.conv_id, entry.n_convs, entry.n_children, entry.n_leaves, entry.saved_tokens)
            if entry.ends_sha256:
                last.ends = entry.ends_sha256
            elif last.ends is None:
                last.ends = hashlib.sha256(str(entry.conv_id).encode())
            else:
                last.ends.update(b",%d" % entry.conv_id)
            if len(done) >= NODES_AT_ONCE:
                yield pd.DataFrame(done, columns=NODE_COLUMNS)
                done.clear()
    while open_nodes:
        close()
    yield pd.DataFrame(done, columns=NODE_COLUMNS)


NODE_COLUMNS = [column.split()[0] for column in NODE.split(", ")]


def _joined_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for head, ids in batch.groupby("head", sort=False)["conv_id"]:
            pieces = [ids.iloc[at : at + PIECE_IDS] for at in range(0, len(ids), PIECE_IDS)]
            yield pd.DataFrame({"head": head, "first": [p.iloc[0] for p in pieces], "ids": [",".join(map(str, p)) for p in pieces]})


def _hashed_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    head, digest = None, None
    for batch in batches:
        for piece in batch.itertuples(index=False):
            if piece.head == head:
                digest.update(b"," + piece.ids.encode())
                continue
            if digest:
                yield pd.DataFrame({"head": [head], "ends_sha256": [digest.hexdigest()]})
            head, digest = piece.head, hashlib.sha256(piece.ids.encode())
    if digest:
        yield pd.DataFrame({"head": [head], "ends_sha256": [digest.hexdigest()]})


def _ends_of_heads(ended: DataFrame) -> DataFrame:
    """(head, ends_sha256): the ids of each head in ascending order, joined in parallel and hashed piece by piece."""
    pieces = ended.repartitionByRange("head", "conv_id").sortWithinPartitions("head", "conv_id")
    pieces = pieces.mapInPandas(_joined_ids, "head string, first long, ids string")
    return pieces.repartition("head").sortWithinPartitions("head", "first").mapInPandas(_hashed_ids, "head string, ends_sha256 string")


def _burst(below: DataFrame, container_size: int) -> DataFrame:
    """Containers that are too large: (box, head, depth, path), the path being what all of a container share."""
    crowded = below.groupBy("box").count().where(F.col("count") > container_size).select("box")
    ranges = below.join(crowded, "box").groupBy("box").agg(
        F.min("head").alias("head"), F.min("depth").alias("depth"), F.min("path").alias("low"), F.max("path").alias("high")
    )
    # Every path of a container lies between its least and its greatest, so what these share, all do.
    differs = F.expr(f"transform(sequence(0, length(low) div {CELL}), i -> substring(low, i * {CELL} + 1, {CELL}) != substring(high, i * {CELL} + 1, {CELL}) OR i = length(low) div {CELL})")
    return ranges.withColumn("shared", F.array_position(differs, True) - 1).selectExpr("box", "head", "depth", f"substring(low, 1, cast(shared * {CELL} AS int)) AS path")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text", container_size: int = CONTAINER_SIZE) -> DataFrame:
    """One row per node of the trie.

    ``conv_id`` is the least conversation that starts with the node's turns, ``parent_conv_id``
    that of its parent, ``saved_tokens`` the bytes that storing each text below it once would
    save.  ``conversations`` lists all ids, where some may have no turns.
    """
    spark = turns.sparkSession
    ship_package(spark)
    folder = run_dir(spark, "trie")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    paths = stored(conversation_paths(turns, turns if conversations is None else conversations, id_col, turn_col, role_col, text_col), "paths")
    rows = paths.select("conv_id", "path", F.lit("").alias("head"), F.lit(0).alias("depth"))
    levels = []
    while True:
        ended = rows.where(f"length(path) = depth * {CELL}").select("head", "conv_id")
        below = rows.where(f"length(path) > depth * {CELL}").withColumn("box", F.expr(f"md5(substring(path, 1, (depth + 1) * {CELL}))"))
        burst = stored(_burst(below, container_size), f"burst-{len(levels)}")
        levels.append((ended, below.join(burst.select("box"), "box", "left_anti"), burst))
        if burst.isEmpty():
            break
        split = burst.select("box", F.expr(f"cast(length(path) div {CELL} AS int)").alias("shared"))
        rows = below.drop("head", "depth").join(split, "box").select("conv_id", "path", F.col("box").alias("head"), F.col("shared").alias("depth"))
        rows = stored(rows, f"rows-{len(levels)}")

    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    one = [F.lit(n).cast("long").alias(c) for c, n in zip(sums, (1, 0, 0, 0), strict=True)]
    found, heads = [], None
    for at, (ended, settled, burst) in reversed(list(enumerate(levels))):
        entries = settled.select("head", "depth", "path", "conv_id", *one, F.lit(None).cast("string").alias("ends_sha256"), "box")
        if heads is not None:
            folded = heads.select(F.col("head").alias("box"), "conv_id", *sums, "ends_sha256")
            entries = entries.unionByName(burst.join(folded, "box"))
        dealt = entries.repartition("box").sortWithinPartitions("path", "conv_id").drop("box")
        nodes = stored(dealt.mapInPandas(sweep, NODE), f"nodes-{at}")
        tops = nodes.where("head IS NOT NULL")
        parts = tops.select("head", "conv_id", "n_convs", F.lit(1).cast("long").alias("n_children"), "n_leaves", "saved_tokens")
        parts = parts.unionByName(ended.select("head", "conv_id", *one))
        heads = parts.groupBy("head").agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in sums])
        heads = stored(heads.join(_ends_of_heads(ended), "head", "left").fillna(NO_ENDS, ["ends_sha256"]), f"heads-{at}")
        parents = heads.select("head", F.col("conv_id").alias("parent"))
        # The root is one row; lower heads are as many as there were bursts.
        parents = F.broadcast(parents) if at == 0 else parents
        tops = tops.join(parents, "head").withColumn("parent_conv_id", F.col("parent")).drop("parent")
        found += [nodes.where("head IS NULL"), tops.select(*nodes.columns)]
    root = heads.select(F.lit("").alias("head"), "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"),
                        "n_convs", "n_children", F.greatest("n_leaves", F.lit(1)).alias("n_leaves"), "saved_tokens", "ends_sha256")
    for rows in found:
        root = root.unionByName(rows)
    return root.drop("head")
