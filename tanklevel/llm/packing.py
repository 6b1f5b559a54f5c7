"""Packing of tokenized documents into training sequences of a fixed length.

Shortest-pack-first over the length histogram: a document is cut into full sequences
and a rest; only the number of pieces of each length decides the packing.  Lengths are
placed longest first, each into the sequences with the fewest tokens so far, whole
groups of alike sequences at a time.  The result is a short list of placements, "the
pieces of this length with these ranks go to those sequences at this offset", by which
every piece finds its place from its length and rank.

Documents can also be packed in an order of training, the one in which they lie in their
files.  Stretches of that order are then packed one by one, so that a sequence only holds
documents that stand close together in it.

A null text counts as empty, and an empty one still has its end id.  Repeated rows are
documents of their own.  An empty table gives an empty result.  A long text becomes many
pieces, of which a task holds a number or two each.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tanklevel.llm.running import running_total
from tanklevel.llm.shipping import ship_package
from tanklevel.llm.tokenizing import word_tokenizer
from tanklevel.settings import work_dir

SEQUENCE_TOKENS = 4096
END_ID = 2
TOKENIZER_FILE = "word_bpe_49k.json"
#: Neighbours in the order of training that are packed together; longer stretches leave less padding.
STRETCH_DOCS = 1_000


def token_pieces(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID, keep: Sequence[str] = ()) -> DataFrame:
    """Pieces of at most ``capacity`` ids: id, start, length, ids_crc32, doc_tokens and the columns ``keep``.

    ``tokenizer_path`` is read where the job is started and travels with the tasks.
    """
    ship_package(docs.sparkSession)
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_text())
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = word_tokenizer(definition.value)
        for batch in batches:
            rows = []
            kept = [batch[c] for c in ["_id", *keep]]
            for ids, own in zip(tokenizer.encode_all(batch["_text"]), zip(*kept), strict=True):
                ids += end
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    piece = ids[4 * start : 4 * (start + capacity)]
                    rows.append((own[0], start, len(piece) // 4, zlib.crc32(piece), total, *own[1:]))
            yield pd.DataFrame(rows, columns=[id_col, "start", "length", "ids_crc32", "doc_tokens", *keep])

    texts = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"), *keep)
    id_type = texts.schema["_id"].dataType.simpleString()
    others = "".join(f", `{c}` {texts.schema[c].dataType.simpleString()}" for c in keep)
    return texts.mapInPandas(cut, f"`{id_col}` {id_type}, start long, length long, ids_crc32 long, doc_tokens long{others}")


def place_lengths(counts: Mapping[int, int], capacity: int) -> np.ndarray:
    """Placements for ``counts`` pieces of each length, by length and rank.

    One row for pieces of one length with consecutive ranks: length, first rank, first
    sequence, number of sequences, offset.  The pieces go to the sequences in turn, and
    the next layer begins where the last one ended.
    """
    placed: list[tuple[int, int, int, int, int]] = []
    unfilled: list[tuple[int, int, int]] = []  # tokens so far, first sequence, number of sequences
    sequences = 0
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            if unfilled and unfilled[0][0] + length <= capacity:
                used, first, n = heapq.heappop(unfilled)
            else:
                used, first, n = 0, sequences, -(-left // (capacity // length))
                sequences += n
            # These stay the shortest for as many layers.
            until = min(unfilled[0][0], capacity) if unfilled else capacity
            layers = max(1, min((until - used) // length, left // n))
            put = min(left, n * layers)
            placed.append((length, rank, first, n, used))
            if put < n:
                heapq.heappush(unfilled, (used, first + put, n - put))
                n = put
            if used + layers * length < capacity:
                heapq.heappush(unfilled, (used + layers * length, first, n))
            rank += put
            left -= put
    table = np.array(placed, np.int64).reshape(-1, 5)
    return table[np.lexsort((table[:, 1], table[:, 0]))]


def find_places(placements: np.ndarray, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of pieces by their length and their rank among those of that length."""
    lengths, first_rank, first, n, used = placements.T
    i = np.searchsorted((lengths << 44) + first_rank, (length << 44) + rank, "right") - 1
    layer, nth = np.divmod(rank - first_rank[i], n[i])
    return first[i] + nth, used[i] + layer * length


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``.  Needs integer ``length`` up to ``capacity``."""
    work_dir(pieces.sparkSession)
    pieces = pieces.checkpoint()
    counts = {row[0]: row[1] for row in pieces.groupBy("length").count().collect()}
    placements = pieces.sparkSession.sparkContext.broadcast(place_lengths(counts, capacity))
    order = [c for c in pieces.columns if c != "length"]
    ranked = running_total(pieces.withColumn("_one", F.lit(1)), "length", "_one", order, max(counts.values(), default=0), "_rank")

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sequence, offset = find_places(placements.value, batch["length"].to_numpy(), batch.pop("_rank").to_numpy())
            yield batch.assign(sequence_id=sequence, offset=offset)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return ranked.select(*pieces.columns, "_rank").mapInPandas(assign, f"{fields}, sequence_id long, offset long")


def _default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every token of every document, packed: one row per piece.

    ``tokenizer_path`` defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    return pack(token_pieces(docs, tokenizer_path or _default_tokenizer(), id_col, text_col, capacity), capacity)


def pack_in_training_order(docs: DataFrame, tokenizer_path: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                           capacity: int = SEQUENCE_TOKENS, stretch_docs: int = STRETCH_DOCS) -> DataFrame:
    """Like :func:`pack_documents`, with sequences numbered in the order in which the documents are stored.

    ``docs`` must be read from Parquet files, written in the order of training (see
    :func:`~tanklevel.llm.source_mixing.in_training_order`): file by file, row by row.
    A stretch never reaches over the end of a file.
    """
    work_dir(docs.sparkSession)
    at = F.col("_metadata.row_index")
    placed = docs.select(
        F.col(id_col), F.col(text_col), F.col("_metadata.file_name").alias("_file"),
        F.floor(at / stretch_docs).alias("_stretch"), at.alias("_at"),
    )
    pieces = token_pieces(placed, tokenizer_path or _default_tokenizer(), id_col, text_col, capacity, keep=["_file", "_stretch", "_at"])

    def pack_stretch(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["_at", "start"]).drop(columns="_at")
        length = rows["length"].to_numpy()
        rank = rows.groupby("length").cumcount().to_numpy()
        sequence, offset = find_places(place_lengths(Counter(length.tolist()), capacity), length, rank)
        middle = np.bincount(sequence, length * np.arange(len(rows))) / np.bincount(sequence, length)
        number = np.argsort(np.argsort(middle, kind="stable"))
        return rows.assign(sequence_id=number[sequence], offset=offset)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.drop("_at").schema.fields)
    packed = pieces.groupBy("_file", "_stretch").applyInPandas(pack_stretch, f"{fields}, sequence_id long, offset long").checkpoint()
    starts = _first_sequences(packed.groupBy("_file", "_stretch").agg((F.max("sequence_id") + 1).alias("n")))
    own = [c for c in pieces.columns if c not in ("_file", "_stretch", "_at")]
    return packed.join(starts, ["_file", "_stretch"]).select(*own, (F.col("sequence_id") + F.col("_first")).alias("sequence_id"), "offset")


def _first_sequences(sizes: DataFrame) -> DataFrame:
    """Number of the first sequence of every stretch, from their sizes ``n``.

    One task adds up the files, a row each; files are numbered by name, ``part-100000`` after ``part-99999``.
    """
    until_here = (Window.unboundedPreceding, -1)
    in_file = Window.partitionBy("_file").orderBy("_stretch").rowsBetween(*until_here)
    in_all = Window.partitionBy(F.lit(0)).orderBy(F.length("_file"), "_file").rowsBetween(*until_here)
    files = sizes.groupBy("_file").agg(F.sum("n").alias("n"))
    files = files.select("_file", F.coalesce(F.sum("n").over(in_all), F.lit(0)).alias("_before"))
    inside = sizes.select("_file", "_stretch", F.coalesce(F.sum("n").over(in_file), F.lit(0)).alias("_inside"))
    return inside.join(files, "_file").select("_file", "_stretch", (F.col("_before") + F.col("_inside")).alias("_first"))
