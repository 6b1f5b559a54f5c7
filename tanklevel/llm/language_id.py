"""Language of texts by the pieces that its words can be made of.

Every language has a probability for each piece of a fixed public vocabulary.  A word is
as likely as all its segmentations into pieces together; a forward pass sums them.  The
text's language is the one under which its words are likeliest.

The probabilities are learnt by expectation-maximisation from the words of a sample of
labelled texts, :data:`SAMPLE_TEXTS` a language or so.  Predictions look at the text only,
and at all of it.

Words are runs of letters, lower-cased.  The probability of a long one is too small for a
number, so those over :data:`PLAIN_LETTERS` letters are summed as logarithms; nothing is
learnt from them.  A text
that is null or has no letter is ``und`` with score 0, and so is every text if there were
no labelled ones.  Rows are judged one by one, so repeated rows get the same result.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections.abc import Iterator
from itertools import batched, chain
from typing import NamedTuple

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tanklevel.llm.shipping import ship_package

VOCABULARY_FILE = "piece_bpe_32k.model"
SAMPLE_TEXTS = 500
LEARNING_ROUNDS = 3
UNKNOWN_LANGUAGE = "und"

LETTERS = regex.compile(r"\p{L}+")
PLAIN_LETTERS = 32
WORD_START = "▁"
#: Stands for letters that the vocabulary lacks.
UNKNOWN_LETTER = "?"
#: Added to every expected count, so that no piece is impossible.
PRIOR_COUNT = 0.01
#: Words whose likelihoods one task remembers, and texts that are scored together.
MAX_WORDS = 500_000
TEXTS_AT_ONCE = 256


def letter_pieces(vocabulary_path: str | None = None) -> list[str]:
    """Lower-case pieces of letters, with or without the mark of a word's start.

    ``vocabulary_path`` defaults to ``piece_bpe_32k.model`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    vocabulary = SentencePieceProcessor(model_file=path)
    pieces = (vocabulary.id_to_piece(i) for i in range(vocabulary.get_piece_size()))
    plain = {p for p in pieces if regex.fullmatch(rf"{WORD_START}?\p{{L}}*", p) and p == p.lower() and p}
    return sorted(plain | {WORD_START, UNKNOWN_LETTER})


class Lattice:
    """All pieces found in some words, as steps from one place in a word to a later one."""

    def __init__(self, words: list[str], finder: ahocorasick.Automaton, lengths: np.ndarray):
        marked = [WORD_START + "".join([c if c in finder else UNKNOWN_LETTER for c in word]) for word in words]
        size = np.array([len(word) + 1 for word in marked])
        self.last = np.cumsum(size) - 1
        self.first = self.last - size + 1
        found = np.fromiter(chain.from_iterable(finder.iter("\n".join(marked))), np.int64).reshape(-1, 2)
        end, piece = found[:, 0] + 1, found[:, 1]
        word = np.searchsorted(self.last, end)
        depth = end - self.first[word]
        order = np.argsort(depth, kind="stable")
        self.end, self.piece, self.word = end[order], piece[order], word[order]
        self.start = self.end - lengths[self.piece]
        self.levels = np.flatnonzero(np.diff(depth[order], prepend=0)).tolist() + [len(order)]

    def forward(self, likely: np.ndarray) -> np.ndarray:
        """For every place, by language, the summed probability of all ways from the word's start to it."""
        reach = np.zeros((self.last[-1] + 1, likely.shape[1]))
        reach[self.first] = 1
        for a, b in zip(self.levels, self.levels[1:]):
            ways = reach[self.start[a:b]] * likely[self.piece[a:b]]
            new = np.flatnonzero(np.diff(self.end[a:b], prepend=-1))
            reach[self.end[a:b][new]] = np.add.reduceat(ways, new)
        return reach

    def forward_logs(self, logs: np.ndarray) -> np.ndarray:
        """As :meth:`forward`, from and to logarithms."""
        reach = np.full((self.last[-1] + 1, logs.shape[1]), -np.inf)
        reach[self.first] = 0
        for a, b in zip(self.levels, self.levels[1:]):
            ways = reach[self.start[a:b]] + logs[self.piece[a:b]]
            new = np.flatnonzero(np.diff(self.end[a:b], prepend=-1))
            reach[self.end[a:b][new]] = np.logaddexp.reduceat(ways, new)
        return reach

    def expected(self, likely: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each piece is used, by language, if word i was seen ``counts[i]`` times."""
        reach = self.forward(likely)
        rest = np.zeros_like(reach)
        rest[self.last] = counts / reach[self.last]
        used = np.zeros_like(likely)
        for a, b in reversed(list(zip(self.levels, self.levels[1:]))):
            onward = rest[self.end[a:b]] * likely[self.piece[a:b]]
            np.add.at(used, self.piece[a:b], onward * reach[self.start[a:b]])
            np.add.at(rest, self.start[a:b], onward)
        return used


class LanguageModel(NamedTuple):
    languages: list[str]
    shares: np.ndarray  # of the labelled texts
    pieces: list[str]
    likely: np.ndarray  # probability of each piece by language

    def finder(self) -> tuple[ahocorasick.Automaton, np.ndarray]:
        finder = ahocorasick.Automaton()
        for i, piece in enumerate(self.pieces):
            finder.add_word(piece, i)
        finder.make_automaton()
        return finder, np.array([len(piece) for piece in self.pieces])


def learn_languages(labelled: DataFrame, vocabulary_path: str | None = None, text_col: str = "text", lang_col: str = "lang",
                    sample_texts: int = SAMPLE_TEXTS) -> LanguageModel:
    """Piece probabilities of every language in ``lang_col``, from about ``sample_texts`` texts of each."""
    ship_package(labelled.sparkSession)
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null")
    texts = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    languages = sorted(texts)
    pieces = letter_pieces(vocabulary_path)
    likely = np.full((len(pieces), len(languages)), 1 / len(pieces))
    model = LanguageModel(languages, np.array([texts[x] for x in languages]) / max(sum(texts.values()), 1), pieces, likely)
    if not languages:
        return model

    sample = rows.sampleBy("lang", {x: min(1.0, sample_texts / n) for x, n in texts.items()}, seed=1)
    word = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(LETTERS.pattern), F.lit(0))).alias("word")
    counts = F.array(*[F.count_if(F.col("lang") == x) for x in languages])
    words = sample.select("lang", word).where(F.length("word") <= PLAIN_LETTERS).groupBy("word").agg(counts.alias("counts")).persist()
    try:
        for _ in range(LEARNING_ROUNDS):
            used = {row["cell"]: row["used"] for row in _expected_uses(words, model).collect()}
            likely = np.full(likely.size, PRIOR_COUNT)
            likely[list(used)] += list(used.values())
            likely = likely.reshape(len(pieces), -1)
            model = model._replace(likely=likely / likely.sum(axis=0))
    finally:
        words.unpersist()
    return model


def _expected_uses(words: DataFrame, model: LanguageModel) -> DataFrame:
    """(cell, used) for every piece and language; a cell is piece * languages + language."""
    shared = words.sparkSession.sparkContext.broadcast(model)

    def uses(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder, lengths = shared.value.finder()
        for batch in batches:
            if len(batch):
                lattice = Lattice(batch["word"].tolist(), finder, lengths)
                used = lattice.expected(shared.value.likely, np.stack(batch["counts"])).ravel()
                yield pd.DataFrame({"cell": np.flatnonzero(used), "used": used[used != 0]})

    return words.mapInPandas(uses, "cell long, used double").groupBy("cell").agg(F.sum("used").alias("used"))


class _Scorer:
    """Likelihoods of texts, with those of the words seen so far."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.finder, self.lengths = model.finder()
        self.known: dict[str, int] = {}
        self.logs = np.zeros((0, len(model.languages)))

    def score_all(self, texts: list[str | None]) -> Iterator[tuple[str, float]]:
        split = [LETTERS.findall(text.lower()) if text else [] for text in texts]
        if len(self.known) > MAX_WORDS:
            self.known, self.logs = {}, self.logs[:0]
        unseen = sorted(set().union(*split).difference(self.known), key=len)
        short = bisect_right(unseen, PLAIN_LETTERS, key=len)
        for new in filter(None, (unseen[:short], unseen[short:])):
            lattice = Lattice(new, self.finder, self.lengths)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            plain = len(new[-1]) <= PLAIN_LETTERS
            logs = np.log(lattice.forward(self.model.likely)) if plain else lattice.forward_logs(np.log(self.model.likely))
            self.logs = np.concatenate([self.logs, logs[lattice.last]])
        for words in split:
            if not words or not self.model.languages:
                yield UNKNOWN_LANGUAGE, 0.0
                continue
            total = self.logs[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))].sum(axis=0)
            total += np.log(self.model.shares)
            best = int(total.argmax())
            yield self.model.languages[best], float(1 / np.exp(total - total[best]).sum())


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, ``lang_pred`` and ``score``, the probability of that language among the learnt ones."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = _Scorer(shared.value)
        for batch in batches:
            found = [x for texts in batched(batch["_text"], TEXTS_AT_ONCE) for x in scorer.score_all(list(texts))]
            yield pd.DataFrame({id_col: batch["_id"], "lang_pred": [x[0] for x in found], "score": [x[1] for x in found]})

    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    return texts.mapInPandas(predict, f"`{id_col}` {texts.schema['_id'].dataType.simpleString()}, lang_pred string, score double")
