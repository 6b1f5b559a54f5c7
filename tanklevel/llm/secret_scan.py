"""Secrets in texts: known key forms, and values too costly to guess where a credential stands.

Keys of known forms are found by pattern.  Any other value behind words like
``password =`` is judged by how many guesses an attacker needs: the cheapest way to cut
it into common words, dates, repeated characters, keyboard walks and spans tried by
brute force, found by dynamic programming.  Placeholders and dictionary phrases are
cheap and stay; the rest is a secret.

Null texts count as empty and have no spans.  Texts are read whole.  Rows are judged one
by one, so repeated rows get the same result and an empty table gives an empty one.
Positions count code points; ends are exclusive.
"""

from __future__ import annotations

import hashlib
import json
import math
import os
import re
from collections.abc import Iterator, Mapping
from itertools import combinations
from pathlib import Path
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tanklevel.llm.shipping import ship_package

WORDS_FILE = "word_bpe_49k.json"
#: Values that take at least 10 to this power guesses are secrets.
SECRET_GUESSES = 10.0

KINDS = ("assign", "access", "hex", "guess")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
LEAST_LENGTH = {"assign": 12, "access": 18, "hex": 16}
#: Where a credential stands: its quoted value, or all up to white space.
CREDENTIAL = re.compile(
    r"""(?:password|passwd|passphrase|pwd|secret|token|api_?key|credential)s?["']?\x20*[:=]\x20*(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']+))""",
    re.I | re.A,
)
CREDENTIAL_WORDS = (b"pass", b"pwd", b"secret", b"token", b"apikey", b"api_key", b"credential")

#: Neighbours on a keyboard, and the alphabet.
WALKS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
WALK_STEPS = frozenset(pair for row in WALKS for way in (row, row[::-1]) for pair in zip(way, way[1:]))
DATE = re.compile(r"(?:19|20)\d\d(?:([-/.]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01]))?|(?:0[1-9]|[12]\d|3[01])([-/.]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d")
YEARS = 120
LONGEST_WORD = 20

_HEX_DIGITS = bytes(120 if chr(i) in "0123456789abcdef" else 32 for i in range(256))


class Span(NamedTuple):
    start: int
    kind: int
    end: int
    value: int  # where the secret itself begins


#: Stands for a value that is filled in elsewhere: <...>, ${...}, {{...}}, %(...), $NAME.
PLACEHOLDER = re.compile(r"<.*>?|\$\{?[A-Za-z_(].*|\{\{.*|%\(.*")
SEPARATORS = "-_. "


def _alphabet(character: str) -> int:
    if character.isdigit():
        return 10
    if character in SEPARATORS:
        return len(SEPARATORS)
    return 26 if character.isascii() and character.isalpha() else 33 if character.isascii() else 100


def _joint_alphabets(value: str) -> list[tuple[frozenset[int], float]]:
    """Every choice of the alphabets in ``value``, with the logarithm of its characters."""
    own = sorted({_alphabet(c) for c in value})
    choices = (c for n in range(1, len(own) + 1) for c in combinations(own, n))
    return [(frozenset(choice), math.log10(sum(choice))) for choice in choices]


def guess_cost(value: str, ranks: Mapping[str, int]) -> float:
    """Decimal logarithm of the guesses that the cheapest segmentation of ``value`` takes.

    ``ranks`` are places of lower-case words in a list by frequency, from 1.  Each
    segment other than brute force doubles the guesses.  A span tried by brute force costs
    the joint alphabet of all its characters for each of them.
    """
    low = value.lower()
    if len(low) != len(value):
        low = value
    dates = {}
    for match in (m for i in range(len(value)) if (m := DATE.match(value, i))):
        years_only = match.end() - match.start() == 4
        dates.setdefault(match.end(), []).append((match.start(), math.log10(YEARS * (1 if years_only else 365))))
    cost = [0.0]
    known = 0.0  # cost up to here where no brute force comes last
    alphabets = _joint_alphabets(value)
    brute = [math.inf] * len(alphabets)
    repeat = walk = 0  # where the runs that reach this character began
    for end in range(1, len(value) + 1):
        i = end - 1
        own, best = _alphabet(value[i]), math.inf
        brute = [min(before, known) + each if own in joint else math.inf for before, (joint, each) in zip(brute, alphabets)]
        if i and value[i] != value[i - 1]:
            repeat = i
        if i and (low[i - 1], low[i]) not in WALK_STEPS:
            walk = i
        if end - repeat >= 3:
            best = min(best, cost[repeat] + math.log10(2 * _alphabet(value[i]) * (end - repeat)))
        if end - walk >= 3:
            best = min(best, cost[walk] + math.log10(2 * 94 * (end - walk)))
        for start, guesses in dates.get(end, ()):
            best = min(best, cost[start] + math.log10(2) + guesses)
        for start in range(max(0, end - LONGEST_WORD), end - 2):
            if rank := ranks.get(low[start:end]):
                capitals = 1 if value[start:end] == low[start:end] else 2
                best = min(best, cost[start] + math.log10(2 * rank * capitals))
        known = best
        cost.append(min(known, *brute))
    return cost[-1]


def find_secrets(text: str, ranks: Mapping[str, int]) -> list[Span]:
    """All spans by start, then kind.  Guessed ones never overlap those of known forms."""
    raw = text.encode("utf-8", "surrogatepass")
    low, spans = raw.lower(), []
    credentials = any(word in low for word in CREDENTIAL_WORDS)
    if credentials:
        spans += [Span(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if m.end() - m.start(2) >= LEAST_LENGTH["assign"]]
    if b"AKIA" in raw:
        spans += [Span(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text) if m.end() - m.start() >= LEAST_LENGTH["access"]]
    if b"x" * LEAST_LENGTH["hex"] in raw.translate(_HEX_DIGITS):
        spans += [Span(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text) if m.end() - m.start() >= LEAST_LENGTH["hex"]]
    if credentials:
        taken = sorted((s.value, s.end) for s in spans)
        for match in CREDENTIAL.finditer(text):
            start, end = match.span(match.lastindex)
            while taken and taken[0][1] <= start:
                taken.pop(0)
            free = not taken or taken[0][0] >= end
            if free and not PLACEHOLDER.fullmatch(text, start, end) and guess_cost(text[start:end], ranks) >= SECRET_GUESSES:
                spans.append(Span(start, 3, end, start))
    return sorted(spans)


def word_ranks(words_path: str | None = None) -> dict[str, int]:
    """Whole words of a public vocabulary, which lists them by frequency.

    ``words_path`` defaults to ``word_bpe_49k.json`` in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    path = words_path or os.path.join(os.environ["TOKENIZER_DIR"], WORDS_FILE)
    vocabulary = json.loads(Path(path).read_text())["model"]["vocab"]
    words = [t[:-4] for t in sorted(vocabulary, key=vocabulary.get) if t.endswith("</w>") and len(t) > 6 and t[:-4].isalpha()]
    return {word: rank for rank, word in enumerate(words, 1)}


def _broadcast_ranks(spark: SparkSession, words_path: str | None):
    ship_package(spark)
    return spark.sparkContext.broadcast(word_ranks(words_path))


def secret_report(docs: DataFrame, words_path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256``, ``spans``.

    ``spans`` lists every span as kind:start:end; ``base_sha256`` is the digest of that
    list without the guessed ones.
    """
    ranks = _broadcast_ranks(docs.sparkSession, words_path)

    def joined(spans: list[Span]) -> str:
        return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in spans)

    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text in zip(batch["_id"], batch["_text"], strict=True):
                spans = find_secrets(text, ranks.value)
                base = [s for s in spans if s.kind < 3]
                counts = [sum(s.kind == kind for s in base) for kind in range(3)]
                rows.append((key, *counts, hashlib.sha256(joined(base).encode()).hexdigest(), joined(spans)))
            yield pd.DataFrame(rows, columns=[id_col, "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    texts = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    id_type = texts.schema["_id"].dataType.simpleString()
    return texts.mapInPandas(report, f"`{id_col}` {id_type}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def mask_secrets(docs: DataFrame, words_path: str | None = None, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in the texts replaced by ``mask``; null texts stay null."""
    ranks = _broadcast_ranks(docs.sparkSession, words_path)

    def masked(text: str | None) -> str | None:
        parts, at = [], 0
        for start, end in sorted((s.value, s.end) for s in find_secrets(text or "", ranks.value)):
            if start >= at:
                parts += [text[at:start], mask]
            at = max(at, end)
        return "".join([*parts, text[at:]]) if parts else text

    @F.pandas_udf("string")
    def without_secrets(texts: pd.Series) -> pd.Series:
        return texts.map(masked, na_action="ignore")

    column: Column = without_secrets(F.col(text_col))
    return docs.withColumn(text_col, column)
