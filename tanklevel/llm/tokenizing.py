"""Exact token ids of whole texts, fast, from a tokenizer that never joins words.

The tokenizer must drop white space and mark the last token of each word in its
vocabulary (``</w>``).  Its ids for a text are then those of the parts between blanks,
one after another, so each worker encodes a part once and looks it up afterwards.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import batched
from string import punctuation

import numpy as np
from tokenizers import Tokenizer

#: Parts remembered by one worker.  Later ones are encoded wherever they occur.
MAX_PARTS = 600_000
#: Texts whose new parts are encoded together.
TEXTS_AT_ONCE = 256


class WordTokenizer:
    """Encodes texts to little-endian unsigned 32-bit ids, as bytes."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.stems: dict[str, bytes] = {}
        self.known: dict[str, bytes] = {}

    def encode_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        for some in batched(texts, TEXTS_AT_ONCE):
            split = [text.replace("\n", " ").split(" ") for text in some]
            known = self.known
            if new := set().union(*split).difference(known):
                if len(known) + len(new) > MAX_PARTS:
                    known = dict(known)
                known.update(self._learn(new))
            for parts in split:
                yield b"".join([known[part] for part in parts])

    def _learn(self, parts: set[str]) -> Iterator[tuple[str, bytes]]:
        """Most new parts are a known word with capitals or before punctuation."""
        pairs = {}
        for part in parts:
            stem = part.rstrip(punctuation)
            # The tokenizer lowers every letter alone, without the rule for a final sigma.
            low = stem.replace("Σ", "σ").lower()
            pairs[part] = (low, part[len(stem) :]) if low.isalpha() else (part, "")
        if len(self.stems) > MAX_PARTS:
            self.stems = {}
        stems = self.stems
        self._encode({stem for pair in pairs.values() for stem in pair if stem not in stems})
        for part, (stem, mark) in pairs.items():
            yield part, stems[stem] + stems[mark]

    def _encode(self, parts: set[str]) -> None:
        """Words of letters go in one call and are told apart by their last tokens."""
        stems = self.stems
        words = [part for part in parts if part.isalpha()]
        ids = np.array(self._ids(" ".join(words)), "<u4")
        ends = np.flatnonzero(self.last[ids]) + 1
        if len(ends) == len(words):
            raw, start = ids.tobytes(), 0
            for word, end in zip(words, (4 * ends).tolist(), strict=True):
                stems[word] = raw[start:end]
                start = end
            parts = parts.difference(words)
        for part in parts:
            stems[part] = np.array(self._ids(part), "<u4").tobytes()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids


_loaded: dict[int, WordTokenizer] = {}


def word_tokenizer(definition: str) -> WordTokenizer:
    """This worker's tokenizer, with what it has learnt from earlier tasks."""
    key = hash(definition)
    if key not in _loaded:
        _loaded[key] = WordTokenizer(definition)
    return _loaded[key]
