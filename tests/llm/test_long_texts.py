"""Long words and texts full of matches are judged whole, and in time that grows with their length."""

import math
import time

import numpy as np
import pytest

from tanklevel.llm.language_id import LanguageModel, _Scorer
from tanklevel.llm.pii_scan import pii_report


def _all_ways(word, likely):
    """Probability of a word by listing all its segmentations."""
    return 1.0 if not word else sum(p * _all_ways(word[len(piece):], likely) for piece, p in likely.items() if word.startswith(piece))


def test_word_likelihoods_sum_all_segmentations():
    pieces = ["▁", "?", "▁a", "a", "b", "ab", "ba", "▁ab", "aba", "é"]
    likely = np.random.default_rng(2).dirichlet(np.ones(len(pieces)), 2).T
    scorer = _Scorer(LanguageModel(["x", "y"], np.array([0.5, 0.5]), pieces, likely))
    for text in ("ab", "Abba baab", "éab aaaaaaaa", "c abcab"):
        logs = [sum(math.log(_all_ways("▁" + w.replace("c", "?"), dict(zip(pieces, p)))) for w in text.lower().split()) for p in likely.T]
        (lang, score), = scorer.score_all([text])
        assert lang == "xy"[int(np.argmax(logs))] and score == pytest.approx(1 / sum(math.exp(x - max(logs)) for x in logs))
    # One word of 3000 letters: by steps of a recurrence, scaled as it goes.
    word = "▁" + "abbab" * 600
    scorer.score_all(["x"])
    list(scorer.score_all([word[1:]]))
    for language, p in enumerate(likely.T):
        ways, scale = [1.0], 0.0
        for end in range(1, len(word) + 1):
            ways.append(sum(q * ways[-len(piece)] for piece, q in zip(pieces, p) if word[:end].endswith(piece) and len(piece) <= len(ways)))
            ways = ways[-4:]
            if top := max(ways):
                ways, scale = [w / top for w in ways], scale + math.log(top)
        assert scorer.logs[scorer.known[word[1:]], language] == pytest.approx(scale + math.log(ways[-1]))


def test_texts_full_of_numbers_and_addresses_take_seconds(spark):
    # Made-up numbers and addresses; the card number is a well-known test number.
    numbers = " ".join(str(1000 + i % 9000) + "," for i in range(200_000)) + " card 4111 1111 1111 1111"
    mails = " ".join(f"a{i}@b.co" for i in range(200_000))
    docs = spark.createDataFrame([(1, numbers), (2, mails)], "doc_id long, text string")
    start = time.time()
    rows = {row["doc_id"]: row for row in pii_report(docs).collect()}
    assert time.time() - start < 120
    at = numbers.index("4111 1111")
    assert rows[1]["spans"] == f"card:{at}:{at + 19}" and rows[1]["scores"] == "0.85"
    assert rows[2]["n_email"] == 200_000 and rows[2]["spans"].endswith(f"email:{mails.rindex(' ') + 1}:{len(mails)}")
