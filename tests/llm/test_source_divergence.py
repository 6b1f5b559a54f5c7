"""Divergence of sources equals sums over all terms, taken one by one."""

import random
import re
from collections import Counter, defaultdict

from tanklevel.llm import source_divergence as sd


def plain(rows, min_documents, top):
    groups, spread, found = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        counts = Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower))
        groups[lang or "", source or ""] += counts
        spread[lang or ""].update(counts.keys())
    for lang in {lang for lang, _ in groups}:
        kept = sorted(t for t, n in spread[lang].items() if n >= min_documents)
        sources = sorted(s for l, s in groups if l == lang)
        whole = sum((groups[lang, s] for s in sources), Counter())

        def share(counts, term):
            return 1 + 10**9 * (counts[term] + 2) // (sum(counts[t] for t in kept) + 2 * len(kept))

        def far(p, q):
            return (p - q) ** 2 // (p + q)

        for s in sources:
            own = groups[lang, s]
            pairs = [(-sum(far(share(own, t), share(groups[lang, o], t)) for t in kept), o.encode(), o) for o in sources if o != s]
            terms = [(-far(share(own, t), share(whole, t)), t.encode(), t) for t in kept if own[t] and share(own, t) > share(whole, t)]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found |= {(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(items, 1)}
    return found


def test_distances_match_sums_over_all_terms(spark):
    dice = random.Random(5)
    words = ["Apple", "pear", "été", "ß-x", "naïve", "q1r", "\U0001f600", "zebra", "apple", "fig"]
    rows = [(" ".join(dice.choices(words, weights=[*range(1, 11)], k=dice.randint(0, 30))), dice.choice(["en", "de", None]), dice.choice(["a", "b", "c", "é", None])) for _ in range(150)]
    rows += [(None, "en", "silent"), ("", "xx", "only"), ("rare", "xx", "other"), *rows[:5]]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, source string, term string, total int")
    for entries in (20, 100_000):
        result = sd.source_divergence(docs, min_documents=4, top_terms=3, block_entries=entries)
        got = [tuple(r) for r in result.collect()]
        assert result.columns == ["lang", "source", "part", "item", "value", "rank"]
        assert len(got) == len(set(got)) and set(got) == plain(rows, 4, 3)


def test_long_texts_are_counted_whole(monkeypatch):
    monkeypatch.setattr(sd, "PIECE_BYTES", 7)
    pieces = sd.terms_in_pieces("Word wOrd, éclair ".encode() * 9)
    assert Counter(term.decode() for terms in pieces for term in terms) == {"word": 18, "éclair": 9}
