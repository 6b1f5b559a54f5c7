"""Rule-based quality filter for documents.

Every rule looks at a few measures of one text and may reject it.  A document is
kept if no rule rejects it, so the order of the rules never changes a verdict, only
its price: :func:`cascade_order` times each rule and counts its rejections on a
sample, and the cascade then asks first the rule that rejects most per second.
Rules after the first rejection are not evaluated.

A null, empty or blank text has no words and is rejected as too short.  Texts are
read whole.  Rows are judged one by one: repeated rows get the same verdict, an
empty table gives an empty result, and columns besides the text are left alone.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tanklevel.llm.columns import let, words_of

WINDOW_WORDS = 8
SAMPLE_ROWS = 400

Measure = Callable[[Column, Column], Column]


def _words_in_repeated_windows(words: Column) -> Column:
    """Number of words that lie in an 8-word window found at least twice in the text.

    Windows are compared by 64-bit hashes: first those of half windows, then, only in
    texts where a half repeats, those of whole ones.  Only texts with a repeated whole
    window sort their hashes to find which words the repeated ones cover.
    """
    half = WINDOW_WORDS // 2

    def halves(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - half), lambda i: F.xxhash64(*[w[i + k] for k in range(half)]))

    def wholes(h: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(h) - 1 - half), lambda i: F.xxhash64(h[i], h[i + half]))

    def covered(h: Column) -> Column:
        def same(s: Column, k: Column, x: Column) -> Column:
            return F.coalesce(F.get(s, k)["h"] == x["h"], F.lit(False))

        ordered = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        repeated = let(ordered, lambda s: F.filter(s, lambda x, k: same(s, k - 1, x) | same(s, k + 1, x)))
        starts = F.array_sort(F.transform(repeated, lambda x: x["i"]))
        # A repeated window adds the words up to the next one's start, 8 at most.
        added = let(
            starts,
            lambda p: F.transform(p, lambda x, k: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(p, k + 1) - x, F.lit(WINDOW_WORDS)))),
        )
        return F.aggregate(added, F.lit(0), lambda total, x: total + x)

    def if_repeated(h: Column, body: Callable[[Column], Column]) -> Column:
        return F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(body(h))

    found = let(halves(words), lambda h: if_repeated(h, lambda h: let(wholes(h), lambda g: if_repeated(g, covered))))
    return F.when(F.size(words) < WINDOW_WORDS, 0).otherwise(found).cast("long")


def _repeated_lines(text: Column, words: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def _characters(text: Column, pattern: str) -> Column:
    """How many characters of the text are not in the negated class ``pattern``."""
    return F.length(F.regexp_replace(text, pattern, "")).cast("long")


#: What the rules look at; each from the text (never null) and its words.  Other
#: characters are neither letters nor white space, and marks no digits either; an echo
#: repeats the word before it.
MEASURES: Mapping[str, Measure] = {
    "n_words": lambda text, words: F.size(words).cast("long"),
    "word_chars": lambda text, words: F.length(F.array_join(words, "")).cast("long"),
    "n_symbols": lambda text, words: _characters(text, r"[^#*$%&|<>]+"),
    "n_dup_lines": _repeated_lines,
    "n_repeat_words": lambda text, words: _words_in_repeated_windows(words),
    "n_distinct": lambda text, words: F.size(F.array_distinct(words)).cast("long"),
    "n_lines": lambda text, words: F.size(F.split(text, "\n")).cast("long"),
    "n_other": lambda text, words: _characters(text, r"[\p{L} \t-\r]+"),
    "n_marks": lambda text, words: _characters(text, r"[\p{L}\p{N} \t-\r]+"),
    "n_capitals": lambda text, words: _characters(text, r"\P{Lu}+"),
    "n_echoes": lambda text, words: F.size(F.filter(words, lambda w, i: (i > 0) & (F.get(words, i - 1) == w))).cast("long"),
}
#: Measures that the report returns for every document.
REPORTED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Each rule is true for a text that it rejects; ``m`` gives a measure by name.
RULES: Mapping[str, Callable[[Callable[[str], Column]], Column]] = {
    "too_short": lambda m: m("n_words") < 20,
    "repeated_passages": lambda m: 100 * m("n_repeat_words") > 30 * m("n_words"),
    "repeated_lines": lambda m: (m("n_dup_lines") > 2) & (100 * m("n_dup_lines") > 30 * m("n_lines")),
    "symbols": lambda m: 10 * m("n_symbols") > m("n_words"),
    "word_length": lambda m: (m("word_chars") < 2 * m("n_words")) | (m("word_chars") > 20 * m("n_words")),
    "few_letters": lambda m: 2 * m("n_other") > m("word_chars"),
    "capitals": lambda m: 2 * m("n_capitals") > m("word_chars"),
    "echoes": lambda m: 5 * m("n_echoes") > m("n_words"),
}
#: The rules whose joint verdict the report shows on its own.
BASE_RULES = ("too_short", "repeated_passages")


def rejected_by(order: Sequence[str], measure: Callable[[str], Column]) -> Column:
    """Name of the first rule in ``order`` that rejects the text, else null."""
    verdict = F.when(RULES[order[0]](measure), F.lit(order[0]))
    for name in order[1:]:
        verdict = verdict.when(RULES[name](measure), F.lit(name))
    return verdict


def with_measures(text: Column, body: Callable[[Callable[[str], Column]], Column]) -> Column:
    """``body`` with measures that are computed only where a rule asks for them."""
    return let(
        F.coalesce(text, F.lit("")),
        lambda t: let(words_of(t), lambda w: body(lambda name: MEASURES[name](t, w))),
    )


def cascade_order(docs: DataFrame, text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rules ordered by rejected documents per second, measured on at most ``sample_rows`` rows."""
    sample = docs.select(F.col(text_col).alias("text")).limit(sample_rows).persist()
    try:
        rows = sample.count()
        if not rows:
            return list(RULES)
        worth = {}
        for name, rule in RULES.items():
            began = time.perf_counter()
            rejected = sample.agg(F.count_if(with_measures(F.col("text"), rule))).first()[0]
            worth[name] = (rejected + 0.5) / rows / (time.perf_counter() - began)
        return sorted(RULES, key=lambda name: -worth[name])
    finally:
        sample.unpersist()


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures and verdict of every document.

    Columns: the id, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (too short or mostly repeated passages) and
    ``kept`` (no rule rejects the text).
    """
    order = [name for name in cascade_order(docs, text_col) if name not in BASE_RULES]

    def report(t: Column, w: Column) -> Column:
        measures = F.struct(*[MEASURES[name](t, w).alias(name) for name in REPORTED])

        def verdict(known: Column) -> Column:
            def measure(name: str) -> Column:
                return known[name] if name in REPORTED else MEASURES[name](t, w)

            base = rejected_by(BASE_RULES, measure).isNotNull()
            return F.struct(
                *[known[name].alias(name) for name in REPORTED],
                base.alias("base_failed"),
                F.when(base, False).otherwise(rejected_by(order, measure).isNull()).alias("kept"),
            )

        return let(measures, verdict)

    text = F.coalesce(F.col(text_col), F.lit(""))
    judged = let(text, lambda t: let(words_of(t), lambda w: report(t, w)))
    return docs.select(F.col(id_col), judged.alias("report")).select(id_col, "report.*")


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that no rule rejects, with the columns they came with."""
    order = cascade_order(docs, text_col)
    return docs.where(with_measures(F.col(text_col), lambda m: rejected_by(order, m)).isNull())
