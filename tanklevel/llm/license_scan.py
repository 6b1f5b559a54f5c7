"""Licence notices in documents, found by a positional index of their rarest words.

Each notice has a key phrase that must stand in the text word for word.  The two words
of the phrase that fewest documents contain are its entries in the index, with their
places in the phrase.  A document's words are looked up there; where both entries agree
on where the phrase would begin, the whole phrase is compared.  The score is the share
of the rest of the notice that also stands in its place.

Document counts are taken over all texts, and only for words of the notices, so what
reaches the driver is bounded by the notices.

ASCII case is ignored.  Null texts count as empty.  Documents without a notice have no
labels, no places and score 0.  Repeated rows get the same result.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tanklevel.llm.columns import let

#: Short notices that every report counts and locates.
BASE_PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}
#: Longer notices by label: the key phrase, then the words that usually follow it.
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy", "of this software and associated documentation files"),
    ("apache-2", "licensed under the apache license version 2", "0 the license you may not use this file except in compliance with the license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose", "with or without fee is hereby granted"),
    ("bsd", "redistribution and use in source and binary forms with or without modification", "are permitted provided that the following conditions are met"),
    ("gpl-2", "gnu general public license version 2", ""),
    ("gpl-3", "gnu general public license version 3", ""),
    ("gpl", "under the terms of the gnu general public license", "as published by the free software foundation"),
    ("lgpl", "gnu lesser general public license", "as published by the free software foundation"),
    ("agpl", "gnu affero general public license", "as published by the free software foundation"),
    ("mpl-2", "mozilla public license version 2", "0"),
    ("mpl-2", "mozilla public license v 2", "0"),
    ("epl", "eclipse public license", ""),
    ("bsl-1", "boost software license version 1", "0"),
    ("unlicense", "free and unencumbered software released into the public domain", ""),
    ("cc0", "cc0 1 0 universal", "public domain dedication"),
    ("cc-by-sa", "cc by sa", ""),
    ("cc-by-nd", "cc by nd", ""),
    ("cc-by-nc", "creative commons attribution noncommercial", ""),
    ("cc-by-sa", "creative commons attribution sharealike", ""),
)

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
RARE_WORDS = 2


class Template(NamedTuple):
    label: str
    phrase: list[str]
    rest: list[str]
    base: bool


TEMPLATES = [Template(label, phrase.split(), [], True) for label, phrase in BASE_PHRASES.items()]
TEMPLATES += [Template(label, phrase.split(), rest.split(), False) for label, phrase, rest in NOTICES]


def licence_words(text: Column) -> Column:
    """Lower-case words of a text: digits, letters and all beyond ASCII."""
    # The Kelvin sign is the one other character whose lower case is an ASCII letter alone.
    plain = F.replace(F.coalesce(text, F.lit("")), F.lit("\u212a"), F.lit("é"))
    return F.array_remove(F.split(F.lower(plain), NOT_WORD), "")


def document_counts(docs: DataFrame, text_col: str = "text") -> dict[str, int]:
    """In how many documents each word of a notice's key phrase occurs."""
    wanted = sorted({word for template in TEMPLATES for word in template.phrase})
    found = F.array_intersect(licence_words(F.col(text_col)), F.array(*map(F.lit, wanted)))
    rows = docs.select(F.explode(found).alias("word")).groupBy("word").count().collect()
    return dict.fromkeys(wanted, 0) | {row["word"]: row["count"] for row in rows}


def rare_entries(template: Template, counts: dict[str, int]) -> list[tuple[str, int]]:
    """The phrase's rarest words with their places in it."""
    places = {word: i for i, word in enumerate(template.phrase)}
    return sorted(places.items(), key=lambda entry: (counts[entry[0]], entry))[:RARE_WORDS]


def _notices(words: Column, counts: dict[str, int]) -> Column:
    """Array of (template, start, score) for every verified place."""
    entries = [rare_entries(template, counts) for template in TEMPLATES]
    indexed = sorted({word for entry in entries for word, _ in entry})
    postings = F.filter(F.transform(words, lambda w, i: F.struct(w.alias("w"), i.alias("i"))), lambda x: x["w"].isin(indexed))

    def places(n: int, template: Template, hits: Column) -> Column:
        def starts(word: str, place: int) -> Column:
            return F.transform(F.filter(hits, lambda x: x["w"] == word), lambda x: x["i"] - place)

        agreed = starts(*entries[n][0])
        for entry in entries[n][1:]:
            agreed = F.array_intersect(agreed, starts(*entry))
        phrase = F.array(*map(F.lit, template.phrase))
        verified = F.filter(agreed, lambda s: (s >= 0) & (F.slice(words, F.greatest(s, F.lit(0)) + 1, len(template.phrase)) == phrase))

        def score(s: Column) -> Column:
            share = F.lit(len(template.phrase))
            for i, word in enumerate(template.rest, len(template.phrase)):
                share = share + F.when(F.get(words, s + i) == word, 1).otherwise(0)
            return share / (len(template.phrase) + len(template.rest))

        return F.transform(verified, lambda s: F.struct(F.lit(n).alias("n"), s.alias("start"), score(s).alias("score")))

    found = let(postings, lambda hits: F.flatten(F.array(*[places(n, t, hits) for n, t in enumerate(TEMPLATES)])))
    nothing = F.array().cast("array<struct<n:int,start:int,score:double>>")
    return F.when(F.arrays_overlap(words, F.array(*map(F.lit, indexed))), found).otherwise(nothing)


def license_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, ``n_words``, ``n_base``, ``first_word``, ``last_word``, ``base_labels``, ``labels``, ``score``.

    ``n_base`` counts the places of the short notices, whose least and greatest word
    index follow; labels are distinct, sorted and comma-joined.
    """
    counts = document_counts(docs, text_col)
    base = len(BASE_PHRASES)
    names = F.array(*[F.lit(template.label) for template in TEMPLATES])

    def labels(found: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda x: names[x["n"]]))), ",")

    def report(words: Column, found: Column) -> Column:
        short = F.filter(found, lambda x: x["n"] < base)
        starts = F.transform(short, lambda x: x["start"])
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.size(short).cast("long").alias("n_base"),
            F.array_min(starts).cast("long").alias("first_word"),
            F.array_max(starts).cast("long").alias("last_word"),
            labels(short).alias("base_labels"),
            labels(found).alias("labels"),
            F.coalesce(F.array_max(F.transform(found, lambda x: x["score"])), F.lit(0.0)).alias("score"),
        )

    found = let(licence_words(F.col(text_col)), lambda w: let(_notices(w, counts), lambda f: report(w, f)))
    return docs.select(F.col(id_col), found.alias("report")).select(id_col, "report.*")
