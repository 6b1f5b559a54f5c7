"""Personal data in texts: patterns propose, checksums confirm, nearby words weigh.

E-mail and IP addresses, payment cards, phone numbers and bank accounts (IBAN) are
proposed by pattern.  A card must pass Luhn's check and an account the check modulo 97;
other kinds have a range check.  The score of a span starts from how telling its kind is
and rises if a fitting word ("call", "card", ...) stands within 40 characters before it.

Patterns are possessive and begin only where a run of their characters does, so that
time grows with the text's length whatever it holds.  Matches are leftmost and do not
overlap within a kind; one that fails its check is dropped, not shortened.  Only accounts
of countries whose length is not known here are tried up to each word's end, since a
capitalised word or a number after them looks like more of the account.

Null texts count as empty and have no spans.  Rows are judged one by one, so repeated
rows get the same result.  Positions count code points; ends are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tanklevel.llm.columns import let

#: Values that are summed up in one run.
RUN_LENGTH = 256
CONTEXT_CHARS = 40
SPAN = "array<struct<start:int,end:int,score:double>>"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(match: Column) -> Column:
    """Whether 13 to 19 digits pass Luhn's check: every second from the right doubled, digits summed."""

    def total(digits: Column) -> Column:
        values = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda i: F.substring(digits, i, F.lit(1)).cast("int") * (2 - i % 2))
        return F.aggregate(values, F.lit(0), lambda sum_, x: sum_ + F.when(x > 9, x - 9).otherwise(x))

    return let(F.reverse(_digits(match)), lambda d: F.length(d).between(13, 19) & (total(d) % 10 == 0))


def _mod_97(match: Column) -> Column:
    """Whether an IBAN leaves 1 modulo 97, its first four characters moved to the end and A read as 10."""

    def rest(account: Column) -> Column:
        codes = F.transform(F.sequence(F.lit(1), F.length(account)), lambda i: F.ascii(F.substring(account, i, F.lit(1))))
        return F.aggregate(codes, F.lit(0), lambda r, c: F.when(c >= 65, r * 100 + c - 55).otherwise(r * 10 + c - 48) % 97)

    def moved(plain: Column) -> Column:
        return F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))

    return let(F.replace(match, F.lit(" "), F.lit("")), lambda p: F.length(p).between(15, 34) & let(moved(p), lambda a: rest(a) == 1))


#: Characters of an IBAN by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL", 19: "MK SI", 20: "AT BA EE KZ LT LU XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "PT", 26: "IS TR",
    27: "FR GR IT MC MR SM", 28: "AL AZ CY DO GT HU LB PL", 29: "BR PS QA UA", 30: "JO KW MU", 31: "MT",
}
_OF_KNOWN_LENGTH = "|".join(f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}" for n, codes in IBAN_LENGTHS.items())
_KNOWN_COUNTRY = "|".join(IBAN_LENGTHS.values()).replace(" ", "|")
_ACCOUNT = rf"(?:{_OF_KNOWN_LENGTH}|(?!{_KNOWN_COUNTRY})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]){{11,30}})"


def _account(match: Column) -> Column:
    """The account that ``match`` begins with: all of it, or up to the last word's end where the check holds."""

    def up_to_a_word(words: Column) -> Column:
        parts = F.transform(F.sequence(F.size(words), F.lit(1), F.lit(-1)), lambda n: F.array_join(F.slice(words, 1, n), " "))
        return F.coalesce(F.get(F.filter(parts, _mod_97), F.lit(0)), match)

    return F.when(match.rlike(f"^(?:{_KNOWN_COUNTRY})"), match).otherwise(let(F.split(match, " "), up_to_a_word))


class Kind(NamedTuple):
    name: str
    needs: str  # no match without this character; empty: any
    pattern: str
    valid: Callable[[Column], Column]
    weight: float
    context: str
    base: bool = True
    part: Callable[[Column], Column] | None = None  # what of a match, from its start, is the span; None: all


_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
KINDS = (
    Kind(
        "email", "@",
        r"(?=[A-Za-z0-9._%+-])(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda m: F.lit(True), 0.8, "e-?mail|mail|contact|write|address",
    ),
    Kind(
        "ip", ".", r"(?=[0-9])(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
        lambda m: m.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"), 0.5, "ip|host|server|address|client|login",
    ),
    Kind("card", "", r"[0-9](?:[ -]?[0-9])++", _luhn, 0.7, "card|credit|debit|visa|mastercard|amex|payment|pay"),
    Kind(
        "phone", "+", r"\+[0-9][ ().0-9-]+[0-9]",
        lambda m: F.length(_digits(m)).between(9, 15), 0.6, "phone|call|tel|mobile|cell|fax|contact|whatsapp",
    ),
    Kind(
        "iban", "", rf"(?=[A-Z])(?<![A-Za-z0-9]){_ACCOUNT}(?![A-Za-z0-9])",
        _mod_97, 0.9, "iban|account|bank|transfer|konto|compte|cuenta", base=False, part=_account,
    ),
)


def _running_sums(values: Column) -> Column:
    """Sum of every value and those before it.

    Appending to an array copies it, so sums are first formed in short runs, then over the
    runs' totals.
    """

    def sums(xs: Column) -> Column:
        nothing = F.array().cast("array<int>")
        return F.aggregate(xs, nothing, lambda so_far, x: F.array_append(so_far, x + F.coalesce(F.try_element_at(so_far, F.lit(-1)), F.lit(0))))

    def joined(runs: Column) -> Column:
        totals = sums(F.transform(runs, lambda run: F.coalesce(F.try_element_at(run, F.lit(-1)), F.lit(0))))
        return let(totals, lambda t: F.flatten(F.transform(runs, lambda run, i: F.transform(run, lambda x: x + F.coalesce(F.get(t, i - 1), F.lit(0))))))

    starts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(RUN_LENGTH))
    return let(F.transform(starts, lambda at: sums(F.slice(values, at, F.lit(RUN_LENGTH)))), joined)


def spans_of(text: Column, kind: Kind) -> Column:
    """Valid spans of one kind with their scores, by start.

    Positions follow from the lengths of the matches and of the gaps between them.  Context
    is what lies between a match and the one two before it.
    """

    def score(matches: Column, gaps: Column, i: Column) -> Column:
        before = F.concat(F.coalesce(F.get(gaps, i - 1), F.lit("")), F.coalesce(F.get(matches, i - 1), F.lit("")), gaps[i])
        near = F.right(before, F.lit(CONTEXT_CHARS)).rlike(rf"(?i)(?<![a-z])(?:{kind.context})")
        return F.when(near, (1 + kind.weight) / 2).otherwise(kind.weight)

    def located(matches: Column, parts: Column, gaps: Column) -> Column:
        def spans(ends: Column) -> Column:
            def span(i: Column) -> Column:
                start = ends[i] - F.length(matches[i])
                return F.struct(start.alias("start"), (start + F.length(parts[i])).alias("end"), score(matches, gaps, i).alias("score"))

            valid = F.filter(F.sequence(F.lit(0), F.size(matches) - 1), lambda i: kind.valid(parts[i]))
            return F.transform(valid, span)

        return let(_running_sums(F.transform(matches, lambda m, i: F.length(gaps[i]) + F.length(m))), spans)

    def scored(matches: Column, parts: Column) -> Column:
        return F.when(F.exists(parts, kind.valid), let(F.split(text, kind.pattern), lambda gaps: located(matches, parts, gaps)))

    def judged(matches: Column) -> Column:
        return let(F.transform(matches, kind.part), lambda parts: scored(matches, parts)) if kind.part else scored(matches, matches)

    found = let(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), judged)
    if kind.needs:
        found = F.when(F.contains(text, F.lit(kind.needs)), found)
    return F.coalesce(found, F.array().cast(SPAN))


def pii_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``base_sha256``, ``spans``, ``scores``.

    ``spans`` lists every span as kind:start:end, by kind, then start; ``scores`` has the
    score of each, in the same order; ``base_sha256`` is the digest of the list without
    bank accounts.
    """
    base = [kind for kind in KINDS if kind.base]

    def listed(found: Column, kinds: list[Kind] | tuple[Kind, ...]) -> Column:
        def texts(kind: Kind) -> Column:
            return F.transform(found[kind.name], lambda x: F.concat_ws(":", F.lit(kind.name), x["start"], x["end"]))

        return F.array_join(F.flatten(F.array(*map(texts, kinds))), ",")

    def report(found: Column) -> Column:
        scores = F.flatten(F.array(*[F.transform(found[kind.name], lambda x: x["score"]) for kind in KINDS]))
        return F.struct(
            *[F.size(found[kind.name]).cast("long").alias(f"n_{kind.name}") for kind in base],
            F.sha2(listed(found, base), 256).alias("base_sha256"),
            listed(found, KINDS).alias("spans"),
            F.array_join(F.transform(scores, lambda x: F.format_number(x, 2)), ",").alias("scores"),
        )

    text = F.coalesce(F.col(text_col), F.lit(""))
    found = let(text, lambda t: let(F.struct(*[spans_of(t, kind).alias(kind.name) for kind in KINDS]), report))
    return docs.select(F.col(id_col), found.alias("report")).select(id_col, "report.*")
