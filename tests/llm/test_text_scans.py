"""Rules and scans give what plain Python over the same texts gives."""

import hashlib
import re
from collections import Counter

import pytest

from tanklevel.llm.license_scan import BASE_PHRASES, license_report
from tanklevel.llm.pii_scan import pii_report
from tanklevel.llm.quality_rules import keep_good, quality_report
from tanklevel.llm.secret_scan import SECRET_GUESSES, guess_cost, mask_secrets, secret_report, word_ranks


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if seen[window] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def licences(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = []
    for label, phrase in BASE_PHRASES.items():
        phrase = phrase.split()
        found += [(i, label) for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
    starts = [i for i, _ in found]
    return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found}))


def luhn(digits):
    return sum(x if i % 2 == 0 else 2 * x - 9 * (x > 4) for i, x in enumerate(map(int, reversed(digits)))) % 10 == 0


def digits(text):
    return re.sub("[^0-9]", "", text)


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) < 256 for x in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
}


def personal(text):
    spans = [[f"{k}:{m.start()}:{m.end()}" for m in re.finditer(p, text or "") if ok(m[0])] for k, (p, ok) in PERSONAL.items()]
    return *map(len, spans), hashlib.sha256(",".join(sum(spans, [])).encode()).hexdigest()


def secrets(text):
    assign = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, m.end()) for m in re.finditer(assign, text or "") if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 16]
    names = ("assign", "access", "hex")
    listed = ",".join(f"{names[kind]}:{start}:{end}" for start, kind, end in sorted(found))
    return *(sum(span[1] == kind for span in found) for kind in range(3)), hashlib.sha256(listed.encode()).hexdigest()


def test_bank_accounts_and_context(spark):
    texts = ["pay to GB82 WEST 1234 5698 7654 32", "account GB82WEST12345698765432", "account GB83WEST12345698765432"]
    rows = pii_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [row["spans"] for row in rows] == ["iban:7:34", "iban:8:30", ""]
    assert float(rows[1]["scores"]) > float(rows[0]["scores"])


def test_bank_accounts_end_where_other_words_follow(spark):
    body = "00400174401001050486"  # made-up account of a country without a known length
    check = 98 - int(f"{body}{ord('D') - 55}{ord('Z') - 55}00") % 97
    accounts = ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32", f"DZ{check:02}{body}"]
    texts = [f"{account} {word}" for account in accounts for word in ("Please", "PLEASE PAY", "250 EUR", "GB82WEST12345698765432", "please", "A")]
    rows = pii_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        account = next(a for a in accounts if text.startswith(a))
        assert row["spans"].split(",")[0] == f"iban:0:{len(account)}", text
    assert [row["spans"].count("iban") for row in rows[:12]] == [1, 1, 1, 2, 1, 1] * 2


def test_license_needs_the_whole_key_phrase(spark):
    texts = ["GNU General Public License, version 3", "gnu general private license version 3", "Permission is hereby granted, free of charge, to any person obtaining a copy of it"]
    rows = license_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [row["labels"] for row in rows] == ["gpl-3", "", "mit"]


def test_guessing_cost_tells_secrets_from_words():
    ranks = word_ranks()
    cheap = ["changeme", "qwertyuiop", "aaaaaaaaaaaa", "1987-05-12", "password2024"]
    assert max(guess_cost(value, ranks) for value in cheap) < 10 < guess_cost("xK9#qLz2vP", ranks)


def test_short_random_passwords_are_secrets():
    ranks = word_ranks()
    random = ["k7f2m9x4", "8h3vq1zd", "4827k19x", "t5m2p8k"]  # made-up passwords
    assert min(guess_cost(value, ranks) for value in random) >= SECRET_GUESSES
    stand_ins = ["your_password", "example123", "changeme1", "user_name", "xxxxxxxx", "********", "12345678", "none", "string"]
    assert max(guess_cost(value, ranks) for value in stand_ins) < SECRET_GUESSES
