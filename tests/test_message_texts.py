"""Message and workbook texts: what is read from them, and that each is read by few steps."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tanklevel.functions.messages import decode_messages, encode_value

# Made up for this test: times and counts as a message may hold them, with the expected reason and time.
MESSAGES = [
    ('"2024-12-01 01:06:08.0369"', "5", None, "2024-12-01 01:06:08.036"),
    ('"2024-12-01 01:06:08"', "65535", None, "2024-12-01 01:06:08"),
    ('"2024-12-01 24:00:00"', "5", "bad_timestamp", None),
    ('"2024-02-30 01:06:08"', "5", "bad_timestamp", None),
    ('["2024-12-01 01:06:08"]', "5", "bad_timestamp", None),
    ("20241201", "5", "bad_timestamp", None),
    ("null", "5", "missing_field", None),
    ('"2024-12-01 01:06:08"', "null", "missing_field", None),
    ('"2024-12-01 01:06:08"', '"5"', "bad_count", None),
    ('"2024-12-01 01:06:08"', "5.0", "bad_count", None),
    ('"2024-12-01 01:06:08"', "5}}", "malformed", None),
]


def _messages(spark):
    rows = [(i, f'{{"ServerDateTime":{t},"AnalogIN1":{n}}}') for i, (t, n, _, _) in enumerate(MESSAGES)]
    texts = spark.createDataFrame(rows, "offset long, text string")
    return texts.select("offset", F.lit("s1").cast("binary").alias("key"), F.col("text").cast("binary").alias("value"))


def test_decoded_fields(spark):
    found = decode_messages(_messages(spark)).orderBy("offset").select("_reason", F.col("ts").cast("string")).collect()
    assert [tuple(row) for row in found] == [(reason, ts) for _, _, reason, ts in MESSAGES]


@pytest.mark.parametrize("ts, text", [
    ("2024-12-01 10:00:00", "2024-12-01 10:00:00.000"), ("2024-12-01 10:00:00.1", "2024-12-01 10:00:00.100"),
    ("2024-12-01 10:00:00.123999", "2024-12-01 10:00:00.123"), ("+12345-12-01 10:00:00.5", "12345-12-01 10:00:00.500"),
])
def test_encoded_times(spark, ts, text):
    value = spark.range(1).select(encode_value(F.lit(ts).cast("timestamp_ntz"), F.lit(7))).head()[0]
    assert value == f'{{"ServerDateTime":"{text}","AnalogIN1":7}}'
