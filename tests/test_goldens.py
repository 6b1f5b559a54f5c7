"""Hand-computed cases: calibration knots, smoothing ties and midnight resets,
forward lookup edge cases, workbook cleaning and message decoding."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tanklevel.functions.calibration import calibrate
from tanklevel.functions.messages import decode_messages, encode_value
from tanklevel.operators.smoothing import smoothed_levels

CALIBRATION = [
    (0, 70.0), (477, 70.0), (478, 69.985605), (1519, 55.0), (2561, 40.0), (2562, 39.989490), (4114, 23.678403),
    (4464, 20.0), (4465, 19.985423), (5150, 10.0), (5835, 0.014577), (5836, 0.0), (65535, 0.0), (None, None),
]


def test_calibration_knots(spark):
    df = spark.createDataFrame([(c,) for c, _ in CALIBRATION], "analog_in1 int")
    got = {r.analog_in1: r.litres for r in df.select("analog_in1", calibrate("analog_in1").alias("litres")).collect()}
    for count, litres in CALIBRATION:
        if litres is None:
            assert got[count] is None
        else:
            assert got[count] == pytest.approx(litres, abs=5e-7)


def _ts(s):
    return dt.datetime.fromisoformat(s)


SERIES = [
    ("2025-01-06 23:59:59.000", 477, 70.00),
    ("2025-01-07 00:00:00.000", 5836, 0.00),
    ("2025-01-07 01:00:00.000", 4464, 14.62),
    ("2025-01-07 02:00:00.000", 2561, 46.88),
    ("2025-01-07 02:00:00.000", 477, 46.88),
    ("2025-01-07 13:23:23.500", 4114, 23.68),
    ("2025-01-07 23:00:00.000", 5150, 10.00),
    ("2025-01-08 00:00:01.000", 1519, 55.00),
]


@pytest.fixture
def series(spark):
    rows = [("tank", _ts(t), c) for t, c, _ in SERIES]
    return spark.createDataFrame(rows, "device_id string, ts timestamp_ntz, analog_in1 int")


def test_smoothing_ties_gaps_and_midnight(series):
    got = sorted((r.ts, r.analog_in1, r.level) for r in smoothed_levels(series).collect())
    want = sorted((_ts(t), c, lvl) for t, c, lvl in SERIES)
    assert got == want


def test_smoothing_independent_of_row_order_and_partitions(series):
    a = sorted(tuple(r) for r in smoothed_levels(series.repartition(3)).select("ts", "level").collect())
    b = sorted(tuple(r) for r in smoothed_levels(series.orderBy(F.desc("ts")).coalesce(1)).select("ts", "level").collect())
    assert a == b


def test_constant_series_stays_constant(spark):
    rows = [("t", _ts("2025-01-07 00:00:00") + dt.timedelta(minutes=7 * i), 2561) for i in range(50)]
    df = spark.createDataFrame(rows, "device_id string, ts timestamp_ntz, analog_in1 int")
    assert {r.level for r in smoothed_levels(df).collect()} == {40.0}


def test_later_reading_never_changes_earlier_level(series, spark):
    extra = spark.createDataFrame([("tank", _ts("2025-01-07 05:00:00"), 0)], series.schema)
    before = {(r.ts, r.analog_in1): r.level for r in smoothed_levels(series).collect()}
    after = {(r.ts, r.analog_in1): r.level for r in smoothed_levels(series.unionByName(extra)).collect()}
    for k, v in before.items():
        if k[0] < _ts("2025-01-07 05:00:00") or k[0].date() != dt.date(2025, 1, 7):
            assert after[k] == v


LOOKUPS = [
    ("2025-01-07 00:00:00.000", 0.00, None),
    ("2025-01-07 00:00:01.000", 14.62, None),
    ("2025-01-07 01:30:00.000", 46.88, None),
    ("2025-01-07 13:23:23.900", 23.68, None),
    ("2025-01-07 13:23:24.000", 10.00, None),
    ("2025-01-07 23:00:01.000", 0.00, "No Valid Data Available"),
    ("2025-01-08 00:00:00.000", 55.00, None),
    ("2025-01-09 12:00:00.000", 0.00, "No Valid Data Available"),
]


CLEANING_TIMES = [
    ("2024-12-25 12:47:23.000000 +00:00", "2024-12-25 12:47:23"),
    ("2024-12-25 12:47:23.123999 +03:30", "2024-12-25 09:17:23.123"),
    ("2024-12-25 01:00:00 +03:30", "2024-12-24 21:30:00"),
    ("12/25/2024 12:47:23", "2024-12-25 12:47:23"),
    ("2024-12-25T12:47:23Z", "2024-12-25 12:47:23"),
    ("junk", None), ("#N/A", None), ("2025-02-30 10:00:00", None), ("", None),
    ("٢٠٢٤-12-25 12:47:23", None),
]


COUNTS = [(" 12 ", 12), ("+5", 5), ("-5", -5), ("32767", 32767), ("32768", None), ("4114.5", None), ("1e3", None),
          ("1,000", None), ("12.0", None), (" 12", None), ("#DIV/0!", None), ("007", 7), ("", None)]


# Made-up message values for the test, including deliberately broken ones.
MESSAGES = [
    ('{"ServerDateTime":"2024-12-25 12:47:23.000","AnalogIN1":4114}', None),
    ('{"AnalogIN1":0,"ServerDateTime":"2024-12-25 12:47:23","AnalogIN2":7,"Diag":"été"}', None),
    ('{"ServerDateTime":"2024-12-25 12:47:23.000","AnalogIN1":-5}', "bad_count"),
    ('{"ServerDateTime":"2024-12-25 12:47:23.000","AnalogIN1":65536}', "bad_count"),
    ('{"ServerDateTime":"2024-12-25 12:47:23.000","AnalogIN1":"4114"}', "bad_count"),
    ('{"ServerDateTime":"2024-12-25 12:47:23.000","AnalogIN1":4114.0}', "bad_count"),
    ('{"ServerDateTime":"2024-12-25 12:47:23.000","AnalogIN1":null}', "missing_field"),
    ('{"ServerDateTime":"2024-12-25 12:47:23.000"}', "missing_field"),
    ('{"ServerDateTime":"2025-02-30 12:47:23","AnalogIN1":5}', "bad_timestamp"),
    ('{"ServerDateTime":"","AnalogIN1":5}', "bad_timestamp"),
    ('{"ServerDateTime":"2024-12-25 12:4', "malformed"),
    ("", "malformed"),
]


def test_message_decoding(spark):
    df = spark.createDataFrame([(b"350000000000001", v.encode()) for v, _ in MESSAGES], "key binary, value binary")
    got = {r.v: r._reason for r in decode_messages(df).select(F.col("value").cast("string").alias("v"), "_reason").collect()}
    assert got == dict(MESSAGES)


def test_encoding_round_trips(spark):
    df = spark.createDataFrame(
        [("a", _ts("2024-12-25 12:47:23.123999"), 4114), (None, _ts("2000-01-01 00:00:00"), 0)],
        "device_id string, ts timestamp_ntz, analog_in1 int",
    )
    enc = df.select("device_id", "ts", F.col("device_id").cast("binary").alias("key"), encode_value("ts", "analog_in1").alias("value"))
    values = sorted(r.value for r in enc.collect())
    assert values == [
        '{"ServerDateTime":"2000-01-01 00:00:00.000","AnalogIN1":0}',
        '{"ServerDateTime":"2024-12-25 12:47:23.123","AnalogIN1":4114}',
    ]
    back = decode_messages(enc.select("key", F.col("value").cast("binary").alias("value")))
    assert sorted((r.device_id or "", r.ts, r.analog_in1) for r in back.collect()) == [
        ("", _ts("2000-01-01 00:00:00"), 0), ("a", _ts("2024-12-25 12:47:23.123"), 4114)
    ]
