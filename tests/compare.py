"""Result comparison helpers: Spark jobs against DuckDB statements."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pandas as pd

TABLES = ["fuel_readings", "sensor_messages", "workbooks", "sheet_cells", "level_requests", "tank_devices", "tank_calibrations", "events"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(v, digits: int):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        r = round(v, digits) + 0.0
        return int(r) if r.is_integer() else r
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item"):
        return _canon(v.item(), digits)
    return v


def rows_of_spark(df) -> list[tuple]:
    pdf = df.toPandas()
    return [tuple(r) for r in pdf.itertuples(index=False, name=None)]


def rows_of_duck(con, sql: str, columns: list[str]) -> list[tuple]:
    pdf = con.sql(sql).df()
    pdf = pdf[columns]
    return [tuple(r) for r in pdf.itertuples(index=False, name=None)]


def same_rows(left: list[tuple], right: list[tuple], digits: int = 6) -> tuple[bool, str]:
    a = Counter(tuple(_canon(v, digits) for v in r) for r in left)
    b = Counter(tuple(_canon(v, digits) for v in r) for r in right)
    if a == b:
        return True, ""
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    return False, f"{sum(a.values())} vs {sum(b.values())} rows; only spark: {only_a}; only duckdb: {only_b}"
