"""Jobs over landed workbook exports (``workbooks`` and ``sheet_cells``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tanklevel.operators import workbooks as wb
from tanklevel.settings import run_dir, tune_session
from tanklevel.sources.tables import read_table


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    tune_session(spark)
    return read_table(spark, data_dir, "workbooks"), read_table(spark, data_dir, "sheet_cells")


def classified_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Header resolution and every classified data row of all landed workbooks."""
    books, cells = _inputs(spark, data_dir)
    headers = wb.header_resolution(books, cells)
    return headers, wb.classify_rows(wb.scan_rows(books, cells, headers))


def header_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    books, cells = _inputs(spark, data_dir)
    return wb.header_resolution(books, cells)


def workbook_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    books, cells = _inputs(spark, data_dir)
    scanned = wb.scan_rows(books, cells, wb.header_resolution(books, cells))
    return scanned.select("file_id", "source_file", "row_number", "server_date_time", "analog_in1", "time_cell_type")


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    _, rows = classified_rows(spark, data_dir)
    return rows.select("file_id", "row_number", "ts")


def parse_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    _, rows = classified_rows(spark, data_dir)
    return rows.select("file_id", "row_number", rows["count"].alias("analog_in1"))


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    _, rows = classified_rows(spark, data_dir)
    return wb.accepted_rows(rows)


def rejected_rows(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Write rejected rows to a quarantine table and return it."""
    _, rows = classified_rows(spark, data_dir)
    out = wb.rejected_rows(rows)
    path = quarantine or os.path.join(run_dir(spark, "rejected_rows"), "quarantine")
    out.write.mode("append").parquet(path)
    return spark.read.schema(out.schema).parquet(path)


def load_summary(spark: SparkSession, data_dir: str, reports: str | None = None) -> DataFrame:
    """Per-workbook load accounting; the totals over all workbooks are written
    beside it (under the work folder unless ``reports`` is given)."""
    headers, rows = classified_rows(spark, data_dir)
    summary = wb.load_summary(headers, rows)
    path = reports or run_dir(spark, "load_summary")
    summary.write.mode("overwrite").parquet(os.path.join(path, "per_workbook"))
    written = spark.read.parquet(os.path.join(path, "per_workbook"))
    wb.load_totals(written).write.mode("overwrite").parquet(os.path.join(path, "totals"))
    return written


def duplicate_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    _, cells = _inputs(spark, data_dir)
    return wb.duplicate_workbooks(cells)


# ------------------------------------------------------------- reference SQL
# DuckDB statements of what the jobs above return, over the same tables.

HEADER_RESOLUTION_SQL = """WITH c AS (
  SELECT file_id, count(*) FILTER (WHERE value <> '') AS filled,
         min(col_number) FILTER (WHERE row_number = 1 AND value = 'ServerDateTime') AS time_col,
         min(col_number) FILTER (WHERE row_number = 1 AND value = 'AnalogIN1') AS count_col
  FROM sheet_cells WHERE sheet_name = 'Result 1' GROUP BY file_id)
SELECT w.file_id,
       CASE WHEN NOT coalesce(list_contains(w.sheet_names, 'Result 1'), false) THEN 'missing_sheet'
            WHEN coalesce(c.filled, 0) = 0 THEN 'empty_sheet'
            WHEN c.time_col IS NULL OR c.count_col IS NULL THEN 'missing_header'
            ELSE 'ok' END AS status,
       c.time_col, c.count_col
FROM workbooks w LEFT JOIN c USING (file_id)"""

DUPLICATE_WORKBOOKS_SQL = """WITH s AS (
  SELECT file_id, list((sheet_name, row_number, col_number, cell_type, value)
                       ORDER BY sheet_name, row_number, col_number, cell_type, value) AS cells
  FROM sheet_cells GROUP BY file_id),
g AS (SELECT file_id, min(file_id) OVER (PARTITION BY cells) AS original_file_id FROM s)
SELECT file_id, original_file_id FROM g WHERE file_id <> original_file_id"""

REFERENCE_CASES = {
    "header_resolution": (header_resolution, HEADER_RESOLUTION_SQL),
    "duplicate_workbooks": (duplicate_workbooks, DUPLICATE_WORKBOOKS_SQL),
}
