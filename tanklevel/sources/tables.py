"""Declared schemas of the input tables and a reader that never infers them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    # Month-partitioned store of raw readings.
    "fuel_readings": (
        "device_id STRING, ts TIMESTAMP_NTZ, analog_in1 INT, ym INT, load_id STRING, ingested_at TIMESTAMP"
    ),
    # The reading topic, as a topic source delivers it.
    "sensor_messages": (
        "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
        "broker_ts TIMESTAMP, timestamp_type INT"
    ),
    # Topic records as this library writes them to a message folder: the
    # topic columns plus optional record headers.
    "topic_records": (
        "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
        "broker_ts TIMESTAMP, timestamp_type INT, headers ARRAY<STRUCT<key: STRING, value: BINARY>>"
    ),
    # Spreadsheet exports in the landing folder, and their non-empty cells.
    "workbooks": (
        "file_id BIGINT, source_file STRING, device_id STRING, landed_at TIMESTAMP, "
        "date_system INT, sheet_names ARRAY<STRING>"
    ),
    "sheet_cells": (
        "file_id BIGINT, sheet_name STRING, row_number BIGINT, col_number INT, cell_type STRING, value STRING"
    ),
    # Logged fuel-level requests and the sensor registry.
    "level_requests": "request_id BIGINT, device_id STRING, target_ts TIMESTAMP_NTZ, requested_at TIMESTAMP",
    "tank_devices": (
        "device_id STRING, vehicle_code STRING, sensor_model STRING, tank_litres DOUBLE, "
        "installed_at TIMESTAMP_NTZ, retired_at TIMESTAMP_NTZ, fitter_note STRING"
    ),
    # Measured points of the sensors' own calibration curves.
    "tank_calibrations": "point_id BIGINT, device_id STRING, calibrated_at TIMESTAMP_NTZ, litres INT, analog_in1 INT",
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def stream_path(data_dir: str, name: str) -> str:
    """The table's path for a stream, which takes one file only from a pattern, and a folder from either."""
    return table_path(data_dir, name)[:-1] + "[t]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
