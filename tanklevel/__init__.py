"""Fuel-level analytics for tank-sensor fleets on Apache Spark.

Raw analog counts from tank probes are loaded from spreadsheet exports and a
message topic, kept as a month-partitioned Parquet store, calibrated to litres,
smoothed with an exponentially time-decayed average and looked up at requested
times.  Every job is a DataFrame plan; see the subpackages:

* ``functions`` - column expressions (calibration, calendar keys, parsing, JSON)
* ``operators`` - DataFrame-to-DataFrame operators (smoothing, as-of lookup, reports)
* ``sources``   - table readers, the reading store, workbooks and the topic
* ``streaming`` - Structured Streaming jobs (ingest, live aggregates, request serving)
* ``plans``     - end-to-end jobs that take ``(spark, data_dir)`` and return a DataFrame
"""

__version__ = "0.1.0"
