"""The level lookup reads the readings once, whether or not it picks the days asked about first."""

import re
from tanklevel.plans import store_reports as sr


def test_counts_are_read_once(spark, small_dir):
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = sr.levels_at_targets(spark, small_dir)._jdf.queryExecution().explainString(mode)
    assert len(re.findall(r"ReadSchema: struct<[^>]*analog_in1", plan)) == 1
