"""Delivery of this package to Python workers that can't import it yet."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

import tanklevel

_served: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Let the tasks of this session import ``tanklevel``, once per application."""
    context = spark.sparkContext
    if context.applicationId not in _served:
        root = Path(tanklevel.__file__).parent
        archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='tanklevel-code-')}/tanklevel", "zip", root.parent, root.name)
        context.addPyFile(archive)
        _served.add(context.applicationId)
