"""Running functions of this package in Spark's Python workers."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

PACKAGE = "usagelens"
_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package's source to the executors, once per application.

    Does nothing where it was submitted as an archive (``--py-files``): they have it already.
    """
    context, folder = spark.sparkContext, os.path.dirname(os.path.dirname(__file__))
    if context.applicationId in _shipped or not os.path.isdir(folder):
        return
    archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(), PACKAGE), "zip",
                                  os.path.dirname(folder), os.path.basename(folder))
    context.addPyFile(archive)
    _shipped.add(context.applicationId)


def map_batches(rows: DataFrame, run: Callable, schema: str | StructType) -> DataFrame:
    """``rows.mapInArrow`` for a function that uses this package."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(run, schema)
