"""Readers of the stored tables, each with its explicit schema."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from usagelens.schema import TABLE_SCHEMAS
from usagelens.sources.log_store import read_log


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of a data folder as Parquet with its declared schema.

    Only the columns a plan uses are read, and its filters reach the scan.
    """
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


# Session settings that name another source of the log than the data folder's own table.
LOG_KIND = "spark.usagelens.log.kind"
LOG_LOCATION = "spark.usagelens.log.location"
LOG_URL = "spark.usagelens.log.url"


def read_usage_log(spark: SparkSession, data_dir: str, kind: str | None = None,
                   location: str | None = None, url: str | None = None) -> DataFrame:
    """The stored log: ``usage_log`` of the data folder, unless another source is named.

    ``kind`` is ``parquet``, ``csv`` or ``jdbc`` and ``location`` a path, or the database's table
    at ``url``. What isn't given comes from the session's settings. An unknown kind raises
    ``ValueError``.
    """
    kind = kind or spark.conf.get(LOG_KIND, None)
    if kind is None:
        return read_table(spark, data_dir, "usage_log")
    location = location or spark.conf.get(LOG_LOCATION, None) or table_path(data_dir, "usage_log")
    url = url or spark.conf.get(LOG_URL, None)
    return read_log(spark, kind, location, {"url": url} if url else None)


@contextmanager
def log_source(spark: SparkSession, kind: str | None, location: str | None = None,
               url: str | None = None) -> Iterator[None]:
    """Let every job started inside read the log from this source (nothing changes without a kind).

    Besides the kinds of ``read_usage_log``, ``stored`` names a clean log kept by weekly loads.
    """
    settings = {LOG_KIND: kind, LOG_LOCATION: location, LOG_URL: url} if kind else {}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        _set(spark, settings)
        yield
    finally:
        _set(spark, before)


def _set(spark: SparkSession, settings: dict[str, str | None]) -> None:
    for k, v in settings.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)
