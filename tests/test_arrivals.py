"""Logs stored as folders: streams resume when files arrive, appends survive an interruption."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from usagelens.functions.codes import decode_task_complexity
from usagelens.functions.timestamps import parse_ts
from usagelens.plans import jobs
from usagelens.sources import files


def add_files(df, folder, days_back=0):
    """Append ``df`` to a folder table and date its new files back."""
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    df.coalesce(2).write.mode("append").parquet(folder)
    for name in set(os.listdir(folder)) - before:
        when = time.time() - days_back * 86_400
        os.utime(os.path.join(folder, name), (when, when))


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("stream, batch", [
    (jobs.digest_stream, jobs.digest_history), (jobs.stream_clean_entries, jobs.clean_entries)])
def test_stream_reads_folders_and_resumes(spark, sf0001, tmp_path, stream, batch):
    log = spark.read.parquet(f"{sf0001}/usage_log.parquet")
    table = str(tmp_path / "usage_log.parquet")
    later = F.pmod(F.xxhash64("entry_id"), F.lit(3)) == 0
    add_files(log.where(~later), table, days_back=40)
    first = stream(spark, str(tmp_path))
    assert first.count() == batch(spark, str(tmp_path)).count() > 0
    add_files(log.where(later).union(log.limit(20)), table, days_back=30)
    found, expected = stream(spark, str(tmp_path)), batch(spark, str(tmp_path))
    assert found.count() == expected.count()
    if stream is jobs.stream_clean_entries:
        assert rows(found.select("entry_id")) == rows(expected.select("entry_id"))


def test_append_after_an_interrupted_write(spark, tmp_path):
    table, new = str(tmp_path / "entries"), spark.range(10).withColumnRenamed("id", "entry_id")
    os.makedirs(os.path.join(table, "_temporary", "0"))
    assert files.append_entries(spark, table, new) == 10
    assert files.append_entries(spark, table, new) == 0
    assert spark.read.parquet(table).count() == 10


def test_stored_text_is_read_exactly(spark):
    df = spark.createDataFrame([("2025-07-07\n", "0000000000002"), ("2025-07-07", "2")], "t string, c string")
    found = df.select(parse_ts("t").isNull(), decode_task_complexity("c")).collect()
    assert [r[0] for r in found] == [True, False]
    assert found[0][1] == found[1][1] != "2"


def test_csv_keeps_backslash_text(spark, tmp_path):
    df = spark.createDataFrame([("\\N", None), ("a,\"b\"\nc", "x")], "a string, b string")
    back = files.read_csv(spark, files.write_csv(df, str(tmp_path / "csv")), df.schema)
    assert rows(back) == rows(df)
