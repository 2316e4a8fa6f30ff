"""Round trips through CSV, Parquet snapshots, JDBC and per-user exports, and streams that
are stopped and restarted from their checkpoints."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import as_multiset
from usagelens.plans import jobs
from usagelens.plans import reports as R
from usagelens.schema import ENTRY9, ENTRY_COLUMNS, USAGE_LOG
from usagelens.sources import files as io
from usagelens.streaming import ingest as S


def _rows(df):
    return as_multiset([tuple(r) for r in df.select(*ENTRY_COLUMNS).collect()])


def test_csv_round_trip_keeps_tricky_text(spark, tmp_path):
    # Invented notes with quotes, commas, line breaks and padding.
    notes = ['say "hi", then\nleave', "  padded  ", "a\r\nb", "", None, "tab\tin"]
    rows = [(i, f"n{i}", "m", "t", "p", i, "r", n, dt.datetime(2025, 7, 7, 10, 0, 0, 123456))
            for i, n in enumerate(notes)]
    df = spark.createDataFrame(rows, ENTRY9)
    out = str(tmp_path / "csv")
    io.write_csv(df, out)
    back = {r.entry_id: r.notes for r in io.read_csv(spark, out, ENTRY9).collect()}
    for i, n in enumerate(notes):
        assert back[i] == n
    assert io.read_csv(spark, out, ENTRY9).where("entry_id = 0").first().ts.microsecond == 123456


def test_csv_round_trip_job_equals_entries(spark, sf0001):
    back = jobs.csv_round_trip(spark, sf0001)
    assert _rows(back) == _rows(jobs.entries(spark, sf0001))


def test_snapshot_refuses_its_input(spark, tmp_path):
    src = str(tmp_path / "snap")
    spark.range(5).write.parquet(src)
    df = spark.read.parquet(src)
    with pytest.raises(ValueError):
        io.write_snapshot(df, src)
    assert spark.read.parquet(src).count() == 5


def test_month_snapshot_and_export(spark, sf0001):
    snap = jobs.month_partitioned_snapshot(spark, sf0001)
    bad = snap.where(~F.col("month").eqNullSafe(F.to_date(F.date_trunc("month", "ts"))))
    assert bad.count() == 0
    exported = jobs.user_export(spark, sf0001)
    assert exported.where(F.col("export_name") != F.col("name")).count() == 0
    named = jobs.entries(spark, sf0001).where(F.col("name").isNotNull())
    assert exported.count() == named.count()
    assert exported.select("entry_id").distinct().count() == named.count()


def test_export_folders_hold_only_csv_files(spark, tmp_path):
    df = spark.createDataFrame([(1, "Ann"), (2, "ann"), (3, " Ann"), (4, None)], "entry_id bigint, name string")
    out = io.export_per_value(df, "name", str(tmp_path / "export"))
    folders = [f for f in os.scandir(out) if f.is_dir()]
    assert len(folders) == 3
    for folder in folders:
        assert [os.path.splitext(f)[1] for f in os.listdir(folder)] == [".csv"]


def test_jdbc_round_trip(spark, sf0001):
    back = jobs.jdbc_round_trip(spark, sf0001)
    assert back.rdd.getNumPartitions() > 1
    assert _rows(back) == _rows(jobs.entries(spark, sf0001))


def test_jdbc_round_trip_keeps_wall_clock_in_any_time_zone(spark, sf0001):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        back = jobs.jdbc_round_trip(spark, sf0001)
        assert _rows(back) == _rows(jobs.entries(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def _split_log(spark, data_dir: str, out: str, parts: int = 4) -> None:
    """Write the log as several files, each with some copies of rows from other files."""
    log = spark.read.schema(USAGE_LOG).parquet(os.path.join(data_dir, "usage_log.parquet"))
    for i in range(parts):
        part = log.where(F.abs(F.xxhash64("entry_id")) % parts == i)
        extra = log.where(F.abs(F.xxhash64("entry_id")) % parts == (i + 1) % parts).limit(5)
        part.unionByName(extra).coalesce(1).write.parquet(os.path.join(out, f"p{i}"))
        for f in os.listdir(os.path.join(out, f"p{i}")):
            if f.endswith(".parquet"):
                os.link(os.path.join(out, f"p{i}", f), os.path.join(out, f"log-{i}.parquet"))


def test_streams_equal_batch_after_restart(spark, sf0001, tmp_path):
    src = str(tmp_path / "src")
    os.makedirs(src)
    _split_log(spark, sf0001, src)
    entries = jobs.entries(spark, sf0001)

    def stream(max_files):
        return S.read_stream(spark, src, USAGE_LOG, "log-*.parquet", max_files)

    # First run sees two files, the restart the rest; copies span both runs.
    limited = str(tmp_path / "limited")
    os.makedirs(limited)
    for i in range(2):
        os.link(os.path.join(src, f"log-{i}.parquet"), os.path.join(limited, f"log-{i}.parquet"))
    cube, ck = str(tmp_path / "cube"), str(tmp_path / "ck")
    S.digest_cube_stream(S.read_stream(spark, limited, USAGE_LOG, "log-*.parquet", 1), cube, ck)
    for i in range(2, 4):
        os.link(os.path.join(src, f"log-{i}.parquet"), os.path.join(limited, f"log-{i}.parquet"))
    S.digest_cube_stream(S.read_stream(spark, limited, USAGE_LOG, "log-*.parquet", 1), cube, ck)
    got = S.digest_from_cube(S.latest_snapshot(spark, cube, S._CUBE_SCHEMA))
    # Four micro-batches over two runs; each run keeps only its newest snapshot.
    assert len([f for f in os.listdir(cube) if f.startswith("batch=")]) == 2
    want = R.digest_history(entries)
    assert as_multiset([tuple(r) for r in got.collect()]) == \
        as_multiset([tuple(r) for r in want.collect()])

    table, ck2 = str(tmp_path / "clean"), str(tmp_path / "ck2")
    S.clean_entries_stream(stream(1), table, ck2)
    S.clean_entries_stream(stream(1), table, ck2)
    assert _rows(S.read_clean_table(spark, table)) == _rows(entries)
    quarantined = S.read_quarantine(spark, table).count()
    assert quarantined == jobs.validate_entries(spark, sf0001).where("not is_valid").count()

    totals, ck3 = str(tmp_path / "totals"), str(tmp_path / "ck3")
    S.tool_day_totals_stream(stream(2), totals, ck3)
    got = S.latest_snapshot(spark, totals, S._TOOL_DAY_SCHEMA)
    want = (entries.where("ts is not null and ai_tool is not null")
            .groupBy(F.to_date("ts").alias("day"), "ai_tool")
            .agg(F.count(F.lit(1)).alias("n_entries"),
                 F.coalesce(F.sum("duration"), F.lit(0)).alias("total_duration")))
    assert as_multiset([tuple(r) for r in got.collect()]) == \
        as_multiset([tuple(r) for r in want.collect()])


def test_submission_intake_stream(spark, sf0001):
    got = jobs.stream_submission_intake(spark, sf0001)
    want = jobs.append_submissions(spark, sf0001)
    accepted = {r.entry_id for r in jobs.submission_outcomes(spark, sf0001).collect()
                if r.is_valid}
    assert {r.entry_id for r in got.collect()} == accepted
    assert _rows(got) == _rows(want.where(F.col("entry_id").isin(list(accepted))))
