"""Reading logs under their stored spellings and backends, and stamping form values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from usagelens.operators.changes import stamp_entries
from usagelens.schema import USAGE_LOG
from usagelens.sources import log_store as L

# A made-up CSV written the way the application stores its log, with a note spanning lines.
CSV = '''Name,Manager,AI Tool,Purpose,Duration,Result/Outcome,Notes,Timestamp,Workflow Impact
Ana,M1,T1,Writing,15,ok,"two
lines, ""quoted""",2025-07-07T10:00:00.123456,2
Bo,M2,T2,Research,x,done,,2025-07-08 09:00:00,
'''


def test_csv_with_logical_headers(spark, tmp_path):
    path = tmp_path / "log.csv"
    path.write_text(CSV)
    df = L.read_log_csv(spark, str(path))
    assert df.schema == USAGE_LOG
    rows = {r.name: r for r in df.collect()}
    assert rows["Ana"].ai_tool == "T1" and rows["Ana"].notes == 'two\nlines, "quoted"'
    assert rows["Ana"].workflow_impact == "2" and rows["Ana"].duration == 15
    assert rows["Bo"].duration is None and rows["Bo"].notes is None
    assert rows["Ana"].ts == "2025-07-07T10:00:00.123456"


def test_missing_markers_are_optional(spark, tmp_path):
    path = tmp_path / "log.csv"
    path.write_text("Name,Manager,Notes\nAna,N/A,NA\nBo,M2,None\n")
    plain = {r.name: (r.manager, r.notes) for r in L.read_log_csv(spark, str(path)).collect()}
    assert plain == {"Ana": ("N/A", "NA"), "Bo": ("M2", "None")}
    marked = L.read_log_csv(spark, str(path), L.MISSING_MARKERS).collect()
    assert {r.name: (r.manager, r.notes) for r in marked} == {"Ana": (None, None),
                                                              "Bo": ("M2", None)}


def test_missing_csv_is_an_empty_log(spark, tmp_path):
    df = L.read_log_csv(spark, str(tmp_path / "absent.csv"))
    assert df.count() == 0 and df.schema == USAGE_LOG


def test_both_spellings_coalesce(spark):
    df = spark.createDataFrame([(1, "T1", None), (2, None, "T2")],
                               "rowid bigint, AI_Tool string, `AI Tool` string")
    got = {r.entry_id: r.ai_tool for r in L.conform_columns(df).collect()}
    assert got == {1: "T1", 2: "T2"}


def test_upgrade_is_idempotent_and_stored_names_round_trip(spark):
    old = spark.createDataFrame([(1, "Ana")], "entry_id bigint, name string")
    once = L.upgrade_schema(old)
    assert set(once.columns) == set(USAGE_LOG.fieldNames())
    assert L.upgrade_schema(once).columns == once.columns
    stored = L.to_stored_columns(once)
    assert "AI_Tool" in stored.columns and "Timestamp" in stored.columns
    assert L.conform_columns(stored).collect() == L.conform_columns(once).collect()


def test_backend_by_name(spark, tmp_path):
    out = str(tmp_path / "pq")
    spark.createDataFrame([(1, "Ana")], "rowid bigint, Name string").write.parquet(out)
    assert L.read_log(spark, "Parquet", out).first().name == "Ana"
    with pytest.raises(ValueError):
        L.read_log(spark, "sqlite", out)


def test_generations_with_conflicting_types(spark):
    a = spark.createDataFrame([(1, "3")], "entry_id bigint, workflow_impact string")
    b = spark.createDataFrame([(2, 4)], "rowid bigint, Workflow_Impact int")
    got = {r.entry_id: r.workflow_impact for r in L.union_generations(a, b).collect()}
    assert got == {1: "3", 2: "4"}


def test_stamp_entries(spark):
    df = spark.createDataFrame([(1, " Ana ", "M", "T", "P", 5, "r", "")],
                               "entry_id bigint, name string, manager string, ai_tool string, "
                               "purpose string, duration bigint, result_outcome string, "
                               "notes string")
    fixed = stamp_entries(df, "2025-07-07 10:00:00").first()
    assert fixed.ts == dt.datetime(2025, 7, 7, 10) and fixed.name == " Ana "
    assert stamp_entries(df).where(F.col("ts").isNotNull()).count() == 1
