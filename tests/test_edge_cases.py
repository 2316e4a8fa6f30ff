"""Hand-checked results on a seven-entry log with padding, NULLs, junk times and zero
durations, plus the odd copy of the tables (repeats, NULLs, repeated keys)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from usagelens.functions import parse_ts, same_person, strip_ws
from usagelens.operators import changes as X
from usagelens.operators import clean as C
from usagelens.operators import metrics as M
from usagelens.operators import trends as T
from usagelens.plans import jobs
from usagelens.plans import reports as R
from usagelens.schema import USAGE_LOG

# A made-up log: names, managers and texts are invented for the test.
ROWS = [
    (1, "Ana", "M1", "T1", "Development", 10, "ok", None, "2024-01-01 09:00:00"),
    (2, "ana\t", "M1", "T2", "Development", 20, "ok", None, "2024-01-07T23:59:59.500000"),
    (3, "Bo", "M2", "T1", "Writing", 30, "ok", None, "2024-01-08 00:00:00"),
    (4, "Bo", None, "T1", "Writing", None, "ok", None, "2024-01-08 12:00:00"),
    (5, "Cy", "M2", None, "Research", 0, "ok", None, "junk"),
    (6, "Cy", "M2", "T3", None, None, "\t", None, "2024-01-24 00:00:00"),
    (7, "Ana", "M1", "T2", "Writing", 0, "ok", None, "2024-01-24 10:00:00"),
]


@pytest.fixture(scope="module")
def log(spark):
    full = [(*r, None, None, None, None) for r in ROWS]
    return spark.createDataFrame(full, USAGE_LOG)


@pytest.fixture(scope="module")
def entries(log):
    return C.clean_entries(log)


def _d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def test_validation_first_failing_rule(entries):
    got = {r.entry_id: r.error for r in X.validate_entries(entries).collect()}
    assert got == {1: None, 2: None, 3: None, 4: "missing_field", 5: "missing_field",
                   6: "missing_field", 7: "bad_duration"}


def test_display_date_and_parse(log):
    got = {r.entry_id: r.display_date for r in C.display_dates(log).collect()}
    assert got[2] == "01/07/2024" and got[5] == "junk"
    ts = {r.entry_id: r.ts for r in C.parse_timestamps(log).collect()}
    assert ts[2] == dt.datetime(2024, 1, 7, 23, 59, 59, 500000) and ts[5] is None


def test_parse_accepts_only_the_stated_forms(spark):
    cases = {
        "2025-07-07": dt.datetime(2025, 7, 7),
        "2025-07-07 10:00:00": dt.datetime(2025, 7, 7, 10),
        "2025-07-07T10:00:00.123456": dt.datetime(2025, 7, 7, 10, 0, 0, 123456),
        "2025-07-07T10:00:00Z": dt.datetime(2025, 7, 7, 10),
        "2025-07-07T10:00:00-05:00": dt.datetime(2025, 7, 7, 10),
        "2025-07-07 10:00:00.5+01:00": dt.datetime(2025, 7, 7, 10, 0, 0, 500000),
        "0202-07-07 10:00:00": dt.datetime(202, 7, 7, 10),
        "2025-13-01 09:00:00": None, "2025-02-30": None, "2025-7-7": None,
        "2025-07-07 10:00": None, "2025-07-07T10:00:00.1234567": None, " 2025-07-07": None,
        "2025-07-07Z": None, "31/12/2025 10:00": None, "NaT": None, "": None, "0": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.t for r in df.select("s", parse_ts("s").alias("t")).collect()}
    assert got == cases


def test_last_n_days_and_filters(entries):
    recent = R.last_n_days(entries, "2024-01-31 00:00:00", 7)
    assert sorted(r.entry_id for r in recent.collect()) == [6, 7]
    mine = entries.where(F.col("name") == "Ana")
    assert sorted(r.entry_id for r in mine.collect()) == [1, 7]


def test_ownership_ignores_case_and_padding(spark, entries):
    got = entries.select("entry_id", same_person(F.lit("ANA"), F.col("name")).alias("ok"))
    assert sorted(r.entry_id for r in got.collect() if r.ok) == [1, 2, 7]
    blank = spark.createDataFrame([(" ", "x"), (None, "x"), ("x", None)], "a string, n string")
    assert not any(r.ok for r in blank.select(same_person("a", "n").alias("ok")).collect())


def test_delete_only_by_owner(spark, entries):
    reqs = spark.createDataFrame([(1, 2, "ANA"), (2, 3, "ANA"), (3, 99, "ANA"), (4, 2, None)],
                                 "req_id bigint, entry_id bigint, actor string")
    log, out = X.delete_entries(C.entry_view(entries), reqs)
    assert sorted(r.entry_id for r in log.collect()) == [1, 3, 4, 5, 6, 7]
    assert {r.req_id: r.status for r in out.collect()} == {
        1: "deleted", 2: "not_owner", 3: "unknown_entry", 4: "not_owner"}


def test_statistics(entries):
    assert [tuple(r) for r in M.overall_stats(entries).collect()] == [(7, 12.0)]
    assert {r.ai_tool: r.total_duration for r in M.total_duration_per_tool(entries).collect()} \
        == {"T1": 40, "T2": 20, "T3": 0}
    assert [tuple(r) for r in M.purpose_distribution(entries).collect()] == [
        ("Writing", 3), ("Development", 2), ("Research", 1)]
    eff = {r.ai_tool: (r.avg_duration, r.n_tasks) for r in M.tool_effectiveness(entries).collect()}
    assert eff == {"T1": (20.0, 2), "T2": (10.0, 2), "T3": (None, 0)}
    mgr = {r.manager: (r.n_tasks, r.avg_duration) for r in M.manager_insights(entries).collect()}
    assert mgr == {"M1": (3, 10.0), "M2": (2, 15.0)}
    pur = {r.purpose: (r.n_tasks, r.avg_duration) for r in M.purpose_insights(entries).collect()}
    assert pur == {"Development": (2, 15.0), "Research": (1, 0.0), "Writing": (2, 15.0)}
    heat = {(r.purpose, r.ai_tool): r.avg_duration
            for r in M.purpose_tool_heatmap(entries).collect()}
    assert heat == {("Development", "T1"): 10.0, ("Development", "T2"): 20.0,
                    ("Writing", "T1"): 30.0, ("Writing", "T2"): 0.0}
    assert [r.manager for r in M.distinct_managers(entries).collect()] == ["M1", "M2"]


def test_median_even_and_odd(spark):
    df = spark.createDataFrame(
        [("a", "x", v) for v in (1, 2, 3, 10)] + [("b", "x", v) for v in (5, 1, 9)]
        + [("c", "x", None)], "manager string, ai_tool string, duration bigint")
    got = {r.manager: r.value for r in
           M.pivot_table(df, "manager", "ai_tool", "duration", "median").collect()}
    assert got == {"a": 2.5, "b": 5.0}


def test_daily_and_weekly_gap_filling(entries):
    days = {r.day: r.n_entries for r in T.daily_counts(entries).collect()}
    assert len(days) == 24 and sum(days.values()) == 6
    assert days[_d("2024-01-08")] == 2 and days[_d("2024-01-15")] == 0
    weeks = {r.week_end: r.avg_duration for r in T.weekly_avg_duration(entries).collect()}
    assert weeks == {_d("2024-01-07"): 15.0, _d("2024-01-14"): 30.0, _d("2024-01-21"): None,
                     _d("2024-01-28"): 0.0}


def test_dashboard_panels_equal_their_operators(entries):
    dash = R.dashboard(entries)
    eff = {(r.key1, r.metric): r.value
           for r in dash.where("panel = 'tool_effectiveness'").collect()}
    assert eff[("T3", "n_tasks")] == 0.0 and eff[("T3", "avg_duration")] is None
    days = dash.where("panel = 'daily_counts'").count()
    assert days == 24


def test_strip_matches_python(spark):
    texts = ["　a b ", "\x1c\x1dx\x1e\x1f", "\n\t y \r", "​z"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.t for r in df.select(strip_ws("s").alias("t")).collect()]
    assert got == [t.strip() for t in texts]


def test_odd_tables_run_and_keep_one_row_per_entry(spark, odd):
    e = jobs.entries(spark, odd)
    assert e.count() == e.select("entry_id").distinct().count()
    assert jobs.dashboard_by_user(spark, odd).count() > 0
    out = jobs.edit_outcomes(spark, odd)
    assert out.count() == jobs._requests(spark, odd, "edit_requests").count()


def test_time_saved_needs_both_times(entries):
    timed = (entries.withColumn("time_without_ai", F.expr("CASE WHEN entry_id < 5 THEN 25 END"))
             .withColumn("satisfaction", F.expr("CASE WHEN entry_id <> 3 THEN 4 END")))
    assert {tuple(r) for r in M.time_saved_report(timed).collect()} == {
        ("overall", None, None, 3, 25.0, 20.0, 5.0),
        ("tool", "T1", None, 2, 25.0, 20.0, 5.0), ("tool", "T2", None, 1, 25.0, 20.0, 5.0),
        ("purpose_tool", "Development", "T1", 1, 25.0, 10.0, 15.0),
        ("purpose_tool", "Development", "T2", 1, 25.0, 20.0, 5.0),
        ("purpose_tool", "Writing", "T1", 1, 25.0, 30.0, -5.0),
        ("satisfaction", "4", None, 2, 25.0, 15.0, 10.0)}
    assert M.time_saved_report(entries).isEmpty()
