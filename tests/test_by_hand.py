"""Expected results worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from usagelens.functions import decode_task_complexity, decode_workflow_impact
from usagelens.operators import filters, metrics, trends
from usagelens.plans import jobs, reports
from usagelens.streaming import ingest

NOW = dt.datetime(2025, 9, 8, 8)
DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def log(spark):
    return spark.createDataFrame([
        (1, "Ann", "M", "A", "x", 10, NOW - 7 * DAY), (2, "ann", "M", "A", "x", None, NOW - 7 * DAY - DAY / 86_400),
        (3, "Ann", "m", "B", "y", 5, NOW + 30 * DAY), (4, None, "M ", "B", None, None, NOW - DAY),
        (5, "Bo", None, None, "y", 30, None), (6, "Ann", "M", "A", "y", -4, NOW)],
        "entry_id bigint, name string, manager string, ai_tool string, purpose string, duration bigint, ts timestamp_ntz")


def found(df):
    return {tuple(r) for r in df.collect()}


def test_legacy_codes(spark):
    texts = ["1", " 2.0", "3", "4", "5", "6", "0", "Easy", "easy", "", None, "2.5", "-1"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        decode_workflow_impact("t").alias("w"), decode_task_complexity("t").alias("c")).collect()
    assert [r.w for r in rows] == [
        "Little to none", "Minor improvement", "Moderate improvement", "Considerable improvement",
        "Significant improvement", *texts[5:]]
    assert [r.c for r in rows] == ["Easy", "Medium", "Hard", *texts[3:]]


def test_filters(spark, log):
    assert {r.entry_id for r in filters.filter_manager(log, "M").collect()} == {1, 2, 6}
    asked = [spark.createDataFrame([(i,) for i in ids], "entry_id bigint") for ids in ([1, 1, 99], [None], [4, 1])]
    assert sorted(r.entry_id for r in filters.lookup_entries(log, *asked).collect()) == [1, 4]


def test_averages_and_counts(log):
    assert found(metrics.avg_duration_per_tool(log)) == {("A", 3.0), ("B", 5.0)}
    assert found(metrics.submission_count(log)) == {("Ann", 3), ("ann", 1), ("Bo", 1)}


def test_bundle_and_digest(log):
    assert found(reports.basic_stats(log)) == {
        ("total_entries", None, 6), ("avg_duration", None, 41 / 4), ("avg_duration_per_tool", "A", 3),
        ("avg_duration_per_tool", "B", 5), ("total_duration_per_tool", "A", 6), ("total_duration_per_tool", "B", 5),
        ("purpose_distribution", "x", 2), ("purpose_distribution", "y", 3)}
    # Entry 2 is one second too old; entry 3 lies in the future and counts.
    assert found(reports.weekly_digest(log, str(NOW))) == {
        ("total_entries", None, 4), ("avg_duration", None, 11 / 3), ("avg_duration_per_tool", "A", 3),
        ("avg_duration_per_tool", "B", 5), ("total_duration_per_tool", "A", 6), ("total_duration_per_tool", "B", 5),
        ("purpose_distribution", "x", 1), ("purpose_distribution", "y", 2), ("purpose_share", "x", 100 / 3),
        ("purpose_share", "y", 200 / 3)}
    assert reports.weekly_digest(log, "2030-01-01 00:00:00").count() == 0


def test_gaps_are_filled_per_scope(log):
    days = found(trends.daily_counts(log.where("ts < '2025-09-09'"), ["manager"]))
    assert days == {("M", dt.date(2025, 9, 1), 2), ("M ", dt.date(2025, 9, 7), 1), ("M", dt.date(2025, 9, 8), 1),
                    *(("M", dt.date(2025, 9, d), 0) for d in range(2, 8))}
    weeks = found(trends.weekly_avg_duration(log))
    assert weeks == {(dt.date(2025, 9, 7), 10.0), (dt.date(2025, 9, 14), -4.0), (dt.date(2025, 9, 21), None),
                     (dt.date(2025, 9, 28), None), (dt.date(2025, 10, 5), None), (dt.date(2025, 10, 12), 5.0)}


@pytest.mark.parametrize("job", [jobs.dashboard_all, jobs.dashboard_by_user])
def test_dashboards_expand_the_log_once(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Expand") == 1


def test_streamed_totals_keep_no_state_and_survive_a_retry(spark, sf0001, tmp_path):
    out = str(tmp_path / "cube")
    query = ingest.digest_cube_stream(ingest.read_table_stream(spark, sf0001, "usage_log", ingest.USAGE_LOG),
                                      out, str(tmp_path / "checkpoint"))
    assert query.lastProgress.stateOperators == []
    sink = ingest._totals_sink(str(tmp_path / "t"), ["k"], {"n": F.count(F.lit(1))}, "k string, n bigint", [])
    batches = [[(1, "a"), (2, "a"), (2, "a")], [(2, "a"), (3, "b")], [(1, "a"), (4, "a")], []]
    for number in (0, 0, 1, 1, 2, 2, 3):  # every batch but the last is tried again
        sink(spark.createDataFrame(batches[number], "entry_id bigint, k string"), number)
    assert found(ingest.latest_snapshot(spark, str(tmp_path / "t"), "k string, n bigint")) == {("a", 3), ("b", 1)}
