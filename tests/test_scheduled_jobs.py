"""Jobs that run on a schedule: they resume after a stop, take parameters and keep stored tables."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from usagelens.__main__ import main
from usagelens.plans import jobs
from usagelens.schema import ENTRIES
from usagelens.sources import files
from usagelens.sources.stored_entries import load_arrivals, load_history, read_stored_entries
from usagelens.sources.tables import log_source, read_usage_log

STEPS = ["named_entries", "log", "submissions", "edits", "deletes", "duplicates", "figures"]


def rows(df):
    return sorted(map(str, df.collect()))


def test_monday_run_resumes_after_any_step(spark, sf0001, tmp_path, monkeypatch):
    data = str(tmp_path / "data")
    shutil.copytree(sf0001, data)
    real, finished, home = jobs.finished_step, [], []

    def stopped_before(step):
        def run(spark, folder, name, result):
            if name == step:
                # What a stopped write leaves behind: a folder without the marker of success.
                os.makedirs(os.path.join(folder, name, "stopped", "_temporary"))
                raise KeyboardInterrupt
            home.append(folder)
            finished.append(name)
            return real(spark, folder, name, result)
        return run

    for step in STEPS:
        monkeypatch.setattr(jobs, "finished_step", stopped_before(step))
        with pytest.raises(KeyboardInterrupt):
            jobs.monday_run(spark, data)
    monkeypatch.setattr(jobs, "finished_step", real)
    found = jobs.monday_run(spark, data)
    assert set(finished) == set(STEPS) - {"figures"} and len(set(home)) == 1
    for step in STEPS:  # every step was written once, however often the job started
        done = [d for d in os.listdir(os.path.join(home[0], step)) if d != "stopped"]
        assert len(done) == 1, step
    assert rows(found) == rows(jobs.monday_run(spark, sf0001))
    log = spark.read.parquet(os.path.join(home[0], "log"), recursiveFileLookup=True)
    assert rows(log) == rows(jobs.apply_change_batch(spark, data))


def test_monday_run_takes_time_and_source(spark, sf0001, tmp_path):
    csv = str(tmp_path / "log_csv")
    files.write_csv(spark.read.parquet(f"{sf0001}/usage_log.parquet"), csv)
    assert rows(jobs.monday_run(spark, sf0001, log_kind="csv", log_location=csv)) == rows(
        jobs.monday_run(spark, sf0001))
    earlier = jobs.monday_run(spark, sf0001, as_of="2025-12-01 08:00:00")
    total = earlier.where("panel = 'total_entries'")
    by_manager = total.where("scope IS NOT NULL").agg(F.sum("value")).first()[0]
    assert total.where("scope IS NULL").first().value >= by_manager > 0
    with pytest.raises(ValueError, match="unknown backend"):
        jobs.monday_run(spark, sf0001, log_kind="spreadsheet")


def test_command_line_passes_parameters_and_the_source(spark, sf0001, tmp_path, capsys):
    digest, tools, csv = (str(tmp_path / n) for n in ("digest", "tools", "log"))
    assert main(["run", "weekly_digest", sf0001, digest, "--set", "as_of=2025-12-01 08:00:00"]) == 0
    assert rows(spark.read.parquet(digest)) == rows(jobs.weekly_digest(spark, sf0001, "2025-12-01 08:00:00"))
    files.write_csv(read_usage_log(spark, sf0001).where("ai_tool = 'Quillmate'"), csv)
    assert main(["run", "tool_effectiveness", sf0001, tools, "--log", "csv", csv]) == 0
    assert [r.ai_tool for r in spark.read.parquet(tools).collect()] == ["Quillmate"]
    assert jobs.tool_effectiveness(spark, sf0001).count() > 1  # the source held for that run only
    with pytest.raises(SystemExit):
        main(["run", "overall_stats", sf0001, "--set", "as_of=2025-12-01"])
    assert "has no parameter as_of" in capsys.readouterr().err


def entry(i, ts, **more):
    return tuple({"entry_id": i, "ts": ts, **more}.get(f) for f in ENTRIES.names)


def test_loads_add_each_entry_once(spark, tmp_path):
    home = str(tmp_path / "store")
    monday = dt.datetime(2025, 9, 1, 8)
    entries = spark.createDataFrame(
        [entry(1, dt.datetime(2025, 8, 30)), entry(2, dt.datetime(2025, 8, 31)), entry(3, None),
         entry(4, dt.datetime(2025, 9, 2)), entry(5, dt.datetime(2025, 9, 3))], ENTRIES)
    at = [(1, monday - dt.timedelta(seconds=1)), (1, monday + dt.timedelta(days=3)), (2, monday),
          (4, monday + dt.timedelta(days=1)), (5, monday + dt.timedelta(days=8)), (9, monday)]
    arrivals = spark.createDataFrame(at, "entry_id bigint, arrived_at timestamp_ntz")
    load_arrivals(entries, arrivals, home, until="2025-09-01")
    assert {r.entry_id for r in read_stored_entries(spark, home).collect()} == {1, 3}
    august = sorted(os.listdir(f"{home}/entries/month=2025-08-01"))
    # A load that was stopped after its write, before it was recorded, is completed by the next.
    shutil.copytree(f"{home}/loads", str(tmp_path / "loads_before"))
    load_arrivals(entries, arrivals, home, until="2025-09-08")
    shutil.move(f"{home}/loads", str(tmp_path / "loads_after"))
    shutil.copytree(str(tmp_path / "loads_before"), f"{home}/loads")
    load_arrivals(entries, arrivals, home)
    load_arrivals(entries, arrivals, home)
    stored = read_stored_entries(spark, home)
    assert sorted(r.entry_id for r in stored.collect()) == [1, 2, 3, 4, 5]
    assert set(august) < set(os.listdir(f"{home}/entries/month=2025-08-01"))
    week, aug, sep = dt.timedelta(days=7), dt.date(2025, 8, 1), dt.date(2025, 9, 1)
    assert {tuple(r) for r in load_history(stored).collect()} == {
        (None, None, 1, 1), (monday, aug, 1, 1), (monday + week, aug, 1, 2), (monday + week, sep, 1, 1),
        (monday + 2 * week, sep, 1, 2)}


def test_reports_read_the_stored_log_without_deduplication(spark, sf0001, tmp_path):
    home = str(tmp_path / "store")
    load_arrivals(jobs.entries(spark, sf0001), spark.read.parquet(f"{sf0001}/log_arrivals.parquet"), home)
    names = ["tool_effectiveness", "dashboard_all", "weekly_digest", "filter_user", "digest_history"]
    raw = {n: rows(getattr(jobs, n)(spark, sf0001)) for n in names}
    with log_source(spark, "stored", home):
        assert {n: rows(getattr(jobs, n)(spark, sf0001)) for n in names} == raw
        plan = jobs.tool_effectiveness(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        recent = jobs.last_n_days(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "entry_id" not in plan and "Exchange" not in recent
