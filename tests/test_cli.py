"""The command line lists the jobs and writes a job's result into a new folder."""

from __future__ import annotations

import os

from usagelens.__main__ import _jobs, main


def test_every_job_is_listed_with_a_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(_jobs()) >= 79
    assert all(": " in line for line in lines)


def test_run_writes_parquet(spark, sf0001, tmp_path):
    out = str(tmp_path / "result")
    assert main(["run", "tool_effectiveness", sf0001, out]) == 0
    back = spark.read.parquet(out)
    assert back.columns == ["ai_tool", "avg_duration", "n_tasks"] and back.count() > 0
    assert os.path.exists(os.path.join(out, "_SUCCESS"))


def test_run_writes_csv_and_refuses_an_existing_folder(spark, sf0001, tmp_path):
    import pytest

    from usagelens.schema import ENTRY9
    from usagelens.sources.files import read_csv

    out = str(tmp_path / "entries_csv")
    assert main(["run", "filter_user", sf0001, out, "--format", "csv"]) == 0
    back = read_csv(spark, out, ENTRY9)
    assert back.count() == spark.read.parquet(f"{sf0001}/usage_log.parquet") \
        .where("name = 'Maelis Ondragh'").select("entry_id").distinct().count()
    with pytest.raises(Exception):
        main(["run", "filter_user", sf0001, out, "--format", "csv"])
