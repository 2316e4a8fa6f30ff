"""Approximate answers within their stated error, and learned views held to their purpose."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from usagelens.functions import week_end
from usagelens.functions.text import WHITE_SPACE as WS
from usagelens.plans import jobs


def test_distinct_user_estimates_within_five_percent(spark, sf001):
    e = jobs.entries(spark, sf001)
    exact = {r.ai_tool: r.n for r in e.where("ai_tool is not null").groupBy("ai_tool")
             .agg(F.count_distinct("name").alias("n")).collect()}
    for r in jobs.approx_distinct_users_per_tool(spark, sf001).collect():
        assert abs(r.n_users_est - exact[r.ai_tool]) <= 0.05 * exact[r.ai_tool]
    weekly = {r.w: r.n for r in e.where("ts is not null and name is not null")
              .groupBy(week_end("ts").alias("w")).agg(F.count_distinct("name").alias("n"))
              .collect()}
    for r in jobs.approx_weekly_active_users(spark, sf001).collect():
        assert abs(r.n_users_est - weekly[r.week_end]) <= 0.05 * weekly[r.week_end]


def test_quantiles_within_rank_error(spark, sf001):
    durations = {}
    for r in jobs.entries(spark, sf001).where("ai_tool is not null and duration is not null") \
            .select("ai_tool", "duration").collect():
        durations.setdefault(r.ai_tool, []).append(r.duration)
    for r in jobs.approx_duration_quantiles(spark, sf001).collect():
        vals = durations[r.ai_tool]
        n = len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vals
            assert sum(x <= v for x in vals) >= (q - 0.01) * n
            assert sum(x < v for x in vals) <= (q + 0.01) * n


def test_top_users_within_bounds(spark, sf001):
    counts = {r.name: r.n for r in jobs.entries(spark, sf001).where("name is not null")
              .groupBy("name").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    c10 = sorted(counts.values(), reverse=True)[9]
    got = jobs.approx_top_users(spark, sf001).collect()
    assert [r.rank for r in got] == list(range(1, 11))
    listed = {r.name for r in got}
    for r in got:
        assert counts[r.name] >= c10 - 0.002 * n
        assert abs(r.n_entries_est - counts[r.name]) <= 0.001 * n
    assert {x for x, c in counts.items() if c > c10 + 0.002 * n} <= listed


def test_purposes_are_predicted_from_stored_features(spark, sf0001):
    read = jobs.purpose_classifier(spark, sf0001).inputFiles()
    assert read
    assert not [f for f in read if "usage_log" in f]


def test_forecast_and_segments_cover_every_tool_and_user(spark, sf001):
    fc = jobs.weekly_entries_forecast(spark, sf001)
    assert fc.where("forecast_entries < 0").count() == 0
    assert fc.select("horizon").distinct().count() == 4
    seg = jobs.user_tool_clusters(spark, sf001)
    users = jobs.entries(spark, sf001).where("name is not null").select("name").distinct()
    assert seg.count() == users.count()
    assert seg.select("segment").distinct().count() > 1


def test_forecast_equals_a_least_squares_refit(spark, sf001):
    end = dt.date(2025, 12, 29)
    weekly = {}  # (tool, weeks before the end) -> entries
    for r in jobs.entries(spark, sf001, "ts", "ai_tool").where("ts IS NOT NULL AND ai_tool IS NOT NULL").collect():
        week = (r.ts.date() - end).days // 7
        tool = r.ai_tool.strip(WS).lower()
        if tool and -26 <= week < 0:
            weekly[tool, week] = weekly.get((tool, week), 0) + 1
    t = np.arange(min(w for _, w in weekly), 0)
    y = np.array([sum(n for (_, w), n in weekly.items() if w == k) for k in t], dtype=float)
    slope, start = np.polyfit(t, y, 1)
    line = np.maximum(start + slope * t, 0)
    season = [y[t % 4 == k].sum() / line[t % 4 == k].sum() for k in range(4)]
    total = [max(start + slope * k, 0) * season[k % 4] for k in range(4)]
    weight = {k: sum(n * 2 ** (w / 4) for (tool, w), n in weekly.items() if k in (tool, None))
              for k in {tool for tool, _ in weekly} | {None}}
    found = {(r.tool, r.horizon): r.forecast_entries for r in jobs.weekly_entries_forecast(spark, sf001).collect()}
    assert set(found) == {(tool, h) for tool in weight if tool for h in range(1, 5)}
    assert all(np.isclose(v, weight[tool] / weight[None] * total[h - 1]) for (tool, h), v in found.items())


def test_backtest_beats_the_average_of_recent_weeks(spark, sf001):
    found = {r.tool: r for r in jobs.forecast_backtest(spark, sf001).collect()}
    first = dt.date(2025, 12, 1)
    counts = {tool: [0] * 8 for tool in found}  # four weeks before the forecast, then its four
    for r in jobs.entries(spark, sf001, "ts", "ai_tool").where("ts IS NOT NULL AND ai_tool IS NOT NULL").collect():
        week = (r.ts.date() - first).days // 7 + 4
        tool = r.ai_tool.strip(WS).lower()
        if tool in counts and 0 <= week < 8:
            counts[tool][week] += 1
    for tool, n in counts.items():
        assert found[tool].actual_entries == sum(n[4:])
        assert np.isclose(found[tool].baseline_error, np.mean([abs(sum(n[:4]) / 4 - x) for x in n[4:]]))
        assert 4 * found[tool].mean_abs_error >= abs(found[tool].forecast_entries - sum(n[4:])) - 1e-6
    assert sum(sum(n[4:]) for n in counts.values()) >= 1000
    assert sum(r.mean_abs_error for r in found.values()) <= sum(r.baseline_error for r in found.values())
