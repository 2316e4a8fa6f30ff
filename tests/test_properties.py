"""Invariants on small generated logs with padding, case variants, NULLs, junk times and
repeated deliveries, checked against plain-Python computations."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from usagelens.functions.text import WHITE_SPACE
from usagelens.operators import audits as U
from usagelens.operators import changes as X
from usagelens.operators import clean as C
from usagelens.operators import metrics as M
from usagelens.operators import trends as T
from usagelens.plans import reports as R
from usagelens.schema import USAGE_LOG

# Made-up names, tools and purposes; the padding and case variants are deliberate.
NAMES = st.sampled_from(["Ana", "ana", " Ana", "Bo\t", "Bo", "", None, "Cy　"])
TOOLS = st.sampled_from(["T1", "t1", "T2", " T2", "", None])
PURPOSES = st.sampled_from(["Writing", "writing", "Research", "", None])
DURATIONS = st.one_of(st.none(), st.integers(min_value=-5, max_value=500))
TIMES = st.one_of(
    st.none(), st.sampled_from(["junk", "2025-13-01 10:00:00", "", "2025-7-7"]),
    st.builds(lambda d, s, sep: (dt.datetime(2025, 7, 1) + dt.timedelta(days=d, seconds=s))
               .isoformat(sep=sep),
               st.integers(0, 40), st.integers(0, 86399), st.sampled_from([" ", "T"])),
)

ROW = st.tuples(NAMES, NAMES, TOOLS, PURPOSES, DURATIONS, st.sampled_from(["ok", "", None]),
                TIMES)


@st.composite
def logs(draw):
    rows = draw(st.lists(ROW, min_size=1, max_size=30))
    out = [(i + 1, *r) for i, r in enumerate(rows)]
    copies = draw(st.lists(st.integers(0, len(out) - 1), max_size=5))
    return out + [out[i] for i in copies]


def _frame(spark, rows):
    full = [(eid, name, mgr, tool, purpose, dur, res, None, ts, None, None, None, None)
            for eid, name, mgr, tool, purpose, dur, res, ts in rows]
    return spark.createDataFrame(full, USAGE_LOG)


def _distinct(rows):
    return list({r[0]: r for r in rows}.values())


SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=logs())
def test_statistics_match_plain_python(spark, rows):
    entries = C.clean_entries(_frame(spark, rows))
    uniq = _distinct(rows)
    per_tool = defaultdict(list)
    for r in uniq:
        if r[3] is not None:
            per_tool[r[3]].append(r[5])
    want = {}
    for tool, durs in per_tool.items():
        known = [d for d in durs if d is not None]
        want[tool] = (sum(known) / len(known) if known else None, len(known))
    got = {r.ai_tool: (r.avg_duration, r.n_tasks) for r in M.tool_effectiveness(entries).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][1] == want[k][1]
        assert (got[k][0] is None) == (want[k][0] is None)
        if want[k][0] is not None:
            assert abs(got[k][0] - want[k][0]) < 1e-9
    share = M.purpose_share(entries).collect()
    if share:
        assert abs(sum(r.pct for r in share) - 100.0) < 1e-9


@SETTINGS
@given(rows=logs())
def test_daily_counts_cover_every_timed_entry(spark, rows):
    entries = C.clean_entries(_frame(spark, rows))
    timed = entries.where("ts is not null").count()
    days = T.daily_counts(entries).orderBy("day").collect()
    assert sum(r.n_entries for r in days) == timed
    for a, b in zip(days, days[1:]):
        assert (b.day - a.day).days == 1


@SETTINGS
@given(rows=logs())
def test_scoped_dashboard_equals_filtered_panels(spark, rows):
    entries = C.clean_entries(_frame(spark, rows))
    scoped = {(r.scope, r.panel, r.key1, r.key2, r.metric): r.value
              for r in R.dashboard(entries, "name", all_panels=False).collect()}
    for name in {r[1] for r in _distinct(rows) if r[1] is not None}:
        one = entries.where(entries.name == name)
        alone = {(r.panel, r.key1, r.key2, r.metric): r.value
                 for r in R.dashboard(one, None, all_panels=False).collect()}
        mine = {k[1:]: v for k, v in scoped.items() if k[0] == name}
        assert mine == alone


@SETTINGS
@given(rows=logs(), actor=NAMES)
def test_deletes_respect_ownership_and_edits_keep_time(spark, rows, actor):
    entries = C.entry_view(C.clean_entries(_frame(spark, rows)))
    ids = sorted({r[0] for r in rows})
    reqs = spark.createDataFrame([(i, eid, actor) for i, eid in enumerate(ids + [999])],
                                 "req_id bigint, entry_id bigint, actor string")
    log, _ = X.delete_entries(entries, reqs)
    kept = {r.entry_id for r in log.collect()}

    def owns(name):
        return (actor is not None and name is not None and actor.strip(WHITE_SPACE) != ""
                and name.strip(WHITE_SPACE) != ""
                and actor.strip(WHITE_SPACE).lower() == name.strip(WHITE_SPACE).lower())

    assert kept == {r[0] for r in _distinct(rows) if not owns(r[1])}

    edits = spark.createDataFrame(
        [(i, eid, actor, i, "New", ["M"], ["T"], ["P"], 5, "r", "", dt.datetime(2025, 1, 1))
         for i, eid in enumerate(ids)],
        "req_id bigint, entry_id bigint, actor string, seq bigint, name string, "
        "manager array<string>, ai_tool array<string>, purpose array<string>, duration bigint, "
        "result_outcome string, notes string, requested_at timestamp_ntz")
    updated, _ = X.update_entries(entries, edits)
    before = {r.entry_id: r.ts for r in entries.collect()}
    after = {r.entry_id: r.ts for r in updated.collect()}
    assert before == after


@SETTINGS
@given(rows=logs())
def test_identical_content_groups(spark, rows):
    entries = C.clean_entries(_frame(spark, rows))
    content = Counter()
    first = {}
    uniq = _distinct(rows)
    for r in uniq:
        key = (r[1], r[2], r[3], r[4], r[5], r[6], None)
        content[key] += 1
        first[key] = min(first.get(key, r[0]), r[0])
    want = {r[0]: (first[k], content[k]) for r in uniq
            if content[k := (r[1], r[2], r[3], r[4], r[5], r[6], None)] > 1}
    got = {r.entry_id: (r.group_id, r.group_size)
           for r in U.identical_content_entries(entries).collect()}
    assert got == want
