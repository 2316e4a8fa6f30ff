"""Change batches against plain-Python versions of the same rules (small data set)."""

from __future__ import annotations

import pytest

from usagelens.functions.text import WHITE_SPACE
from usagelens.plans import jobs


def _strip(s):
    return None if s is None else s.strip(WHITE_SPACE)


def _blank(s):
    return s is None or _strip(s) == ""


def _owner(actor, name):
    return (not _blank(actor) and not _blank(name)
            and _strip(actor).lower() == _strip(name).lower())


def _first(sel):
    return sel[0] if sel else ""


def _error(name, manager, tool, purpose, result, duration):
    if any(_blank(x) for x in (name, manager, tool, purpose, result)):
        return "missing_field"
    if duration is None or duration <= 0:
        return "bad_duration"
    return None


EDITABLE = ["name", "manager", "ai_tool", "purpose", "duration", "result_outcome", "notes"]


@pytest.fixture(scope="module")
def log(spark, sf0001):
    return {r.entry_id: r.asDict() for r in jobs.entries(spark, sf0001).collect()}


@pytest.fixture(scope="module")
def edits(spark, sf0001):
    return [r.asDict() for r in jobs._requests(spark, sf0001, "edit_requests").collect()]


def _candidate(req):
    return {"name": req["name"], "manager": _first(req["manager"]),
            "ai_tool": _first(req["ai_tool"]), "purpose": _first(req["purpose"]),
            "duration": req["duration"], "result_outcome": req["result_outcome"],
            "notes": req["notes"]}


def _err(c):
    return _error(c["name"], c["manager"], c["ai_tool"], c["purpose"], c["result_outcome"],
                  c["duration"])


def test_edit_outcomes_and_update(spark, sf0001, log, edits):
    expected, best = {}, {}
    for req in edits:
        entry = log.get(req["entry_id"])
        cand = _candidate(req)
        if entry is None:
            expected[req["req_id"]] = ("unknown_entry", None)
        elif not _owner(req["actor"], entry["name"]):
            expected[req["req_id"]] = ("not_owner", None)
        elif _err(cand):
            expected[req["req_id"]] = ("invalid", _err(cand))
        else:
            key = (req["seq"], req["req_id"])
            if req["entry_id"] not in best or key > best[req["entry_id"]][0]:
                best[req["entry_id"]] = (key, req["req_id"], cand)
            expected[req["req_id"]] = ("superseded", None)
    for _, rid, _ in best.values():
        expected[rid] = ("applied", None)
    got = {r.req_id: (r.status, r.error) for r in jobs.edit_outcomes(spark, sf0001).collect()}
    assert got == expected
    new_log = {r.entry_id: r.asDict() for r in jobs.update_entries(spark, sf0001).collect()}
    assert set(new_log) == set(log)
    for eid, (_, _, cand) in best.items():
        assert {c: new_log[eid][c] for c in EDITABLE} == cand
        assert new_log[eid]["ts"] == log[eid]["ts"]


def test_sequential_edits(spark, sf0001, log, edits):
    state = {eid: {c: e[c] for c in EDITABLE} for eid, e in log.items()}
    for req in sorted(edits, key=lambda r: (r["seq"], r["req_id"])):
        cur = state.get(req["entry_id"])
        if cur is None:
            continue
        cand = _candidate(req)
        if _owner(req["actor"], cur["name"]) and not _err(cand):
            state[req["entry_id"]] = cand
    got = {r.entry_id: {c: r[c] for c in EDITABLE}
           for r in jobs.sequential_edits(spark, sf0001).collect()}
    assert got == state


def test_duplicates_and_batch(spark, sf0001, log):
    choices = {}
    for r in jobs.choice_lists(spark, sf0001).collect():
        choices.setdefault(r.kind, set()).add(r.choice)
    dups = [r.asDict() for r in jobs._requests(spark, sf0001, "duplicate_requests").collect()]
    expected = {}
    for req in dups:
        src = log.get(req["entry_id"])
        if src is None:
            expected[req["req_id"]] = "unknown_entry"
            continue
        if req["actor"] is None or req["actor"] != src["name"]:
            expected[req["req_id"]] = "not_owner"
            continue
        draft = dict(src)
        for kind, col in (("manager", "manager"), ("tool", "ai_tool"), ("purpose", "purpose")):
            if draft[col] not in choices.get(kind, set()):
                draft[col] = ""
        expected[req["req_id"]] = "invalid" if _err(draft) else "created"
    got = {r.req_id: r.status for r in jobs.duplicate_entries(spark, sf0001).collect()}
    assert got == expected

    after = {r.entry_id for r in jobs.apply_change_batch(spark, sf0001).collect()}
    deleted = {r.entry_id for r in jobs.delete_outcomes(spark, sf0001).collect()
               if r.status == "deleted"}
    accepted = {r.entry_id for r in jobs.submission_outcomes(spark, sf0001).collect()
                if r.is_valid}
    created = {r.new_entry_id for r in jobs.duplicate_entries(spark, sf0001).collect()
               if r.status == "created"}
    assert after == (set(log) - deleted) | accepted | created
    diff = {r.entry_id: r.change for r in jobs.change_batch_diff(spark, sf0001).collect()}
    assert {k for k, v in diff.items() if v == "removed"} == deleted
    assert {k for k, v in diff.items() if v == "added"} == accepted | created


def test_append_is_idempotent(spark, sf0001, tmp_path):
    from usagelens.operators.changes import stamp_submissions
    from usagelens.schema import ENTRY_COLUMNS
    from usagelens.sources.files import append_entries

    stamped = stamp_submissions(jobs._requests(spark, sf0001, "submissions"))
    accepted = stamped.where("is_valid").select(*ENTRY_COLUMNS)
    target = str(tmp_path / "log")
    first = append_entries(spark, target, accepted)
    again = append_entries(spark, target, accepted)
    assert first == accepted.count() and again == 0
    assert spark.read.parquet(target).count() == first
