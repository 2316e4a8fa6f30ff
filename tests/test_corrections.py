"""Late entries, stale requests, common spellings and feedback terms. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter

from pyspark.sql import functions as F

from usagelens.operators import changes, feedback, spellings
from usagelens.plans import jobs, reports

MONDAY = dt.datetime(2025, 9, 8, 8)
HOUR = dt.timedelta(hours=1)
ENTRY = "entry_id bigint, ts timestamp_ntz, ai_tool string, purpose string, duration bigint"


def test_digest_restatements_by_hand(spark):
    entries = spark.createDataFrame([
        (1, MONDAY - 9 * HOUR, "A", "x", 10), (2, MONDAY - 8 * HOUR, "A", "y", 30),
        (3, MONDAY - 7 * HOUR, "B", "y", None), (4, MONDAY - 6 * HOUR, "A", None, 50),
        (5, MONDAY, "A", "x", 7), (6, None, "A", "x", 7)], ENTRY)
    arrivals = spark.createDataFrame([
        (1, MONDAY + HOUR), (1, MONDAY - HOUR), (1, MONDAY - HOUR),  # in time, and two copies
        (2, MONDAY), (3, MONDAY + HOUR),  # too late, one by a moment; entry 4 has no arrival
        (5, MONDAY + 999 * HOUR), (77, MONDAY - HOUR)], "entry_id bigint, arrived_at timestamp_ntz")
    found = {(r.window_end, r.panel, r.key): (r.sent_value, r.final_value)
             for r in reports.digest_restatements(entries, arrivals).collect()}
    week, later = MONDAY, MONDAY + dt.timedelta(days=7)
    assert found == {
        (week, "total_entries", None): (1, 4), (week, "avg_duration", None): (10, 30),
        (week, "avg_duration_per_tool", "A"): (10, 30), (week, "avg_duration_per_tool", "B"): (None, None),
        (week, "total_duration_per_tool", "A"): (10, 90), (week, "total_duration_per_tool", "B"): (None, 0),
        (week, "purpose_distribution", "x"): (1, 1), (week, "purpose_distribution", "y"): (None, 2),
        (week, "purpose_share", "x"): (100, 100 / 3), (week, "purpose_share", "y"): (None, 200 / 3),
        (later, "total_entries", None): (None, 1), (later, "avg_duration", None): (None, 7),
        (later, "avg_duration_per_tool", "A"): (None, 7), (later, "total_duration_per_tool", "A"): (None, 7),
        (later, "purpose_distribution", "x"): (None, 1), (later, "purpose_share", "x"): (None, 100)}


def test_stale_requests_at_both_bounds(spark):
    request = "req_id bigint, entry_id bigint, requested_at timestamp_ntz"
    edits = spark.createDataFrame([(1, 1, MONDAY - 5 * HOUR), (2, 1, MONDAY - 3 * HOUR), (3, 2, MONDAY - 2 * HOUR),
                                   (4, 3, MONDAY - 2 * HOUR), (5, 9, MONDAY), (6, 1, None)], request)
    deletes = spark.createDataFrame([(1, 1, MONDAY - 4 * HOUR), (7, None, MONDAY - 9 * HOUR)], request)
    done = spark.createDataFrame([
        (10, 1, "edited", MONDAY - 3 * HOUR), (11, 1, "edited", MONDAY - HOUR), (12, 1, "deleted", MONDAY - HOUR),
        (13, 2, "edited", MONDAY - 2 * HOUR), (14, 3, "edited", MONDAY), (15, None, "edited", MONDAY - HOUR),
        (16, 1, "edited", None)], "change_id bigint, entry_id bigint, change string, changed_at timestamp_ntz")
    found = changes.stale_requests(edits, deletes, done, str(MONDAY))
    # Entry 2 was changed at the very moment of the request, entry 3 at that of the batch.
    assert {tuple(r) for r in found.collect()} == {
        ("edit", 1, 1, 3, "deleted", MONDAY - HOUR), ("edit", 2, 1, 2, "deleted", MONDAY - HOUR),
        ("delete", 1, 1, 3, "deleted", MONDAY - HOUR)}


def test_common_spellings_by_hand_and_twice(spark):
    log = spark.createDataFrame([
        (1, " ann lee", "BOB", "codeloom　", "Écrire"), (2, "Ann Lee", "bob", "CODELOOM", "écrire"),
        (3, "Ann Lee\t", "Bob", "Other", "\n"), (4, "ann lee", "BOB", "other ", None), (5, "ann  lee", None, "other", ""),
        (6, None, "x", "OTHER", "ecrire")], "entry_id int, name string, manager string, ai_tool string, purpose string")
    choices = spark.createDataFrame([("tool", "CodeLoom"), ("tool", "Codeloom"), ("manager", "Ann Lee"), ("purpose", "Code")],
                                    "kind string, choice string")
    found = spellings.common_spellings(log, choices)
    new = spellings.harmonise(log, found)
    assert {tuple(r) for r in new.collect()} == {
        (1, "Ann Lee", "BOB", "CodeLoom", "Écrire"), (2, "Ann Lee", "BOB", "CodeLoom", "Écrire"),
        (3, "Ann Lee", "BOB", "other", ""), (4, "Ann Lee", "BOB", "other", None), (5, "ann  lee", None, "other", ""),
        (6, None, "x", "other", "ecrire")}
    assert ("ai_tool", "codeloom　", "CodeLoom", 1) in {tuple(r) for r in spellings.replaced(found).collect()}
    assert spellings.replaced(spellings.common_spellings(new, choices)).count() == 0


def test_harmonised_log_needs_no_further_change(spark, sf001):
    new = jobs.harmonise_log(spark, sf001)
    assert spellings.replaced(spellings.common_spellings(new, jobs.choice_lists(spark, sf001))).count() == 0


def test_feedback_terms_equal_a_plain_count(spark, sf0001):
    entries = jobs.entries(spark, sf0001, "ai_tool", "result_outcome", "notes")
    own, everywhere, tools = Counter(), Counter(), Counter()
    for r in entries.where("ai_tool IS NOT NULL").collect():
        tool = r.ai_tool.strip().lower()
        if tool:
            words = set(re.findall(r"[^\W\d_]{2,}", f"{r.result_outcome or ''}\n{r.notes or ''}".lower()))
            tools[tool] += 1
            everywhere.update(words)
            own.update((tool, w) for w in words)
    expected = set()
    for tool, n in tools.items():
        scored = [(-round(k * math.log(k / n / (everywhere[w] / tools.total())), 6), w, k)
                  for (t, w), k in own.items() if t == tool]
        expected |= {(tool, i, w, k, -s) for i, (s, w, k) in enumerate(sorted(scored)[:10], 1) if s < 0}
    found = feedback.tool_feedback_terms(entries).collect()
    assert {(r.tool, r.rank, r.word, r.n_entries) for r in found} == {e[:4] for e in expected}
    assert all(abs(r.score - e[4]) < 2e-6 for r, e in zip(sorted(found), sorted(expected), strict=True))
    assert feedback.tool_feedback_terms(entries.where(F.lit(False))).count() == 0


def test_drafts_take_typed_values(spark):
    """Ownership looks at the stored name; a change can mend or break a draft."""
    log = spark.createDataFrame([(1, "Ann", "M", "T", "gone", 5, "ok", "n", MONDAY)], jobs.ENTRY9)
    asked = spark.createDataFrame([(k, 1, 100 + k, "Ann", MONDAY) for k in range(1, 6)] + [(6, 1, 106, "Bob", MONDAY)],
                                  "req_id bigint, entry_id bigint, new_entry_id bigint, actor string, requested_at timestamp_ntz")
    typed = spark.createDataFrame([
        (2, None, None, None, ["typed "], None, None, None), (3, "Eve", None, None, ["P"], 7, None, ""),
        (4, None, [], None, ["P"], None, None, None), (5, None, None, None, ["P"], 0, None, None),
        (6, "Bob", None, None, ["P"], None, None, None), (99, "x", None, None, None, None, None, None)],
        "req_id bigint, name string, manager array<string>, ai_tool array<string>, purpose array<string>, "
        "duration bigint, result_outcome string, notes string")
    choices = spark.createDataFrame([("manager", "M"), ("tool", "T"), ("purpose", "P")], "kind string, choice string")
    found = changes.duplicate_entries(log, asked, choices, typed).orderBy("req_id").collect()
    assert [(r.status, r.error, r.name, r.manager, r.purpose, r.duration, r.notes) for r in found] == [
        ("invalid", "missing_field", "Ann", "M", "", 5, "n"), ("created", None, "Ann", "M", "typed ", 5, "n"),
        ("created", None, "Eve", "M", "P", 7, ""), ("invalid", "missing_field", "Ann", "", "P", 5, "n"),
        ("invalid", "bad_duration", "Ann", "M", "P", 0, "n"), ("not_owner", None, None, None, None, None, None)]
