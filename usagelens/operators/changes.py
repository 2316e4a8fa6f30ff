"""Bulk changes to the log: form submissions, owner-checked edits, deletions and duplicates.

Each operator takes the log as it was before the batch (the nine entry columns) and a table
of requests, and returns the new log together with one outcome per request. Requests are
small next to the log, so every join first reduces the log to the entries the requests name
(a left semi join, which adaptive execution turns into a broadcast when the request ids are
small enough, and a shuffle join otherwise); the full log is only touched once more, by a
join on ``entry_id`` against the per-entry winners.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagelens.functions import first_selection, is_blank, same_person
from usagelens.schema import EDITABLE_COLUMNS, ENTRY_COLUMNS

_SELECTIONS = ["manager", "ai_tool", "purpose"]
_REQUIRED_TEXT = ["name", "manager", "ai_tool", "purpose", "result_outcome"]


def validation_error(name: Column, manager: Column, ai_tool: Column, purpose: Column,
                     result_outcome: Column, duration: Column) -> Column:
    """The first failing form rule: 'missing_field', then 'bad_duration'; NULL if valid."""
    missing = F.lit(False)
    for c in (name, manager, ai_tool, purpose, result_outcome):
        missing = missing | is_blank(c)
    return (F.when(missing, F.lit("missing_field"))
            .when(duration.isNull() | (duration <= 0), F.lit("bad_duration")))


def _error_of(df_cols: dict[str, Column]) -> Column:
    return validation_error(*(df_cols[c] for c in _REQUIRED_TEXT), df_cols["duration"])


def flatten_selections(requests: DataFrame) -> DataFrame:
    """Replace each selection list by its first item ('' for an empty or NULL list)."""
    return requests.withColumns({c: first_selection(c) for c in _SELECTIONS})


def with_validation(df: DataFrame) -> DataFrame:
    """Add ``error`` (first failing rule or NULL) and ``is_valid``."""
    err = _error_of({c: F.col(c) for c in [*_REQUIRED_TEXT, "duration"]})
    return df.withColumn("error", err).withColumn("is_valid", F.col("error").isNull())


def validate_entries(entries: DataFrame) -> DataFrame:
    """Every entry with ``is_valid`` and its first failing rule; notes and time unchecked."""
    return with_validation(entries).select("entry_id", "is_valid", "error")


# ---- submissions -------------------------------------------------------------------------

def submission_outcomes(submissions: DataFrame) -> DataFrame:
    """Per distinct submission: the flattened selections and whether it is accepted."""
    subs = flatten_selections(submissions.dropDuplicates(["entry_id"]))
    return with_validation(subs).select(
        "entry_id", F.col("manager").alias("manager_val"), F.col("ai_tool").alias("ai_tool_val"),
        F.col("purpose").alias("purpose_val"), "is_valid", "error")


def stamp_submissions(submissions: DataFrame) -> DataFrame:
    """Distinct submissions as candidate entries (text as typed, ts = submitted_at), with
    ``error``/``is_valid``."""
    subs = flatten_selections(submissions.dropDuplicates(["entry_id"]))
    return with_validation(subs.select(
        "entry_id", *EDITABLE_COLUMNS, F.col("submitted_at").alias("ts")))


def stamp_entries(candidates: DataFrame, as_of: str | None = None) -> DataFrame:
    """Turn flattened form values into entries stamped with the time of submission.

    ``as_of`` is a wall-clock time (text); without it, the current local time of the query.
    Text is kept exactly as typed, not trimmed.
    """
    from usagelens.functions import ntz_literal

    stamp = ntz_literal(as_of) if as_of is not None else F.localtimestamp()
    return candidates.select(*ENTRY_COLUMNS[:-1], stamp.alias("ts"))


def append_submissions(entries: DataFrame, submissions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The log with the accepted submissions appended, and the rejected submissions.

    Distinct ids with identical content are both appended; repeated deliveries of one id
    count once.
    """
    stamped = stamp_submissions(submissions)
    accepted = stamped.where("is_valid").select(*ENTRY_COLUMNS)
    rejected = stamped.where(~F.col("is_valid")).select(*ENTRY_COLUMNS, "error")
    return entries.select(*ENTRY_COLUMNS).unionByName(accepted), rejected


# ---- ownership ---------------------------------------------------------------------------

def _named_entries(entries: DataFrame, requests: DataFrame) -> DataFrame:
    """The (entry_id, stored name) of the entries some request names."""
    ids = requests.select("entry_id").where(F.col("entry_id").isNotNull())
    return (entries.select("entry_id", F.col("name").alias("_stored_name"))
            .join(ids, "entry_id", "left_semi"))


def with_ownership(entries: DataFrame, requests: DataFrame) -> DataFrame:
    """Requests with ``_exists`` (their entry is in the log) and ``_owner`` (the actor owns
    it: same text ignoring case and outer white space, neither side blank)."""
    named = _named_entries(entries, requests).withColumn("_exists", F.lit(True))
    return (requests.join(named, "entry_id", "left")
            .withColumn("_exists", F.coalesce("_exists", F.lit(False)))
            .withColumn("_owner", same_person("actor", "_stored_name")))


def can_modify(entries: DataFrame, edit_requests: DataFrame,
               delete_requests: DataFrame) -> DataFrame:
    """For every edit and delete request, whether its actor may change the entry."""
    reqs = (edit_requests.select(F.lit("edit").alias("kind"), "req_id", "entry_id", "actor")
            .unionByName(delete_requests.select(F.lit("delete").alias("kind"), "req_id",
                                                "entry_id", "actor")))
    return (with_ownership(entries, reqs)
            .select("kind", "req_id", (F.col("_exists") & F.col("_owner")).alias("allowed")))


# ---- edits -------------------------------------------------------------------------------

def edit_outcomes(entries: DataFrame, edit_requests: DataFrame) -> DataFrame:
    """Every edit request with its status and validation error, and the candidate values.

    Status, first match: 'unknown_entry', 'not_owner', 'invalid', then 'applied' for the
    largest ``seq`` (ties: largest ``req_id``) among an entry's remaining requests, else
    'superseded'. The ranking window is partitioned by entry, so it holds one entry's
    requests at a time.
    """
    reqs = with_validation(flatten_selections(edit_requests))
    reqs = with_ownership(entries, reqs)
    eligible = F.col("_exists") & F.col("_owner") & F.col("is_valid")
    rank = F.row_number().over(Window.partitionBy("entry_id", eligible)
                               .orderBy(F.desc("seq"), F.desc("req_id")))
    status = (F.when(~F.col("_exists"), "unknown_entry").when(~F.col("_owner"), "not_owner")
              .when(~F.col("is_valid"), "invalid")
              .when(rank == 1, "applied").otherwise("superseded"))
    return reqs.select("req_id", "entry_id", status.alias("status"),
                       F.when(F.col("_exists") & F.col("_owner"), F.col("error"))
                       .alias("error"),
                       *EDITABLE_COLUMNS)


def apply_edits(entries: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The log with each entry's applied edit replacing its seven fields; ts is kept.

    Values replace exactly, so '' clears notes. A left join on ``entry_id`` against one row
    per edited entry, which never multiplies rows.
    """
    winners = (outcomes.where(F.col("status") == "applied")
               .select("entry_id", *[F.col(c).alias(f"_new_{c}") for c in EDITABLE_COLUMNS],
                       F.lit(True).alias("_edited")))
    joined = entries.select(*ENTRY_COLUMNS).join(winners, "entry_id", "left")
    return joined.select(
        "entry_id",
        *[F.when(F.col("_edited"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
          for c in EDITABLE_COLUMNS],
        "ts")


def update_entries(entries: DataFrame, edit_requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The edited log and the outcome of every request."""
    outcomes = edit_outcomes(entries, edit_requests)
    return apply_edits(entries, outcomes), outcomes.select("req_id", "entry_id", "status",
                                                           "error")


def sequential_edits(entries: DataFrame, edit_requests: DataFrame) -> DataFrame:
    """Replay each entry's edits in ``seq`` order (ties: ``req_id``), checking ownership
    against the name left by earlier edits, so a rename hands the entry on.

    The replay is a fold with Spark's ``aggregate`` over the entry's sorted requests: one
    array per edited entry, bounded by that entry's requests, evaluated in the JVM.
    """
    reqs = flatten_selections(edit_requests).select(
        "entry_id", F.struct("seq", "req_id", "actor", *EDITABLE_COLUMNS).alias("r"))
    per_entry = reqs.groupBy("entry_id").agg(F.array_sort(F.collect_list("r")).alias("_reqs"))
    base = entries.select(*ENTRY_COLUMNS)
    # The semi join narrows the log to the edited entries before anything else, which the
    # optimizer can push below the log's de-duplication; the inner join then only meets
    # those entries.
    touched = (base.join(per_entry.select("entry_id"), "entry_id", "left_semi")
               .join(per_entry, "entry_id", "inner"))
    init = F.struct(*[F.col(c).alias(c) for c in EDITABLE_COLUMNS])

    def step(acc: Column, r: Column) -> Column:
        err = validation_error(*(r[c] for c in _REQUIRED_TEXT), r["duration"])
        ok = err.isNull() & same_person(r["actor"], acc["name"])
        return F.when(ok, F.struct(*[r[c].alias(c) for c in EDITABLE_COLUMNS])).otherwise(acc)

    replayed = touched.select("entry_id", F.aggregate("_reqs", init, step).alias("_s"))
    return apply_edits(base, replayed.select(
        "entry_id", F.lit("applied").alias("status"),
        *[F.col(f"_s.{c}").alias(c) for c in EDITABLE_COLUMNS]))


# ---- deletions ---------------------------------------------------------------------------

def delete_outcomes(entries: DataFrame, delete_requests: DataFrame) -> DataFrame:
    """Every delete request: 'unknown_entry', 'not_owner' or 'deleted' (repeats included)."""
    reqs = with_ownership(entries, delete_requests)
    status = (F.when(~F.col("_exists"), "unknown_entry").when(~F.col("_owner"), "not_owner")
              .otherwise("deleted"))
    return reqs.select("req_id", "entry_id", status.alias("status"))


def delete_entries(entries: DataFrame, delete_requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The log without the entries their owners asked to delete, and the request outcomes.

    A left anti join on ``entry_id`` against the distinct deleted ids.
    """
    outcomes = delete_outcomes(entries, delete_requests)
    gone = outcomes.where(F.col("status") == "deleted").select("entry_id").distinct()
    return entries.select(*ENTRY_COLUMNS).join(gone, "entry_id", "left_anti"), outcomes


# ---- requests overtaken by other changes -------------------------------------------------

def stale_requests(edit_requests: DataFrame, delete_requests: DataFrame, changes: DataFrame,
                   as_of: str) -> DataFrame:
    """Pending requests whose entry was changed after the request and before ``as_of``.

    Requests and changes of an entry are put into one sequence, latest first, and the changes
    are counted along it, so no request is paired with every change. At equal times the request
    comes first: a change at that very moment is no later one.

    Returns ``kind``, ``req_id`` and ``entry_id`` with the number of later changes and the last
    one (ties: the largest ``change_id``). Requests or changes without a time never match.
    """
    from usagelens.functions import ntz_literal

    null = F.lit(None)
    requests = [r.where("requested_at IS NOT NULL").select(
        F.lit(kind).alias("kind"), "req_id", "entry_id", F.col("requested_at").alias("at"),
        null.cast("bigint").alias("change_id"), null.cast("string").alias("change"))
        for kind, r in (("edit", edit_requests), ("delete", delete_requests))]
    done = changes.where(F.col("changed_at") < ntz_literal(as_of)).select(
        null.cast("string").alias("kind"), null.cast("bigint").alias("req_id"), "entry_id",
        F.col("changed_at").alias("at"), "change_id", "change")
    later = (Window.partitionBy("entry_id")
             .orderBy(F.desc("at"), F.col("kind").isNull(), F.desc("change_id"))
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    last = F.first(F.when(F.col("kind").isNull(), F.struct("change", "at")), ignorenulls=True)
    return (requests[0].unionByName(requests[1]).unionByName(done).where("entry_id IS NOT NULL")
            .withColumns({"n_changes": F.count(F.when(F.col("kind").isNull(), 1)).over(later),
                          "_last": last.over(later)})
            .where("kind IS NOT NULL AND n_changes > 0")
            .select("kind", "req_id", "entry_id", "n_changes", F.col("_last.change").alias("last_change"),
                    F.col("_last.at").alias("last_changed_at")))


# ---- configured choices and duplicates ---------------------------------------------------

# Settings holding the comma-separated choice lists, and the kind each one defines.
CHOICE_SETTINGS = {"MANAGER_CHOICES": "manager", "TOOL_CHOICES": "tool",
                   "PURPOSE_CHOICES": "purpose"}
# Entry column checked against each kind of choice.
KIND_COLUMN = {"manager": "manager", "tool": "ai_tool", "purpose": "purpose"}


def choice_lists(settings: DataFrame) -> DataFrame:
    """``kind, position, choice`` from the raw settings: split at commas, items stripped of
    white space at both ends, empty items dropped, positions counted among kept items."""
    from usagelens.functions import strip_ws

    kind = F.coalesce(*[F.when(F.col("var_name") == k, F.lit(v))
                        for k, v in CHOICE_SETTINGS.items()])
    items = (settings.where(F.col("var_name").isin(list(CHOICE_SETTINGS)))
             .select(kind.alias("kind"),
                     F.filter(F.transform(F.split("var_value", ",", -1), strip_ws),
                              lambda s: s != "").alias("_items")))
    return items.select("kind", F.posexplode("_items").alias("_p", "choice")).select(
        "kind", (F.col("_p") + 1).cast("int").alias("position"), "choice")


def _choice_flags(choices: DataFrame, kind: str, col: str, flag: str) -> DataFrame:
    return (choices.where(F.col("kind") == kind).select(F.col("choice").alias(col))
            .distinct().withColumn(flag, F.lit(True)))


def conform_to_choices(df: DataFrame, choices: DataFrame) -> DataFrame:
    """Blank manager, tool and purpose unless exactly one of the configured choices.

    Each check is an equi-join on the value against that kind's distinct choices, a table
    of configuration size that adaptive execution broadcasts.
    """
    out = df
    for kind, col in KIND_COLUMN.items():
        flag = f"_ok_{col}"
        out = (out.join(_choice_flags(choices, kind, col, flag), col, "left")
               .withColumn(col, F.when(F.col(flag), F.col(col)).otherwise(F.lit("")))
               .drop(flag))
    return out.select(*df.columns)


def vocabulary_drift(entries: DataFrame, choices: DataFrame) -> DataFrame:
    """Values outside the configured choices with their counts, and whether they match a
    choice once stripped and lower-cased. Values are counted first, so the joins run over
    distinct values only."""
    from usagelens.functions import fold

    values = entries.select(F.explode(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.col(col).alias("value"))
        for kind, col in KIND_COLUMN.items()])).alias("_v")).select("_v.kind", "_v.value")
    counts = (values.where(F.col("value").isNotNull()).groupBy("kind", "value")
              .agg(F.count(F.lit(1)).alias("n_entries")))
    exact = choices.select("kind", F.col("choice").alias("value")).distinct()
    folded = (choices.select("kind", fold("choice").alias("_f")).distinct()
              .withColumn("near_choice", F.lit(True)))
    outside = counts.join(exact, ["kind", "value"], "left_anti")
    return (outside.withColumn("_f", fold("value"))
            .join(folded, ["kind", "_f"], "left")
            .select("kind", "value", "n_entries",
                    F.coalesce("near_choice", F.lit(False)).alias("near_choice")))


def duplicate_entries(entries: DataFrame, duplicate_requests: DataFrame, choices: DataFrame,
                      draft_changes: DataFrame | None = None) -> DataFrame:
    """Every duplicate request with its status and draft; created drafts are new entries.

    Ownership here is exact (the actor equals the source's stored name). Selections outside
    the configured choices are blanked, so such a draft fails validation, unless its user
    changed it: ``draft_changes`` holds new values by ``req_id``, NULL where a field stays as
    copied. These are taken as typed, and validation sees the changed draft.
    """
    source = (entries.select(*ENTRY_COLUMNS)
              .join(duplicate_requests.select("entry_id").where(F.col("entry_id").isNotNull()),
                    "entry_id", "left_semi")
              .select("entry_id", *[F.col(c).alias(f"_src_{c}") for c in EDITABLE_COLUMNS],
                      F.lit(True).alias("_exists")))
    reqs = duplicate_requests.join(source, "entry_id", "left")
    drafts = reqs.select(
        "req_id", "new_entry_id", "actor", "requested_at",
        F.coalesce("_exists", F.lit(False)).alias("_exists"),
        *[F.col(f"_src_{c}").alias(c) for c in EDITABLE_COLUMNS])
    drafts = conform_to_choices(drafts, choices).withColumn(
        "_owner", F.coalesce(F.col("actor") == F.col("name"), F.lit(False)))
    if draft_changes is not None:
        typed = draft_changes.select("req_id", *[
            (F.when(F.col(c).isNotNull(), first_selection(c)) if c in _SELECTIONS else F.col(c))
            .alias(f"_typed_{c}") for c in EDITABLE_COLUMNS])
        drafts = drafts.join(typed, "req_id", "left").withColumns(
            {c: F.coalesce(f"_typed_{c}", c) for c in EDITABLE_COLUMNS})
    drafts = with_validation(drafts)
    status = (F.when(~F.col("_exists"), "unknown_entry").when(~F.col("_owner"), "not_owner")
              .when(~F.col("is_valid"), "invalid").otherwise("created"))
    drafts = drafts.withColumn("status", status)
    filled = F.col("status").isin("created", "invalid")
    return drafts.select(
        "req_id", "new_entry_id", "status",
        F.when(F.col("status") == "invalid", F.col("error")).alias("error"),
        *[F.when(filled, F.col(c)).alias(c) for c in EDITABLE_COLUMNS],
        F.when(F.col("status") == "created", F.col("requested_at")).alias("ts"))


def created_duplicates(outcomes: DataFrame) -> DataFrame:
    """The created drafts of ``duplicate_entries`` as new entries (id ``new_entry_id``)."""
    return (outcomes.where(F.col("status") == "created")
            .select(F.col("new_entry_id").alias("entry_id"), *EDITABLE_COLUMNS, "ts"))


# ---- a whole batch -----------------------------------------------------------------------

def named_entries(entries: DataFrame, *requests: DataFrame) -> DataFrame:
    """The entries some request names: the only part of the log request checks need."""
    ids = requests[0].select("entry_id")
    for r in requests[1:]:
        ids = ids.unionByName(r.select("entry_id"))
    return entries.join(ids.where(F.col("entry_id").isNotNull()), "entry_id", "left_semi")


def apply_change_batch(entries: DataFrame, submissions: DataFrame, edit_requests: DataFrame,
                       delete_requests: DataFrame, duplicate_requests: DataFrame,
                       choices: DataFrame, named: DataFrame | None = None) -> dict[str, DataFrame]:
    """One batch of changes, every check made against the log before the batch.

    Returns the new log (``log``) and the outcome tables ``submissions``, ``edits``,
    ``deletes`` and ``duplicates``. Edited entries that are also deleted are removed; new ids
    never collide with existing ones. ``named`` may hold ``named_entries`` of the requests,
    materialised once by the caller: the outcome tables then never touch the full log, and
    only the new log makes a pass over it.
    """
    before = entries.select(*ENTRY_COLUMNS)
    lookup = before if named is None else named.select(*ENTRY_COLUMNS)
    edit_full = edit_outcomes(lookup, edit_requests)
    edit_out = edit_full.select("req_id", "entry_id", "status", "error")
    del_out = delete_outcomes(lookup, delete_requests)
    gone = del_out.where(F.col("status") == "deleted").select("entry_id").distinct()
    kept = apply_edits(before, edit_full).join(gone, "entry_id", "left_anti")
    stamped = stamp_submissions(submissions)
    dup_out = duplicate_entries(lookup, duplicate_requests, choices)
    log = (kept.unionByName(stamped.where("is_valid").select(*ENTRY_COLUMNS))
           .unionByName(created_duplicates(dup_out)))
    return {
        "log": log,
        "submissions": stamped.select("entry_id", "is_valid", "error"),
        "edits": edit_out,
        "deletes": del_out,
        "duplicates": dup_out.select("req_id", "new_entry_id", "status", "error"),
    }


def snapshot_diff(before: DataFrame, after: DataFrame, key: str = "entry_id") -> DataFrame:
    """Keys added, removed or updated between two snapshots (NULL equal to NULL).

    A full outer join on the key; both sides are distributed by it, and only differing
    keys survive.
    """
    cols = [c for c in before.columns if c != key]
    b = before.select(key, *[F.col(c).alias(f"_b_{c}") for c in cols],
                      F.lit(True).alias("_in_b"))
    a = after.select(key, *[F.col(c).alias(f"_a_{c}") for c in cols],
                     F.lit(True).alias("_in_a"))
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"_b_{c}").eqNullSafe(F.col(f"_a_{c}"))
    change = (F.when(F.col("_in_a").isNull(), "removed").when(F.col("_in_b").isNull(), "added")
              .when(~same, "updated"))
    return (b.join(a, key, "full_outer").select(key, change.alias("change"))
            .where(F.col("change").isNotNull()))
