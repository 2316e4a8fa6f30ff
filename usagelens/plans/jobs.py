"""Runnable jobs over a data folder: one function per report or table the library produces.

Each job takes a session and the folder holding the stored tables (``usage_log.parquet`` and
the others), reads what it needs with explicit schemas and returns a ``DataFrame``. Jobs
that must leave tables behind (snapshots, quarantines, exports) write them under the shared
work area (``spark.checkpoint.dir``) and return what they wrote, read back.

The fixed parameters below are those of the scheduled runs: the digest runs on Monday
2025-12-29 at 08:00 over the trailing seven days, and scoped dashboards cover the activity
span from Monday 2025-07-07 up to Monday 2025-12-29.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from usagelens.operators import activity as A
from usagelens.operators import audits as U
from usagelens.operators import changes as X
from usagelens.operators import clean as C
from usagelens.operators import feedback as Fb
from usagelens.operators import filters as Fl
from usagelens.operators import metrics as M
from usagelens.operators import models as Mo
from usagelens.operators import spellings as Sp
from usagelens.operators import summaries as Su
from usagelens.operators import trends as T
from usagelens.plans import reports as R
from usagelens.schema import EDITABLE_COLUMNS, ENTRIES, ENTRY9, ENTRY_COLUMNS
from usagelens.session import finished_step, new_run_dir, stable_dir
from usagelens.sources import files as io
from usagelens.sources import jdbc
from usagelens.sources.stored_entries import load_arrivals, load_history, read_stored_entries
from usagelens.sources.tables import LOG_KIND, LOG_LOCATION, read_table, read_usage_log, table_path
from usagelens.streaming import ingest as S

DIGEST_AS_OF = "2025-12-29 08:00:00"
SPAN_START = "2025-07-07 00:00:00"
SPAN_END = "2025-12-29 00:00:00"
BACKTEST_START = "2025-12-01 00:00:00"
SPAN_FIRST_DAY = "2025-07-07"
SPAN_LAST_DAY = "2025-12-28"
EXAMPLE_USER = "Maelis Ondragh"
EXAMPLE_MANAGER = "Tamsa Orrin"


def entries(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The canonical entries of a data folder's log, cleaned lazily in the plan.

    With ``columns``, only ``entry_id`` and those columns are read and de-duplicated. If the
    session's settings name a stored clean log, its entries are read as they are.
    """
    if spark.conf.get(LOG_KIND, None) == "stored":
        wanted = [f.name for f in ENTRIES.fields if not columns or f.name in columns]
        return read_stored_entries(spark, spark.conf.get(LOG_LOCATION)).select(
            *dict.fromkeys(["entry_id", *wanted]), *(["month"] if columns else []))
    return C.clean_entries(read_usage_log(spark, data_dir), list(columns) or None)


def _paths(data_dir: str, *tables: str) -> list[str]:
    return [table_path(data_dir, t) for t in tables]


# Columns of the application view of an entry, for jobs that return whole entries.
_E9 = tuple(ENTRY_COLUMNS)


# ---- cleaning and conforming -------------------------------------------------------------

def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct entry's stored time text and its parsed timestamp (NULL if unparseable)."""
    return C.parse_timestamps(read_usage_log(spark, data_dir))


def display_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct entry's stored time as a MM/dd/yyyy date, else the raw date text."""
    return C.display_dates(read_usage_log(spark, data_dir))


def conform_legacy_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The older table generation in the canonical entry schema, legacy codes decoded."""
    return C.conform_legacy_entries(read_table(spark, data_dir, "legacy_entries"))


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries with missing, blank, padded, unparseable or out-of-range values, per column."""
    return C.data_quality_report(read_usage_log(spark, data_dir))


# ---- statistics --------------------------------------------------------------------------

def overall_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of entries and their mean duration."""
    return M.overall_stats(entries(spark, data_dir, "duration"))


def avg_duration_per_tool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean duration per AI tool."""
    return M.avg_duration_per_tool(entries(spark, data_dir, "ai_tool", "duration"))


def total_duration_per_tool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total minutes per AI tool (0 when a tool has no duration)."""
    return M.total_duration_per_tool(entries(spark, data_dir, "ai_tool", "duration"))


def purpose_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries per purpose, largest first."""
    return M.purpose_distribution(entries(spark, data_dir, "purpose"))


def purpose_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries per purpose and their percentage of the entries that have a purpose."""
    return M.purpose_share(entries(spark, data_dir, "purpose"))


def tool_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per AI tool, tasks with a duration and their mean duration."""
    return M.tool_effectiveness(entries(spark, data_dir, "ai_tool", "duration"))


def manager_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per manager, tasks with a duration and their mean duration."""
    return M.manager_insights(entries(spark, data_dir, "manager", "duration"))


def purpose_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per purpose, tasks with a duration and their mean duration."""
    return M.purpose_insights(entries(spark, data_dir, "purpose", "duration"))


def pivot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median duration by manager and tool, in long form."""
    e = entries(spark, data_dir, "manager", "ai_tool", "duration")
    return (M.pivot_table(e, "manager", "ai_tool", "duration", "median")
            .select("manager", "ai_tool", "value"))


def purpose_tool_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean duration per purpose and tool, in long form."""
    return M.purpose_tool_heatmap(entries(spark, data_dir, "purpose", "ai_tool", "duration"))


def distinct_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct managers in the log, in ascending order."""
    return M.distinct_managers(entries(spark, data_dir, "manager"))


def submission_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries per user name."""
    return M.submission_count(entries(spark, data_dir, "name"))


# ---- time series -------------------------------------------------------------------------

def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries per day from the first to the last day, empty days as 0."""
    return T.daily_counts(entries(spark, data_dir, "ts"))


def weekly_avg_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean duration per Monday-to-Sunday week, labelled by its Sunday."""
    return T.weekly_avg_duration(entries(spark, data_dir, "ts", "duration"))


def daily_counts_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily entries per user over the user's own active range in the span."""
    return T.daily_counts(entries(spark, data_dir, "name", "ts"), ["name"], SPAN_START, SPAN_END)


def weekly_avg_per_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly mean duration per manager over the manager's own range in the span."""
    e = entries(spark, data_dir, "manager", "ts", "duration")
    return T.weekly_avg_duration(e, ["manager"], SPAN_START, SPAN_END)


def rolling_7day_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries in the trailing seven days for each day of the span."""
    return T.rolling_entries(entries(spark, data_dir, "ts"), SPAN_FIRST_DAY, SPAN_LAST_DAY, 7)


# ---- reports -----------------------------------------------------------------------------

def basic_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals, per-tool duration figures and the purpose distribution in one long table."""
    return R.basic_stats(entries(spark, data_dir, "ai_tool", "purpose", "duration"))


def dashboard_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight dashboard panels over the whole log, in one long table."""
    return R.dashboard(entries(spark, data_dir, "purpose", "ai_tool", "manager", "duration", "ts"))


def dashboard_by_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six scoped dashboard panels for every manager at once."""
    e = entries(spark, data_dir, "purpose", "ai_tool", "manager", "duration", "ts")
    return R.dashboard(e, "manager", all_panels=False,
                       start=SPAN_START, end=SPAN_END)


def dashboard_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six scoped dashboard panels for every user at once."""
    e = entries(spark, data_dir, "name", "purpose", "ai_tool", "duration", "ts")
    return R.dashboard(e, "name", all_panels=False,
                       start=SPAN_START, end=SPAN_END)


def digest_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly digest of every Monday 08:00 window in the log's history."""
    return R.digest_history(entries(spark, data_dir, "ts", "ai_tool", "purpose", "duration"))


def digest_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every figure of the digest history as it was sent, beside its value with late entries."""
    return R.digest_restatements(entries(spark, data_dir, "ts", "ai_tool", "purpose", "duration"),
                                 read_table(spark, data_dir, "log_arrivals"))


def digest_by_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Monday digest for every manager's own entries."""
    e = entries(spark, data_dir, "ts", "manager", "ai_tool", "purpose", "duration")
    return R.digest_by(e, "manager", DIGEST_AS_OF)


# ---- activity and adoption ---------------------------------------------------------------

def weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users and entries per week."""
    return A.weekly_active_users(entries(spark, data_dir, "ts", "name"))


def new_users_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose first entry falls in each week, and the running total."""
    return A.new_users_per_week(entries(spark, data_dir, "ts", "name"))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each week's new users log entries in later weeks."""
    return A.retention_cohorts(entries(spark, data_dir, "ts", "name"))


def time_saved_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task minutes with and without AI, overall and by tool, purpose, impact and satisfaction."""
    return M.time_saved_report(entries(
        spark, data_dir, "ai_tool", "purpose", "task_complexity", "workflow_impact",
        "satisfaction", "duration", "time_without_ai"))


def tool_share_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tool's share of the week's entries."""
    return A.tool_share_by_week(entries(spark, data_dir, "ts", "ai_tool"))


def monthly_tool_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries, minutes and distinct users per tool and month."""
    return A.monthly_tool_trend(entries(spark, data_dir, "ts", "ai_tool", "name", "duration"))


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile per user: volume, minutes, span, active days and tools."""
    return A.user_activity_summary(entries(spark, data_dir, "name", "duration", "ts", "ai_tool"))


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten users with the most entries."""
    return A.top_users(entries(spark, data_dir, "name"), 10)


def top_tools_per_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most logged tools of every manager's team."""
    return A.top_tools_per_manager(entries(spark, data_dir, "manager", "ai_tool"), 3)


def user_tool_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's split of entries across tools."""
    return A.user_tool_mix(entries(spark, data_dir, "name", "ai_tool"))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries and mean duration by weekday and hour."""
    return A.weekday_hour_profile(entries(spark, data_dir, "ts", "duration"))


def user_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's longest run of consecutive active days."""
    return A.user_streaks(entries(spark, data_dir, "name", "ts"))


def inactive_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who logged before the digest week but not during it."""
    return A.inactive_users(entries(spark, data_dir, "name", "ts"), DIGEST_AS_OF, 7)


def approx_distinct_users_per_tool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per tool (HyperLogLog++)."""
    return A.approx_distinct_users_per_tool(entries(spark, data_dir, "ai_tool", "name"))


def approx_weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct active users per week (HyperLogLog++)."""
    return A.approx_weekly_active_users(entries(spark, data_dir, "ts", "name"))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of duration per tool."""
    return A.approx_duration_quantiles(entries(spark, data_dir, "ai_tool", "duration"))


def approx_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The heaviest users from a one-pass heavy-hitter summary."""
    return U.approx_top_users(entries(spark, data_dir, "name"), 10)


def tool_feedback_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that set each tool's results and notes apart from those of the whole log."""
    return Fb.tool_feedback_terms(entries(spark, data_dir, "ai_tool", "result_outcome", "notes"), 10)


def usage_over_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries, users and median duration per tool over one, four and 13 weeks, from weekly
    summaries kept for the data folder; a rerun adds only the weeks that aren't stored yet."""
    home = stable_dir(spark, "usage_over_any_period", *_paths(data_dir, "usage_log"))
    stored = os.path.join(home, "weekly")
    new = Su.weekly_summaries(entries(spark, data_dir, "ts", "name", "ai_tool", "duration"))
    io.append_entries(spark, stored, new, ["tool", "week_end"])
    return Su.usage_over_periods(spark.read.schema(new.schema).parquet(stored), [1, 4, 13])


# ---- audits and filters ------------------------------------------------------------------

def repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry ids stored more than once in the raw log, with their copies."""
    return U.repeated_deliveries(read_usage_log(spark, data_dir))


def stale_edit_requests(spark: SparkSession, data_dir: str, as_of: str = DIGEST_AS_OF) -> DataFrame:
    """Pending edit and delete requests whose entry was changed since, up to the batch's time."""
    return X.stale_requests(*[read_table(spark, data_dir, t) for t in (
        "edit_requests", "delete_requests", "entry_changes")], as_of)


def identical_content_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries sharing all form fields with another entry, grouped."""
    return U.identical_content_entries(entries(spark, data_dir, *EDITABLE_COLUMNS))


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names stored in several spellings that differ in case or outer white space."""
    return U.name_variants(entries(spark, data_dir, "name"))


def legacy_code_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries per decoded task-complexity and workflow-impact value."""
    e = entries(spark, data_dir, "task_complexity", "workflow_impact")
    return U.legacy_code_distribution(e)


def last_n_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries of the seven days before the digest run (no upper bound)."""
    return C.entry_view(R.last_n_days(entries(spark, data_dir, *_E9), DIGEST_AS_OF, 7))


def filter_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """One user's own entries, by exact name."""
    return C.entry_view(Fl.filter_user(entries(spark, data_dir, *_E9), EXAMPLE_USER))


def filter_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    """The entries filed under one manager, by exact name."""
    return C.entry_view(Fl.filter_manager(entries(spark, data_dir, *_E9), EXAMPLE_MANAGER))


def lookup_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The entries that pending change requests name."""
    return C.entry_view(Fl.lookup_entries(
        entries(spark, data_dir, *_E9), read_table(spark, data_dir, "edit_requests"),
        read_table(spark, data_dir, "delete_requests"),
        read_table(spark, data_dir, "duplicate_requests")))


# ---- jobs that write tables --------------------------------------------------------------

def _read_back(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def clean_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the canonical entry table and return it read back.

    The table is a deterministic function of the log (copies are identical), so a rerun after
    a stop writes the same table again into a fresh folder.
    """
    out = os.path.join(new_run_dir(spark, "clean_entries"), "entries")
    io.write_snapshot(entries(spark, data_dir), out)
    return _read_back(spark, out, [f.name for f in ENTRIES.fields])


def unify_log_generations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current and legacy entries, each read with its own schema, written as one table."""
    unified = C.unify_generations(
        entries(spark, data_dir),
        C.conform_legacy_entries(read_table(spark, data_dir, "legacy_entries")))
    out = os.path.join(new_run_dir(spark, "unify_log_generations"), "entries")
    io.write_snapshot(unified, out, ["origin"])
    return _read_back(spark, out, ["origin", *[f.name for f in ENTRIES.fields]])


def validate_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the log into accepted entries and a quarantine with the first failing rule.

    One write, partitioned by ``is_valid``: ``is_valid=true`` holds the accepted entries,
    ``is_valid=false`` the quarantine with its ``error``.
    """
    checked = X.with_validation(C.entry_view(entries(spark, data_dir, *_E9)))
    out = os.path.join(new_run_dir(spark, "validate_entries"), "entries")
    io.write_snapshot(checked.select(*ENTRY_COLUMNS, "error", "is_valid"), out, ["is_valid"])
    back = _read_back(spark, out)
    return back.select("entry_id", (F.col("is_valid").cast("string") == "true")
                       .alias("is_valid"), "error")


def submission_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each form submission's flattened selections and validation result."""
    return X.submission_outcomes(read_table(spark, data_dir, "submissions"))


def append_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and stamp the submissions, append the accepted ones, quarantine the rest.

    Accepted entries are appended to the log segment this job keeps for the data folder,
    keyed by ``entry_id``, so running the job again appends nothing twice. Returns the log
    after the append.
    """
    base = C.entry_view(entries(spark, data_dir, *_E9))
    stamped = X.stamp_submissions(read_table(spark, data_dir, "submissions"))
    home = stable_dir(spark, "append_submissions", *_paths(data_dir, "usage_log", "submissions"))
    appended = os.path.join(home, "appended")
    io.append_entries(spark, appended, stamped.where("is_valid").select(*ENTRY_COLUMNS))
    io.write_snapshot(stamped.where(~F.col("is_valid")).select(*ENTRY_COLUMNS, "error"),
                      os.path.join(new_run_dir(spark, "append_submissions"), "rejected"))
    return base.unionByName(_read_or_empty(spark, appended, ENTRY9))


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    if io._exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def _requests(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def edit_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each edit request's status: applied, superseded or why it was rejected."""
    return X.edit_outcomes(C.entry_view(entries(spark, data_dir, *_E9)),
                           _requests(spark, data_dir, "edit_requests")
                           ).select("req_id", "entry_id", "status", "error")


def update_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the edit requests; the new log goes to a new folder, rejected requests beside it."""
    log, outcomes = X.update_entries(C.entry_view(entries(spark, data_dir, *_E9)),
                                     _requests(spark, data_dir, "edit_requests"))
    run = _write_all(spark, "update_entries", {
        "rejected": outcomes.where(~F.col("status").isin("applied", "superseded")),
        "log": log})
    return _read_back(spark, os.path.join(run, "log"), ENTRY_COLUMNS)


def delete_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delete request's status: deleted or why it was rejected."""
    return X.delete_outcomes(C.entry_view(entries(spark, data_dir, *_E9)),
                             _requests(spark, data_dir, "delete_requests"))


def delete_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the delete requests; the new log goes to a new folder, rejections beside it."""
    log, outcomes = X.delete_entries(C.entry_view(entries(spark, data_dir, *_E9)),
                                     _requests(spark, data_dir, "delete_requests"))
    run = _write_all(spark, "delete_entries", {
        "rejected": outcomes.where(F.col("status") != "deleted"), "log": log})
    return _read_back(spark, os.path.join(run, "log"), ENTRY_COLUMNS)


def _write_all(spark: SparkSession, job: str, parts: dict[str, DataFrame]) -> str:
    """Write each table into a fresh folder of ``job``; returns that folder.

    The writes are independent Spark jobs, submitted together so that small tables use the
    cores a large one leaves free.
    """
    from concurrent.futures import ThreadPoolExecutor

    run = new_run_dir(spark, job)
    with ThreadPoolExecutor(max_workers=len(parts)) as pool:
        for f in [pool.submit(io.write_snapshot, df, os.path.join(run, name))
                  for name, df in parts.items()]:
            f.result()
    return run


def choice_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The configured manager, tool and purpose choices, parsed from the settings."""
    return X.choice_lists(read_table(spark, data_dir, "app_settings"))


def _choices(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.choice_lists(read_table(spark, data_dir, "app_settings"))


def conform_to_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries with selections outside the configured choices blanked."""
    return X.conform_to_choices(
        entries(spark, data_dir, "manager", "ai_tool", "purpose"),
        _choices(spark, data_dir))


def vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values typed outside the configured choices, and whether one matches loosely."""
    e = entries(spark, data_dir, "manager", "ai_tool", "purpose")
    return X.vocabulary_drift(e, _choices(spark, data_dir))


def can_modify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each edit or delete request's actor may change its entry."""
    return X.can_modify(entries(spark, data_dir, *_E9), _requests(spark, data_dir, "edit_requests"),
                        _requests(spark, data_dir, "delete_requests"))


def duplicate_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the valid duplicates and append them to the log segment kept for the data
    folder (a rerun appends nothing twice)."""
    outcomes = X.duplicate_entries(C.entry_view(entries(spark, data_dir, *_E9)),
                                   _requests(spark, data_dir, "duplicate_requests"),
                                   _choices(spark, data_dir))
    run = new_run_dir(spark, "duplicate_entries")
    io.write_snapshot(outcomes, os.path.join(run, "outcomes"))
    done = _read_back(spark, os.path.join(run, "outcomes"))
    home = stable_dir(spark, "duplicate_entries",
                      *_paths(data_dir, "usage_log", "duplicate_requests", "app_settings"))
    segment = os.path.join(home, "appended")
    io.append_entries(spark, segment, X.created_duplicates(done))
    return done


def submit_duplicated_drafts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submit copied drafts with the values their users changed, and append the valid ones to the
    log segment kept for the data folder (a rerun appends nothing twice)."""
    home = stable_dir(spark, "submit_duplicated_drafts", *_paths(
        data_dir, "usage_log", "duplicate_requests", "draft_changes", "app_settings"))
    outcomes = finished_step(spark, home, "outcomes", X.duplicate_entries(
        C.entry_view(entries(spark, data_dir, *_E9)), _requests(spark, data_dir, "duplicate_requests"),
        _choices(spark, data_dir), _requests(spark, data_dir, "draft_changes")))
    io.append_entries(spark, os.path.join(home, "appended"), X.created_duplicates(outcomes))
    return outcomes


def harmonise_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a log in which every user, manager, tool and purpose has one spelling.

    The list of replaced spellings is written first; the new log then only joins that list.
    """
    run = new_run_dir(spark, "harmonise_log")
    spellings = Sp.replaced(Sp.common_spellings(entries(spark, data_dir, *Sp.COLUMNS),
                                                _choices(spark, data_dir)))
    io.write_snapshot(spellings, os.path.join(run, "replaced"))
    log = Sp.harmonise(C.entry_view(entries(spark, data_dir, *_E9)),
                       _read_back(spark, os.path.join(run, "replaced")))
    io.write_snapshot(log, os.path.join(run, "log"))
    return _read_back(spark, os.path.join(run, "log"), ENTRY_COLUMNS)


def incremental_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the stored clean log up to date; what each weekly load added to which month.

    The table is kept for the data folder. Point ``spark.usagelens.log.kind`` (``stored``) and
    ``spark.usagelens.log.location`` at it to run reports from it.
    """
    home = stable_dir(spark, "incremental_log_load", *_paths(data_dir, "usage_log", "log_arrivals"))
    load_arrivals(entries(spark, data_dir), read_table(spark, data_dir, "log_arrivals"), home)
    return load_history(read_stored_entries(spark, home))


def _batch(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    before = C.entry_view(entries(spark, data_dir, *_E9))
    reqs = {n: _requests(spark, data_dir, n) for n in
            ("submissions", "edit_requests", "delete_requests", "duplicate_requests")}
    # The entries the requests name, written once to the work area: every outcome is
    # computed from this small table instead of another pass over the log.
    named_path = os.path.join(new_run_dir(spark, "apply_change_batch"), "named_entries")
    io.write_snapshot(X.named_entries(before, reqs["edit_requests"], reqs["delete_requests"],
                                      reqs["duplicate_requests"]), named_path)
    named = _read_back(spark, named_path)
    return X.apply_change_batch(before, reqs["submissions"], reqs["edit_requests"],
                                reqs["delete_requests"], reqs["duplicate_requests"],
                                _choices(spark, data_dir), named=named)


def run_change_batch(spark: SparkSession, data_dir: str) -> str:
    """Write the new snapshot and every outcome table of one batch into a fresh folder."""
    return _write_all(spark, "apply_change_batch", _batch(spark, data_dir))


def apply_change_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log after one batch of submissions, edits, deletions and duplicates."""
    run = run_change_batch(spark, data_dir)
    return _read_back(spark, os.path.join(run, "log"), ENTRY_COLUMNS)


def change_batch_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the batch's new snapshot against the log before it."""
    run = run_change_batch(spark, data_dir)
    after = _read_back(spark, os.path.join(run, "log"), ENTRY_COLUMNS)
    return X.snapshot_diff(C.entry_view(entries(spark, data_dir, *_E9)), after)


def sequential_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log after replaying each entry's edits in order, renames passing ownership on."""
    return X.sequential_edits(C.entry_view(entries(spark, data_dir, *_E9)),
                              _requests(spark, data_dir, "edit_requests"))


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the entries as CSV with a header and read them back with the entry schema."""
    out = os.path.join(new_run_dir(spark, "csv_round_trip"), "csv")
    io.write_csv(C.entry_view(entries(spark, data_dir, *_E9)), out)
    return io.read_csv(spark, out, ENTRY9)


def month_partitioned_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the entries as a new snapshot partitioned by month and return it read back."""
    out = os.path.join(new_run_dir(spark, "month_partitioned_snapshot"), "entries")
    io.write_month_partitioned(C.entry_view(entries(spark, data_dir, *_E9)), out)
    schema = StructType([*ENTRY9.fields, StructField("month", DateType())])
    return spark.read.schema(schema).parquet(out)


def user_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each user's entries as CSV, one folder per exact name; return them read back."""
    out = os.path.join(new_run_dir(spark, "user_export"), "by_user")
    io.export_per_value(C.entry_view(entries(spark, data_dir, *_E9)), "name", out)
    return io.read_export(spark, out, ENTRY9).select("export_name", *ENTRY_COLUMNS)


# An in-memory database inside this JVM: no server and no port; other processes cannot see it.
EMBEDDED_JDBC_DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def jdbc_round_trip(spark: SparkSession, data_dir: str, url: str | None = None,
                    table: str = "entries", num_partitions: int = 8) -> DataFrame:
    """Replace the rows of a database table with the entries and read it back in ranges.

    Without ``url`` the table lives in an embedded in-memory database of this process.
    """
    props = {}
    if url is None:
        url = f"jdbc:derby:memory:usagelens_{uuid.uuid4().hex};create=true"
        props = {"driver": EMBEDDED_JDBC_DRIVER}
    jdbc.write_table(C.entry_view(entries(spark, data_dir, *_E9)), url, table, props)
    back = jdbc.read_table_ranges(spark, url, table, "entry_id", num_partitions, props)
    return jdbc.conform_types(back, ENTRY9)


def weekly_digest(spark: SparkSession, data_dir: str, as_of: str = DIGEST_AS_OF) -> DataFrame:
    """The Monday digest; the table for the run's ``as_of`` is written, then returned."""
    out = os.path.join(new_run_dir(spark, "weekly_digest"), "digest")
    e = entries(spark, data_dir, "ts", "ai_tool", "purpose", "duration")
    io.write_snapshot(R.weekly_digest(e, as_of)
                      .withColumn("as_of", F.lit(as_of)), out, ["as_of"])
    return _read_back(spark, out, ["panel", "key", "value"])


def monday_run(spark: SparkSession, data_dir: str, as_of: str = DIGEST_AS_OF,
               log_kind: str | None = None, log_location: str | None = None,
               log_url: str | None = None) -> DataFrame:
    """Apply all pending changes, then compute the general and every manager's figures from the
    new log.

    The log comes from the named source (``parquet``, ``csv`` or ``jdbc``; see ``read_usage_log``),
    by default the data folder's table. Every step writes its result into a folder kept for these
    inputs and this time: the entries that requests name, the new log, an outcome per request, and
    the figures. A run that starts again after a stop goes on with the first unfinished step.
    """
    tables = ("submissions", "edit_requests", "delete_requests", "duplicate_requests", "app_settings")
    log = C.entry_view(C.clean_entries(read_usage_log(spark, data_dir, log_kind, log_location, log_url), list(_E9)))
    source = [] if log_kind == "jdbc" else [log_location or table_path(data_dir, "usage_log")]
    home = stable_dir(spark, os.path.join("monday_run", as_of.replace(":", "").replace(" ", "T"),
                                          str(log_kind), str(log_location).replace("/", "_").replace(":", "_")),
                      *source, *_paths(data_dir, *tables))
    requests = [_requests(spark, data_dir, t) for t in tables[:4]]
    named = finished_step(spark, home, "named_entries", X.named_entries(log, *requests[1:]))
    parts = X.apply_change_batch(log, *requests, _choices(spark, data_dir), named=named)
    done = {name: finished_step(spark, home, name, part) for name, part in parts.items()}
    return finished_step(spark, home, "figures", R.monday_figures(done["log"], as_of))


# ---- streams -----------------------------------------------------------------------------

def _log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.read_table_stream(spark, data_dir, "usage_log", S.USAGE_LOG)


def digest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log as a stream, keep the weekly digest cube current, return the digests.

    Checkpoint and cube live in a folder kept for the data folder, so a rerun resumes where
    the last run stopped and processes only new files.
    """
    home = stable_dir(spark, "digest_stream", *_paths(data_dir, "usage_log"))
    S.digest_cube_stream(_log_stream(spark, data_dir), os.path.join(home, "cube"),
                         os.path.join(home, "checkpoint"))
    return S.digest_from_cube(S.latest_snapshot(spark, os.path.join(home, "cube"),
                                                S._CUBE_SCHEMA))


def stream_clean_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean entry table kept by a stream over the arriving log."""
    home = stable_dir(spark, "stream_clean_entries", *_paths(data_dir, "usage_log"))
    S.clean_entries_stream(_log_stream(spark, data_dir), os.path.join(home, "entries"),
                           os.path.join(home, "checkpoint"))
    return S.read_clean_table(spark, os.path.join(home, "entries"))


def stream_submission_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted submissions appended by a stream over arriving submissions."""
    home = stable_dir(spark, "stream_submission_intake", *_paths(data_dir, "submissions"))
    S.submission_intake_stream(
        S.read_table_stream(spark, data_dir, "submissions", S.SUBMISSIONS),
        os.path.join(home, "intake"), os.path.join(home, "checkpoint"))
    return S.read_accepted(spark, os.path.join(home, "intake"))


def stream_tool_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running entries and minutes per day and tool, kept by a stream."""
    home = stable_dir(spark, "stream_tool_day_totals", *_paths(data_dir, "usage_log"))
    S.tool_day_totals_stream(_log_stream(spark, data_dir), os.path.join(home, "totals"),
                             os.path.join(home, "checkpoint"))
    return S.latest_snapshot(spark, os.path.join(home, "totals"), S._TOOL_DAY_SCHEMA)


# ---- models ------------------------------------------------------------------------------

def purpose_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted purposes for held-out and unlabelled entries.

    The entries' features are written first, so that training and prediction don't clean the log
    and split its texts again in each of their passes.
    """
    out = os.path.join(new_run_dir(spark, "purpose_classifier"), "features")
    e = entries(spark, data_dir, "purpose", "result_outcome", "notes", "ai_tool", "manager")
    io.write_snapshot(Mo.purpose_features(e), out)
    return Mo.purpose_classifier(_read_back(spark, out))


def weekly_entries_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries per tool forecast for the four weeks after the span."""
    return Mo.weekly_entries_forecast(entries(spark, data_dir, "ts", "ai_tool"), SPAN_END)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How accurate the forecast would have been over the last four weeks of the span."""
    return Mo.forecast_backtest(entries(spark, data_dir, "ts", "ai_tool"), BACKTEST_START)


def user_tool_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users grouped into segments by their mix of tools and purposes."""
    e = entries(spark, data_dir, "name", "ai_tool", "purpose")
    return Mo.user_tool_clusters(e, _choices(spark, data_dir))
