"""Dashboards and digests as long tables, each from one grouping-sets aggregate.

Every panel of a dashboard is a group-by over the same entries. Instead of one scan and
shuffle per panel, all grouping keys go into one ``GROUPING SETS`` aggregate: the rows are
expanded once per set inside the scan stage, partially aggregated there, and shuffled as
small partial aggregates. ``grouping_id`` tells which set a result row belongs to, so a
rolled-up NULL is never mistaken for a NULL key (those are dropped per panel).

Layouts: dashboards give ``scope, panel, key1, key2, metric, value``; the statistics bundle
and digests give ``panel, key, value`` (with a scope or window column where there are many).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagelens.functions import digest_window_end, iso_date, month_start, ntz_literal, week_end
from usagelens.operators.metrics import mean_of
from usagelens.operators.trends import in_period, with_gap

_DIMS = ["purpose", "ai_tool", "manager", "day", "week_end"]


def _gid(grouped: Sequence[str], dims: Sequence[str]) -> int:
    """The ``grouping_id`` of a set: bit set for each dimension rolled up (not grouped).

    Scope columns come first and are always grouped, so their bits are zero and they can
    be left out here.
    """
    n = len(dims)
    return sum(1 << (n - 1 - i) for i, d in enumerate(dims) if d not in grouped)


def _panel(cond: Column, panel: str, key1: Column | None, key2: Column | None,
           metrics: dict[str, Column]) -> list[Column]:
    """Report rows (as structs) that an aggregate row yields when ``cond`` holds."""
    null = F.lit(None).cast("string")
    return [F.when(cond, F.struct(
        F.lit(panel).alias("panel"),
        (key1 if key1 is not None else null).cast("string").alias("key1"),
        (key2 if key2 is not None else null).cast("string").alias("key2"),
        F.lit(m).alias("metric"), v.cast("double").alias("value")))
        for m, v in metrics.items()]


def dashboard(entries: DataFrame, scope_col: str | None = None, all_panels: bool = True,
              start: str | None = None, end: str | None = None) -> DataFrame:
    """The dashboard panels for the whole log or for every value of ``scope_col`` at once.

    Unscoped (``scope = 'all'``) it has eight panels; scoped, six (no manager or purpose
    insights), each over the scope's own entries. Time panels use entries with a timestamp
    in ``[start, end)``, and each scope's calendar spans its own first to last day or week.

    Everything comes from one aggregate. A window over its rows tells each day and week the next
    one with data, so that its row also yields the empty ones in between.
    """
    scope = F.col(scope_col) if scope_col else F.lit("all")
    base = entries.where(F.col(scope_col).isNotNull()) if scope_col else entries
    timed = in_period("ts", start, end)
    base = base.select(
        scope.alias("scope"), "purpose", "ai_tool",
        (F.col("manager") if all_panels else F.lit(None).cast("string")).alias("manager"),
        F.when(timed, F.to_date("ts")).alias("day"),
        F.when(timed, week_end("ts")).alias("week_end"),
        "duration")
    sets = [["purpose"], ["purpose", "ai_tool"], ["ai_tool"], ["day"], ["week_end"]]
    if all_panels:
        sets.append(["manager"])
    agg = base.groupingSets(
        [[F.col("scope"), *[F.col(c) for c in s]] for s in sets],
        "scope", *_DIMS,
    ).agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("_rows"),
        F.count("duration").alias("_n"),
        F.sum("duration").alias("_s"),
    )

    def is_set(grouped: list[str]) -> Column:
        cond = F.col("_gid") == _gid(grouped, _DIMS)
        for c in grouped:
            cond = cond & F.col(c).isNotNull()
        return cond

    avg = mean_of("_s", "_n")
    structs = (
        _panel(is_set(["purpose"]), "purpose_distribution", F.col("purpose"), None,
               {"n_entries": F.col("_rows")})
        + _panel(is_set(["purpose", "ai_tool"]) & (F.col("_n") > 0), "purpose_tool_heatmap",
                 F.col("purpose"), F.col("ai_tool"), {"avg_duration": avg})
        + _panel(is_set(["ai_tool"]), "total_duration_per_tool", F.col("ai_tool"), None,
                 {"total_duration": F.coalesce(F.col("_s"), F.lit(0))})
        + _panel(is_set(["ai_tool"]), "tool_effectiveness", F.col("ai_tool"), None,
                 {"avg_duration": avg, "n_tasks": F.col("_n")}))
    if all_panels:
        structs += (
            _panel(is_set(["manager"]), "manager_insights", F.col("manager"), None,
                   {"n_tasks": F.col("_n"), "avg_duration": avg})
            + _panel(is_set(["purpose"]), "purpose_insights", F.col("purpose"), None,
                     {"n_tasks": F.col("_n"), "avg_duration": avg}))

    day_set, week_set = is_set(["day"]), is_set(["week_end"])
    period = F.when(day_set, F.col("day")).when(week_set, F.col("week_end"))
    # Only days and weeks need their neighbours; other keys, which may be many, are spread out.
    spread = F.when(period.isNull(), F.xxhash64("purpose", "ai_tool", "manager"))
    following = F.lead(period).over(Window.partitionBy("scope", "_gid", spread).orderBy(period))

    def series(cond: Column, panel: str, start: str, step_days: int, metric: str, value: Column,
               empty: Column) -> Column:
        return F.when(cond, F.transform(with_gap(F.col(start), F.col("_next"), step_days), lambda d, i: F.struct(
            F.lit(panel).alias("panel"), iso_date(d).alias("key1"), F.lit(None).cast("string").alias("key2"),
            F.lit(metric).alias("metric"), F.when(i == 0, value.cast("double")).otherwise(empty).alias("value"))))

    rows = F.coalesce(
        series(day_set, "daily_counts", "day", 1, "n_entries", F.col("_rows"), F.lit(0.0)),
        series(week_set, "weekly_avg_duration", "week_end", 7, "avg_duration", avg, F.lit(None).cast("double")),
        F.filter(F.array(*structs), lambda r: r.isNotNull()))
    return (agg.withColumn("_next", following).select("scope", F.explode(rows).alias("_r"))
            .select("scope", "_r.panel", "_r.key1", "_r.key2", "_r.metric", "_r.value"))


def _bundle(entries: DataFrame, by: Sequence[str], with_share: bool,
            values: dict[str, Column] | None = None) -> DataFrame:
    """The statistics bundle per value of ``by`` (or once): totals, tool figures, purposes.

    One grouping-sets aggregate computes the three levels; the purpose share divides by the
    scope's count of entries with a purpose, read from the same aggregate through a window
    per scope over the aggregated rows.

    ``values`` names several states of the entries to report side by side, each with the condition
    for an entry to count in it. Every state gets a column, NULL where a bundle of its entries
    alone would lack the row. By default, all entries count in one column, ``value``.
    """
    by = list(by)
    states = values or {"value": F.lit(True)}
    dims = ["ai_tool", "purpose"]
    sets = [[*by], [*by, "ai_tool"], [*by, "purpose"]]
    flagged = entries.select(*by, *dims, "duration", *[c.alias(f"_in_{v}") for v, c in states.items()])

    def counted(state: str, column: str) -> Column:
        return F.when(F.col(f"_in_{state}"), F.col(column))

    agg = flagged.groupingSets([[F.col(c) for c in s] for s in sets], *by, *dims).agg(
        F.grouping_id().alias("_gid"),
        *[a for v in states for a in (
            F.count(counted(v, f"_in_{v}")).alias(f"_rows_{v}"),
            F.count(counted(v, "duration")).alias(f"_n_{v}"),
            F.sum(counted(v, "duration")).alias(f"_s_{v}"),
            F.count(counted(v, "purpose")).alias(f"_with_purpose_{v}"))])
    total_gid, tool_gid, purpose_gid = _gid([], dims), _gid(["ai_tool"], dims), \
        _gid(["purpose"], dims)
    if with_share:
        for v in states:
            named = F.col(f"_with_purpose_{v}")
            agg = agg.withColumn(f"_den_{v}", F.max(F.when(F.col("_gid") == total_gid, named)).over(
                Window.partitionBy(*by)) if by else
                agg.where(F.col("_gid") == total_gid).agg(F.max(named)).scalar())

    def row(cond: Column, panel: str, key: Column, figure) -> Column:
        return F.when(cond, F.struct(
            F.lit(panel).alias("panel"), key.alias("key"),
            *[F.when(F.col(f"_rows_{v}") > 0, figure(v)).cast("double").alias(v) for v in states]))

    def mean(v: str) -> Column:
        return mean_of(f"_s_{v}", f"_n_{v}")

    null = F.lit(None).cast("string")
    total = F.col("_gid") == total_gid
    tool = (F.col("_gid") == tool_gid) & F.col("ai_tool").isNotNull()
    purpose = (F.col("_gid") == purpose_gid) & F.col("purpose").isNotNull()
    rows = [
        row(total, "total_entries", null, lambda v: F.col(f"_rows_{v}")),
        row(total, "avg_duration", null, mean),
        row(tool, "avg_duration_per_tool", F.col("ai_tool"), mean),
        row(tool, "total_duration_per_tool", F.col("ai_tool"),
            lambda v: F.coalesce(F.col(f"_s_{v}"), F.lit(0))),
        row(purpose, "purpose_distribution", F.col("purpose"), lambda v: F.col(f"_rows_{v}")),
    ]
    if with_share:
        rows.append(row(purpose, "purpose_share", F.col("purpose"),
                        lambda v: F.col(f"_rows_{v}") * F.lit(100.0) / F.col(f"_den_{v}")))
    return (agg.select(*by, F.explode(F.filter(F.array(*rows), lambda r: r.isNotNull())).alias("_r"))
            .select(*by, "_r.panel", "_r.key", *[f"_r.{v}" for v in states]))


def basic_stats(entries: DataFrame) -> DataFrame:
    """Totals, per-tool duration figures and the purpose distribution; empty input, no rows."""
    return _bundle(entries, [], with_share=False)


def last_n_days(entries: DataFrame, as_of: str, days: int = 7) -> DataFrame:
    """Entries with ``ts >= as_of - days``: inclusive, not aligned to midnight, no upper
    bound. NULL timestamps are dropped. The bound folds to a constant that reaches the scan
    when ``ts`` is stored typed, and whole months are skipped in a table divided by ``month``."""
    cutoff = ntz_literal(as_of) - F.make_dt_interval(F.lit(days))
    if "month" in entries.columns:
        entries = entries.where(F.col("month") >= month_start(cutoff))
    return entries.where(F.col("ts") >= cutoff)


def weekly_digest(entries: DataFrame, as_of: str, days: int = 7) -> DataFrame:
    """The digest over the trailing ``days`` before ``as_of``; no rows when that is empty."""
    return _bundle(last_n_days(entries, as_of, days), [], with_share=True)


def digest_by(entries: DataFrame, scope_col: str, as_of: str, days: int = 7) -> DataFrame:
    """The digest for every non-NULL value of ``scope_col``, each over its own entries."""
    recent = last_n_days(entries, as_of, days).where(F.col(scope_col).isNotNull())
    return (_bundle(recent.withColumn("scope", F.col(scope_col)), ["scope"], with_share=True)
            .select("scope", "panel", "key", "value"))


def _by_digest_window(entries: DataFrame, hour: int) -> DataFrame:
    return (entries.where(F.col("ts").isNotNull())
            .withColumn("window_end", digest_window_end("ts", hour).cast("timestamp_ntz")))


def digest_history(entries: DataFrame, hour: int = 8) -> DataFrame:
    """The weekly digest of every Monday run in the log's history, in one pass."""
    return (_bundle(_by_digest_window(entries, hour), ["window_end"], with_share=True)
            .select("window_end", "panel", "key", "value"))


def digest_restatements(entries: DataFrame, arrivals: DataFrame, hour: int = 8) -> DataFrame:
    """Every figure of the digest history as it was sent, and as it is with late entries.

    ``sent_value`` counts the entries whose first arrival (``entry_id, arrived_at``) lies before
    the window's end, ``final_value`` all of them. Entries without an arrival count in the latter
    only. Both come from one aggregate, so a late entry can't shift a figure between the two.
    """
    first = arrivals.groupBy("entry_id").agg(F.min("arrived_at").alias("_first"))
    known = _by_digest_window(entries, hour).join(first, "entry_id", "left")
    in_time = F.coalesce(F.col("_first") < F.col("window_end"), F.lit(False))
    return (_bundle(known, ["window_end"], with_share=True,
                    values={"sent_value": in_time, "final_value": F.lit(True)})
            .select("window_end", "panel", "key", "sent_value", "final_value"))


def monday_figures(log: DataFrame, as_of: str, days: int = 7) -> DataFrame:
    """The digest over all recent entries (``scope`` NULL) and over those of every manager."""
    overall = weekly_digest(log, as_of, days).select(
        F.lit(None).cast("string").alias("scope"), "panel", "key", "value")
    return overall.unionByName(digest_by(log, "manager", as_of, days))
