"""Per-tool, per-purpose and per-manager statistics over entries.

Each operator takes an entry table (see ``clean_entries``) and optional ``by`` scope columns,
so one function serves the whole log, each manager and each user. Group keys are compared
exactly as stored; an entry whose key is NULL leaves that grouping only. All aggregates are
hash aggregates with a partial (map-side) step, so a key holding a large share of the rows
ships one partial row per task, not its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _keys(by: Sequence[str], *more: str) -> list[str]:
    return [*by, *more]


def _non_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def mean_of(sum_col: Column | str, n_col: Column | str) -> Column:
    """Mean from an exact integer sum and a count; NULL when the count is 0."""
    s = F.col(sum_col) if isinstance(sum_col, str) else sum_col
    n = F.col(n_col) if isinstance(n_col, str) else n_col
    return F.when(n > 0, s.cast("double") / n)


def overall_stats(entries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``total_entries`` (all rows) and ``avg_duration`` (non-NULL durations).

    Unscoped, empty input gives one row ``(0, NULL)``.
    """
    aggs = [F.count(F.lit(1)).alias("total_entries"), F.avg("duration").alias("avg_duration")]
    if by:
        return _non_null(entries, by).groupBy(*by).agg(*aggs)
    return entries.agg(*aggs)


def avg_duration_per_tool(entries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    keys = _keys(by, "ai_tool")
    return _non_null(entries, keys).groupBy(*keys).agg(F.avg("duration").alias("avg_duration"))


def total_duration_per_tool(entries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Total minutes per tool; a tool whose durations are all NULL totals 0."""
    keys = _keys(by, "ai_tool")
    return _non_null(entries, keys).groupBy(*keys).agg(
        F.coalesce(F.sum("duration"), F.lit(0)).cast("bigint").alias("total_duration"))


def purpose_distribution(entries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Entries per purpose, largest first, ties by purpose."""
    keys = _keys(by, "purpose")
    return (_non_null(entries, keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("n_entries"))
            .orderBy(*[F.col(c) for c in by], F.desc("n_entries"), F.asc("purpose")))


def purpose_share(entries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per purpose, entries and their percentage of the entries that have a purpose.

    Unscoped, the denominator is a scalar subquery over the aggregate, so no step gathers the
    groups in one task; scoped, a window per scope.
    """
    counts = purpose_distribution(entries, by)
    if by:
        total = F.sum("n_entries").over(Window.partitionBy(*by))
    else:
        total = counts.agg(F.sum("n_entries")).scalar()
    return counts.withColumn("pct", F.col("n_entries") * F.lit(100.0) / total)


def _task_stats(entries: DataFrame, keys: list[str]) -> DataFrame:
    return _non_null(entries, keys).groupBy(*keys).agg(
        F.count("duration").alias("n_tasks"), F.avg("duration").alias("avg_duration"))


def tool_effectiveness(entries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per tool: tasks with a duration and their mean duration (NULL if there are none)."""
    keys = _keys(by, "ai_tool")
    return _task_stats(entries, keys).select(*keys, "avg_duration", "n_tasks")


def manager_insights(entries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    keys = _keys(by, "manager")
    return _task_stats(entries, keys).select(*keys, "n_tasks", "avg_duration")


def purpose_insights(entries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    keys = _keys(by, "purpose")
    return _task_stats(entries, keys).select(*keys, "n_tasks", "avg_duration")


def exact_median(df: DataFrame, keys: Sequence[str], value: str,
                 alias: str = "value") -> DataFrame:
    """Exact median of ``value`` per group, without gathering a group's rows.

    Rows are first counted per distinct value (a partial aggregate), then a running count over
    each group's distinct values locates the one or two middle values. Memory per group grows
    with its number of distinct values, not its rows, so a hot group stays cheap.
    """
    keys = list(keys)
    hist = (_non_null(df, [*keys, value]).groupBy(*keys, value)
            .agg(F.count(F.lit(1)).alias("_k")))
    w = Window.partitionBy(*keys)
    hist = (hist
            .withColumn("_cum", F.sum("_k").over(
                w.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .withColumn("_n", F.sum("_k").over(w)))
    lo_rank = F.floor((F.col("_n") + 1) / 2)
    hi_rank = F.floor(F.col("_n") / 2) + 1
    return hist.groupBy(*keys).agg(
        ((F.min(F.when(F.col("_cum") >= lo_rank, F.col(value)))
          + F.min(F.when(F.col("_cum") >= hi_rank, F.col(value)))).cast("double") / 2)
        .alias(alias))


_AGGREGATES: dict[str, Callable[[str], Column]] = {
    "mean": lambda c: F.avg(c),
    "sum": lambda c: F.sum(c),
    "count": lambda c: F.count(c),
    "min": lambda c: F.min(c),
    "max": lambda c: F.max(c),
}


def pivot_table(entries: DataFrame, index: str, columns: str, values: str,
                aggfunc: str | Callable[[Column], Column] = "mean",
                by: Sequence[str] = ()) -> DataFrame:
    """A pivot in long form: one row per (index, columns) pair with at least one value.

    ``aggfunc`` is ``mean``, ``sum``, ``count``, ``min``, ``max`` or ``median`` (exact), or any
    ``Column -> Column`` aggregate such as a grouped ``pandas_udf``. Pairs without a non-NULL
    value and NULL keys are absent; ``to_wide`` turns the result into a matrix. Unknown columns
    or aggregates raise ``ValueError``.
    """
    for c in (*by, index, columns, values):
        if c not in entries.columns:
            raise ValueError(f"pivot_table: no column {c!r}")
    keys = _keys(by, index, columns)
    if aggfunc == "median":
        return exact_median(entries, keys, values)
    if callable(aggfunc):
        fn = aggfunc(F.col(values))
    elif aggfunc in _AGGREGATES:
        fn = _AGGREGATES[aggfunc](values)
    else:
        raise ValueError(f"pivot_table: unknown aggregate {aggfunc!r}")
    return (_non_null(entries, [*keys, values]).groupBy(*keys)
            .agg(fn.cast("double").alias("value")))


def to_wide(long: DataFrame, index: str, columns: str, keys: Sequence[str],
            value: str = "value") -> DataFrame:
    """Wide matrix of a long pivot over a given list of column keys.

    Keys are free text, so the caller names them; giving them also saves the pass Spark would
    spend discovering them. Missing cells are NULL.
    """
    return long.groupBy(index).pivot(columns, list(keys)).agg(F.first(value))


def purpose_tool_heatmap(entries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean duration per (purpose, tool) with at least one duration, in long form."""
    return (pivot_table(entries, "purpose", "ai_tool", "duration", "mean", by)
            .withColumnRenamed("value", "avg_duration"))


SAVING_PANELS = {
    "overall": [], "tool": ["ai_tool"], "purpose_tool": ["purpose", "ai_tool"],
    "complexity_impact": ["task_complexity", "workflow_impact"], "satisfaction": ["satisfaction"],
}


def time_saved_report(entries: DataFrame) -> DataFrame:
    """Mean task minutes with and without AI, overall and by each of ``SAVING_PANELS``' keys.

    Only entries that record both times count; one with a NULL key is left out of that panel.
    """
    def group(panel: str, keys: list[str]) -> Column:
        key1, key2 = ([F.col(k).cast("string") for k in keys] + [F.lit(None).cast("string")] * 2)[:2]
        row = F.struct(F.lit(panel).alias("panel"), key1.alias("key1"), key2.alias("key2"))
        known = F.lit(True)
        for k in keys:
            known = known & F.col(k).isNotNull()
        return F.when(known, row)

    groups = F.array_compact(F.array(*[group(p, k) for p, k in SAVING_PANELS.items()]))
    return (entries.where("duration IS NOT NULL AND time_without_ai IS NOT NULL")
            .select(F.explode(groups).alias("g"), F.col("duration").cast("bigint").alias("d"),
                    F.col("time_without_ai").cast("bigint").alias("w"))
            .groupBy("g.panel", "g.key1", "g.key2")
            .agg(F.count(F.lit(1)).alias("n_tasks"), F.avg("w").alias("avg_without_ai"),
                 F.avg("d").alias("avg_duration"),
                 F.avg(F.col("w") - F.col("d")).alias("avg_time_saved")))


def distinct_managers(entries: DataFrame) -> DataFrame:
    return (entries.select("manager").where(F.col("manager").isNotNull())
            .distinct().orderBy("manager"))


def submission_count(entries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    keys = _keys(by, "name")
    return _non_null(entries, keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("n_entries"))
