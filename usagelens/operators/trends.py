"""Daily and weekly series with gaps filled from each scope's own calendar.

A calendar runs from a scope's first to its last day (or week) with data. Gaps are filled on the
aggregate, never on raw rows: every day knows the scope's next day with data, and adds the empty
days up to it. That takes one window over the aggregated days, and no calendar table or join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagelens.functions import ntz_literal, week_end


def in_period(ts: Column | str, start: str | None = None, end: str | None = None) -> Column:
    """``start <= ts < end``; either bound may be omitted. NULL timestamps never match."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    cond = ts.isNotNull()
    if start is not None:
        cond = cond & (ts >= ntz_literal(start))
    if end is not None:
        cond = cond & (ts < ntz_literal(end))
    return cond


def with_gap(start: Column, next_start: Column, step_days: int) -> Column:
    """The period at ``start`` and the empty ones before ``next_start`` (the next with data, or NULL)."""
    last = F.coalesce(F.date_sub(next_start, step_days), start)
    return F.sequence(start, last, F.make_dt_interval(F.lit(step_days)))


def _fill(agg: DataFrame, by: Sequence[str], period: str, step_days: int,
          values: dict[str, Column]) -> DataFrame:
    """Add each scope's empty periods, ``values`` giving what their columns hold."""
    following = F.lead(period).over(Window.partitionBy(*by).orderBy(period))
    periods = agg.withColumn("_next", following).select(
        *by, *values, F.posexplode(with_gap(F.col(period), F.col("_next"), step_days)).alias("_gap", period))
    return periods.select(*by, period, *[
        F.when(F.col("_gap") == 0, F.col(c)).otherwise(empty).alias(c) for c, empty in values.items()])


def daily_counts(entries: DataFrame, by: Sequence[str] = (), start: str | None = None,
                 end: str | None = None) -> DataFrame:
    """Entries per day from each scope's first to last day; empty days are 0.

    Only entries with a timestamp in ``[start, end)`` (bounds optional) and non-NULL scope
    keys count.
    """
    by = list(by)
    cond = in_period("ts", start, end)
    for c in by:
        cond = cond & F.col(c).isNotNull()
    agg = (entries.where(cond).groupBy(*by, F.to_date("ts").alias("day"))
           .agg(F.count(F.lit(1)).alias("n_entries")))
    return _fill(agg, by, "day", 1, {"n_entries": F.lit(0).cast("bigint")})


def weekly_avg_duration(entries: DataFrame, by: Sequence[str] = (), start: str | None = None,
                        end: str | None = None) -> DataFrame:
    """Mean duration per Monday-to-Sunday week, labelled by its Sunday; empty weeks are NULL."""
    by = list(by)
    cond = in_period("ts", start, end)
    for c in by:
        cond = cond & F.col(c).isNotNull()
    agg = (entries.where(cond).groupBy(*by, week_end("ts").alias("week_end"))
           .agg(F.sum("duration").alias("_s"), F.count("duration").alias("_n")))
    filled = _fill(agg, by, "week_end", 7, {"_s": F.lit(None), "_n": F.lit(0)})
    return filled.select(*by, "week_end",
                         F.when(F.col("_n") > 0, F.col("_s").cast("double") / F.col("_n"))
                         .alias("avg_duration"))


def rolling_entries(entries: DataFrame, first_day: str, last_day: str,
                    days: int = 7) -> DataFrame:
    """For each date of ``[first_day, last_day]``, entries in the trailing ``days`` days.

    Counts per day are aggregated first. Each calendar day is paired with its ``days``
    source dates (an equi-join on the date against the daily counts), so no step gathers
    the series in one task.
    """
    lo = F.date_sub(F.lit(first_day).cast("date"), days - 1)
    hi = F.lit(last_day).cast("date")
    d = F.to_date("ts")
    per_day = (entries.where(F.col("ts").isNotNull() & (d >= lo) & (d <= hi))
               .groupBy(d.alias("day")).agg(F.count(F.lit(1)).alias("n")))
    cal = (per_day.sparkSession.range(1)
           .select(F.explode(F.sequence(F.lit(first_day).cast("date"),
                                        F.lit(last_day).cast("date"))).alias("day")))
    # Each calendar day sums the counts of its trailing window: an equi-join on the offset.
    offsets = cal.select("day", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_o"))
    pairs = offsets.select("day", F.date_sub("day", F.col("_o")).alias("_src"))
    joined = pairs.join(per_day.withColumnRenamed("day", "_src"), "_src", "left")
    return (joined.groupBy("day")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_entries_7d")))
