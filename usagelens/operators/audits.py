"""Audits of the raw and cleaned log: repeated deliveries, identical content, name variants,
legacy code use, and a one-pass heavy-hitter ranking of users."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.functions import fold, is_blank
from usagelens.schema import EDITABLE_COLUMNS


def repeated_deliveries(log: DataFrame) -> DataFrame:
    """Entry ids stored in more than one row of the raw log, with their number of rows."""
    return (log.groupBy("entry_id").agg(F.count(F.lit(1)).alias("n_copies"))
            .where(F.col("n_copies") > 1))


def identical_content_entries(entries: DataFrame) -> DataFrame:
    """Entries sharing their seven form fields with another entry (NULL equal to NULL).

    Grouping on the content columns treats NULLs as equal, and its partial aggregate keeps a
    very common content cheap. The groups are then joined back to their entries with
    NULL-safe equality on every content column (a hash of the content could collide); a hot
    content value is one skewed join key, which adaptive execution splits.
    """
    content = list(EDITABLE_COLUMNS)
    rows = entries.select("entry_id", *content)
    groups = (rows.groupBy(*content)
              .agg(F.min("entry_id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
              .where(F.col("group_size") > 1))
    g = groups.select(*[F.col(c).alias(f"_g_{c}") for c in content], "group_id", "group_size")
    cond = None
    for c in content:
        eq = F.col(c).eqNullSafe(F.col(f"_g_{c}"))
        cond = eq if cond is None else cond & eq
    return rows.join(g, cond, "inner").select("entry_id", "group_id", "group_size")


def name_variants(entries: DataFrame) -> DataFrame:
    """Normalised names (stripped, lower-cased) stored under two or more spellings."""
    per_spelling = (entries.where(~is_blank("name"))
                    .groupBy(fold("name").alias("norm_name"), "name")
                    .agg(F.count(F.lit(1)).alias("_k")))
    return (per_spelling.groupBy("norm_name")
            .agg(F.count(F.lit(1)).alias("n_spellings"),
                 F.sum("_k").cast("bigint").alias("n_entries"))
            .where(F.col("n_spellings") >= 2))


def legacy_code_distribution(entries: DataFrame) -> DataFrame:
    """Entries per decoded task-complexity and workflow-impact value; NULLs left out."""
    stacked = entries.select(F.explode(F.array(
        F.struct(F.lit("task_complexity").alias("field"), F.col("task_complexity").alias("value")),
        F.struct(F.lit("workflow_impact").alias("field"), F.col("workflow_impact").alias("value")),
    )).alias("_f")).select("_f.field", "_f.value")
    return (stacked.where(F.col("value").isNotNull()).groupBy("field", "value")
            .agg(F.count(F.lit(1)).alias("n_entries")))


def approx_top_users(entries: DataFrame, k: int = 10, error: float = 0.0005) -> DataFrame:
    """The ``k`` heaviest users by a mergeable Misra-Gries summary, in one pass.

    Every task keeps at most ``1 / error`` counters over its rows; the summaries are then
    summed per name in a shuffle of at most that many rows per task. Estimates never
    exceed the true count and fall short by at most ``error`` times the number of entries,
    however many distinct names there are.
    """
    capacity = int(1 / error)

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Runs in the Python workers: it uses only pandas and the captured capacity, so the
        # workers need nothing of this package. When more than ``capacity`` counters exist,
        # the next largest count is subtracted from all and non-positive ones dropped; each
        # such step lowers every estimate by at most (rows seen) / (capacity + 1).
        counters = pd.Series(dtype="int64")
        for pdf in batches:
            counters = counters.add(pdf["name"].value_counts(), fill_value=0).astype("int64")
            if len(counters) > capacity:
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters - cut
                counters = counters[counters > 0]
        yield pd.DataFrame({"name": counters.index.astype(object),
                            "c": counters.values.astype("int64")})

    summaries = (entries.select("name").where(F.col("name").isNotNull())
                 .mapInPandas(summarise, "name string, c bigint"))
    estimates = summaries.groupBy("name").agg(F.sum("c").alias("n_entries_est"))
    order = [F.desc("n_entries_est"), F.asc("name")]
    top = estimates.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "name", "n_entries_est")
