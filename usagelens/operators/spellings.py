"""One spelling per user, manager, tool and purpose.

Free text splits groups in reports: ``Codeloom``, ``codeloom`` and ``codeloom `` are one tool.
Values are variants of each other if they are equal without outer white space and case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.functions import fold, strip_ws
from usagelens.operators.changes import KIND_COLUMN

COLUMNS = ["name", "manager", "ai_tool", "purpose"]


def common_spellings(entries: DataFrame, choices: DataFrame) -> DataFrame:
    """Every stored value of the four columns with the spelling its variants share.

    That is the configured choice that is a variant of it (the smallest, if several are), else
    the stripped spelling that most entries have (ties: the smallest). Names have no choices.
    Columns: ``column_name``, ``value``, ``replacement``, ``n_entries``.

    Entries are counted per value first; everything after works on distinct values.
    """
    values = entries.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in COLUMNS])).alias("v"))
    counts = (values.select("v.*").where("value IS NOT NULL").groupBy("column_name", "value")
              .agg(F.count(F.lit(1)).alias("n_entries")).withColumn("_variant", fold("value")))
    most = (counts.groupBy("column_name", "_variant", strip_ws("value").alias("_spelling"))
            .agg(F.sum("n_entries").alias("_n")).groupBy("column_name", "_variant")
            .agg(F.min(F.struct(-F.col("_n"), "_spelling")).getField("_spelling").alias("_most")))
    column = F.coalesce(*[F.when(F.col("kind") == k, F.lit(c)) for k, c in KIND_COLUMN.items()])
    chosen = (choices.groupBy(column.alias("column_name"), fold("choice").alias("_variant"))
              .agg(F.min("choice").alias("_choice")))
    key = ["column_name", "_variant"]
    return counts.join(most.join(chosen, key, "left"), key).select(
        "column_name", "value", F.coalesce("_choice", "_most").alias("replacement"), "n_entries")


def replaced(spellings: DataFrame) -> DataFrame:
    """Only the values that change."""
    return spellings.where("value <> replacement")


def harmonise(entries: DataFrame, spellings: DataFrame) -> DataFrame:
    """The entries with every value of the four columns in its common spelling.

    Only values that change are joined. They are few next to the log, so adaptive execution
    broadcasts them where they fit, and splits the partitions of frequent values where not.
    Applied to its own output, the whole rule changes nothing.
    """
    out = entries
    for c in COLUMNS:
        new = replaced(spellings).where(F.col("column_name") == c).select(
            F.col("value").alias(c), F.col("replacement").alias("_new"))
        out = out.join(new, c, "left").withColumn(c, F.coalesce("_new", c)).drop("_new")
    return out.select(*entries.columns)
