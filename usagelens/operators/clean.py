"""From the stored log to the canonical entry table.

The stored log may hold the same entry more than once (a repeated delivery repeats the id and
every value), timestamps as free text and legacy rating codes. ``clean_entries`` resolves all
three without dropping or altering anything else; every analysis in the package reads its
output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.functions import (
    decode_task_complexity,
    decode_workflow_impact,
    display_date,
    is_blank,
    parse_ts,
    strip_ws,
)
from usagelens.schema import ENTRIES, ENTRY_COLUMNS, LEGACY_COLUMNS


def dedupe_deliveries(log: DataFrame) -> DataFrame:
    """One row per ``entry_id``: repeated deliveries are identical, so any copy will do."""
    return log.dropDuplicates(["entry_id"])


_DECODE = {
    "ts": parse_ts,
    "task_complexity": decode_task_complexity,
    "workflow_impact": decode_workflow_impact,
}


def clean_entries(log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Typed, de-duplicated entries with parsed timestamps and decoded legacy codes.

    Text, durations and the two legacy integers are kept exactly as stored; no row is dropped
    for bad values. ``columns`` limits the table to ``entry_id`` and the named columns.

    Repeated deliveries repeat every value, so a ``distinct`` over the kept columns leaves
    one row per ``entry_id``. Unlike keeping the first row per id, it is deterministic:
    filters and semi joins of later steps (a user, a manager, a time range, the ids some
    requests name) are pushed below the shuffle, and only the columns a job uses are read.
    The rows are hash-partitioned by ``entry_id`` alone, which the distinct accepts as is and
    which later joins on the id reuse instead of shuffling the log again. The id is
    near-unique, so the partitions are even; a map-side pre-aggregation would remove only
    the few copies.
    """
    names = [f.name for f in ENTRIES.fields]
    keep = names if columns is None else ["entry_id", *[c for c in names[1:] if c in columns]]
    return decode_entries(log.select(*keep)).repartition("entry_id").distinct()


def decode_entries(rows: DataFrame) -> DataFrame:
    """Parse the timestamp text and decode the legacy codes of de-duplicated log rows."""
    return rows.select(*[(_DECODE[c](c) if c in _DECODE else F.col(c)).alias(c)
                         for c in rows.columns])


def entry_view(entries: DataFrame) -> DataFrame:
    """The nine application columns of an entry table."""
    return entries.select(*ENTRY_COLUMNS)


def parse_timestamps(log: DataFrame) -> DataFrame:
    """Per distinct entry: the stored text and the parsed timestamp."""
    return log.select("entry_id", "ts").distinct().select(
        "entry_id", F.col("ts").alias("ts_text"), parse_ts("ts").alias("ts"))


def display_dates(log: DataFrame) -> DataFrame:
    """Per distinct entry: the stored time rendered as MM/dd/yyyy for display."""
    return (log.select("entry_id", "ts").distinct()
            .select("entry_id", display_date("ts").alias("display_date")))


def conform_legacy_entries(legacy: DataFrame) -> DataFrame:
    """Bring the older table generation to the canonical schema.

    Stored column names map to ours, missing columns become NULL and the rating codes are
    decoded. Idempotent: decoded labels pass through a second decoding unchanged, so the
    function also accepts its own output (already in canonical names).
    """
    if "rowid" in legacy.columns:
        legacy = legacy.select(
            F.col("rowid").alias("entry_id"),
            F.col("Name").alias("name"),
            F.col("Manager").alias("manager"),
            F.col("AI_Tool").alias("ai_tool"),
            F.col("Purpose").alias("purpose"),
            F.col("Duration").alias("duration"),
            F.col("Notes").alias("notes"),
            F.col("Task_Complexity").alias("task_complexity"),
            F.col("Workflow_Impact").cast("string").alias("workflow_impact"),
        )
    cols = []
    for field in ENTRIES.fields:
        if field.name == "task_complexity":
            cols.append(decode_task_complexity("task_complexity").alias(field.name))
        elif field.name == "workflow_impact":
            cols.append(decode_workflow_impact("workflow_impact").alias(field.name))
        elif field.name in legacy.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return legacy.select(*cols)


def unify_generations(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Current and legacy entries in one table, tagged by ``origin``; nothing is merged.

    Each generation is brought to the canonical schema on its own (its stored types differ),
    then the two are stacked by name.
    """
    cols = [f.name for f in ENTRIES.fields]
    return (current.select(F.lit("current").alias("origin"), *cols)
            .unionByName(legacy.select(F.lit("legacy").alias("origin"), *cols)))


_TEXT_FIELDS = ["name", "manager", "ai_tool", "purpose", "result_outcome"]


def data_quality_report(log: DataFrame) -> DataFrame:
    """Per column and issue, the number of entries affected, zero counts included.

    One aggregate over the de-duplicated entries counts every issue at once; the repeated
    deliveries come from the same pass through the per-id copy count.
    """
    per_id = (log.groupBy("entry_id", *_TEXT_FIELDS, "duration", "ts")
              .agg(F.count(F.lit(1)).alias("_copies")))
    ts = parse_ts("ts")
    checks: list[tuple[str, str, F.Column]] = []
    for c in _TEXT_FIELDS:
        col = F.col(c)
        checks += [
            (c, "null", col.isNull()),
            (c, "blank", col.isNotNull() & is_blank(col)),
            (c, "padded", ~is_blank(col) & (strip_ws(col) != col)),
        ]
    checks += [
        ("duration", "null", F.col("duration").isNull()),
        ("duration", "not_positive", F.col("duration") <= 0),
        ("ts", "null", F.col("ts").isNull()),
        ("ts", "unparseable", F.col("ts").isNotNull() & ts.isNull()),
    ]
    counts = per_id.agg(
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"c{i}")
          for i, (_, _, cond) in enumerate(checks)],
        (F.sum("_copies") - F.count(F.lit(1))).alias("c_rep"),
    )
    rows = [F.struct(F.lit(c).alias("column_name"), F.lit(issue).alias("issue"),
                     F.coalesce(F.col(f"c{i}"), F.lit(0)).cast("bigint").alias("n_entries"))
            for i, (c, issue, _) in enumerate(checks)]
    rows.append(F.struct(F.lit("entry_id").alias("column_name"),
                         F.lit("repeated_delivery").alias("issue"),
                         F.coalesce(F.col("c_rep"), F.lit(0)).cast("bigint").alias("n_entries")))
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


__all__ = [
    "LEGACY_COLUMNS", "clean_entries", "conform_legacy_entries", "data_quality_report",
    "decode_entries", "dedupe_deliveries", "display_dates", "entry_view", "parse_timestamps",
    "unify_generations",
]
