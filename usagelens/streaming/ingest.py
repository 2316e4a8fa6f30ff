"""Structured Streaming jobs over the arriving log and form submissions.

A copy of an entry may arrive any time later and must still count once, so there is no watermark.

- Row outputs drop copies with streaming ``dropDuplicates`` on ``entry_id``, whose state holds
  every id seen (the RocksDB state store keeps it on disk, see ``session``).
- Aggregates keep no streaming state. Each micro-batch is compared with the ids that earlier ones
  stored; as ids grow with time, only files whose range of ids meets the batch's are read. What is
  left is added to the totals so far, so an old day or week is updated whenever its rows arrive.

Delivery guarantees:

- Row outputs (clean entries, intake) use the file sink, which is exactly once: files of a
  failed attempt are not in its commit log and readers never see them.
- Aggregates are written per micro-batch as complete snapshots into fresh folders named by
  batch id. A retried batch writes another folder with the same content; nothing is added
  up across folders, so a retry can never count a row twice. ``latest_snapshot`` reads the
  newest committed one; a run removes older snapshots it wrote itself.

Every job runs with ``trigger(availableNow=True)``: it processes what is available, then
stops; started again from its checkpoint, it resumes where it stopped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from usagelens.functions import digest_window_end
from usagelens.operators.changes import stamp_submissions, with_validation
from usagelens.operators.clean import decode_entries, dedupe_deliveries
from usagelens.schema import ENTRIES, ENTRY_COLUMNS, SUBMISSIONS, USAGE_LOG


def read_stream(spark: SparkSession, source_dir: str, schema, file_pattern: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``source_dir`` (optionally only names matching a glob).

    Files of any age are read: backfilled ones may be dated long before the newest.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def read_table_stream(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    """The Parquet table ``name`` of a data folder as a stream, be it one file or a folder of files."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{data_dir}/{name}.parquet")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(path).isDirectory():
        return read_stream(spark, path.toString(), schema)
    return read_stream(spark, data_dir, schema, path.getName())


def _run(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    return query


def clean_stream(log: DataFrame) -> DataFrame:
    """Arriving log rows as entries; state keyed by ``entry_id`` drops later copies."""
    return decode_entries(dedupe_deliveries(log).select(*[f.name for f in ENTRIES.fields]))


def _valid_part():
    """The ``is_valid`` partition test; partition values may be read back as text."""
    return F.col("is_valid").cast("string") == F.lit("true")


# ---- row outputs -------------------------------------------------------------------------

def clean_entries_stream(log: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Clean arriving log rows into the entry table; copies are stored once.

    The table is partitioned by ``is_valid``: the ``is_valid=false`` part, with ``error``, is
    the quarantine of entries that fail the form rules. Read it with ``read_clean_table``.
    """
    entries = with_validation(clean_stream(log).select(*ENTRY_COLUMNS))
    return _run(entries.writeStream.format("parquet").outputMode("append")
                .option("checkpointLocation", checkpoint).partitionBy("is_valid")
                .trigger(availableNow=True).start(table))


def read_clean_table(spark: SparkSession, table: str) -> DataFrame:
    """The clean entries written by ``clean_entries_stream`` (committed files only)."""
    return spark.read.parquet(table).select(*ENTRY_COLUMNS)


def read_quarantine(spark: SparkSession, table: str) -> DataFrame:
    return (spark.read.parquet(table).where(~_valid_part())
            .select(*ENTRY_COLUMNS, "error"))


def submission_intake_stream(submissions: DataFrame, table: str,
                             checkpoint: str) -> StreamingQuery:
    """Validate and stamp arriving submissions; a submission delivered twice counts once.

    Accepted entries land in ``is_valid=true``, rejected ones with their error in
    ``is_valid=false``.
    """
    stamped = stamp_submissions(submissions)
    return _run(stamped.writeStream.format("parquet").outputMode("append")
                .option("checkpointLocation", checkpoint).partitionBy("is_valid")
                .trigger(availableNow=True).start(table))


def read_accepted(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).where(_valid_part()).select(*ENTRY_COLUMNS)


# ---- aggregate outputs -------------------------------------------------------------------

def _totals_sink(out_dir: str, keys: list[str], totals: dict[str, Column], schema: str,
                 written: list[tuple[int, str]]):
    """A micro-batch writer that adds new entries to the totals of all earlier batches.

    Each batch writes the ids it counted and a complete snapshot of the totals, both into fresh
    folders named by its number. A retried batch starts from the batches before it, so it counts
    nothing twice. Snapshots of this run are listed in ``written``. Once one is written, those for
    batches before the last are removed; the last one's is needed if the batch is tried again.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, name = batch.sparkSession, f"batch={batch_id:012d}-{uuid.uuid4().hex}"
        rows = batch.distinct().persist()
        try:
            low, high = rows.agg(F.min("entry_id"), F.max("entry_id")).first()
            done = _committed(spark, f"{out_dir}/ids", batch_id)
            if done and low is not None:
                known = spark.read.schema("entry_id bigint").parquet(*done).where(
                    F.col("entry_id").between(low, high))
                new = rows.join(known, "entry_id", "left_anti")
            else:
                new = rows
            new.select("entry_id").write.parquet(f"{out_dir}/ids/{name}")
            added = new.groupBy(*keys).agg(*[c.alias(k) for k, c in totals.items()])
            (latest_snapshot(spark, out_dir, schema, batch_id).unionByName(added).groupBy(*keys)
             .agg(*[F.sum(k).alias(k) for k in totals]).write.parquet(f"{out_dir}/{name}"))
        finally:
            rows.unpersist()
        written.append((batch_id, f"{out_dir}/{name}"))
        _remove_snapshots(spark, written, batch_id - 1)
    return write


def _remove_snapshots(spark: SparkSession, written: list[tuple[int, str]], before: int) -> None:
    """Remove the snapshots that this run wrote for batches before the given one."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for old in [w for w in written if w[0] < before]:
        path = jvm.org.apache.hadoop.fs.Path(old[1])
        path.getFileSystem(conf).delete(path, True)
        written.remove(old)


def _run_totals(entries: DataFrame, out_dir: str, checkpoint: str, keys: list[str],
                totals: dict[str, Column], schema: str) -> StreamingQuery:
    """Add all available entries to the totals; once they are committed, one snapshot remains."""
    written: list[tuple[int, str]] = []
    query = _run(entries.writeStream.option("checkpointLocation", checkpoint)
                 .foreachBatch(_totals_sink(out_dir, keys, totals, schema, written))
                 .trigger(availableNow=True).start())
    if written:
        _remove_snapshots(entries.sparkSession, written, written[-1][0])
    return query


def _committed(spark: SparkSession, folder: str, before: int | None = None) -> list[str]:
    """Complete folders that micro-batches wrote, in the order of the batches, up to a batch."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{folder}/batch=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    paths = sorted(f.getPath().getParent().toString() for f in found or [])
    return [p for p in paths if before is None or int(p.rsplit("batch=", 1)[1][:12]) < before]


def latest_snapshot(spark: SparkSession, out_dir: str, schema, before: int | None = None) -> DataFrame:
    """The newest committed snapshot of an aggregate stream (empty before the first batch)."""
    done = _committed(spark, out_dir, before)
    return spark.read.schema(schema).parquet(done[-1]) if done else spark.createDataFrame([], schema)


_CUBE_SCHEMA = ("window_end timestamp_ntz, ai_tool string, purpose string, _rows bigint, "
                "_n bigint, _s bigint")


def digest_cube_stream(log: DataFrame, out_dir: str, checkpoint: str,
                       hour: int = 8) -> StreamingQuery:
    """Keep per (weekly window, tool, purpose) counts and duration sums current.

    The cube is small (windows x tools x purposes) and every digest panel derives from it.
    """
    entries = decode_entries(log.select("entry_id", "ts", "ai_tool", "purpose", "duration")).where(
        F.col("ts").isNotNull()).select("entry_id", digest_window_end("ts", hour).cast("timestamp_ntz")
                                        .alias("window_end"), "ai_tool", "purpose", "duration")
    return _run_totals(entries, out_dir, checkpoint, ["window_end", "ai_tool", "purpose"], {
        "_rows": F.count(F.lit(1)), "_n": F.count("duration"), "_s": F.sum("duration")}, _CUBE_SCHEMA)


def digest_from_cube(cube: DataFrame) -> DataFrame:
    """The digest panels per window from the (window, tool, purpose) cube."""
    from usagelens.operators.metrics import mean_of

    totals = cube.groupBy("window_end").agg(
        F.sum("_rows").alias("_rows"), F.sum("_n").alias("_n"), F.sum("_s").alias("_s"),
        F.sum(F.when(F.col("purpose").isNotNull(), F.col("_rows"))).alias("_den"))
    tools = (cube.where(F.col("ai_tool").isNotNull()).groupBy("window_end", "ai_tool")
             .agg(F.sum("_n").alias("_n"), F.sum("_s").alias("_s")))
    purposes = (cube.where(F.col("purpose").isNotNull()).groupBy("window_end", "purpose")
                .agg(F.sum("_rows").alias("_rows"))
                .join(totals.select("window_end", "_den"), "window_end"))
    null = F.lit(None).cast("string")

    def rows(df: DataFrame, panel: str, key, value) -> DataFrame:
        return df.select("window_end", F.lit(panel).alias("panel"), key.alias("key"),
                         value.cast("double").alias("value"))

    return (rows(totals, "total_entries", null, F.col("_rows"))
            .unionByName(rows(totals, "avg_duration", null, mean_of("_s", "_n")))
            .unionByName(rows(tools, "avg_duration_per_tool", F.col("ai_tool"),
                              mean_of("_s", "_n")))
            .unionByName(rows(tools, "total_duration_per_tool", F.col("ai_tool"),
                              F.coalesce(F.col("_s"), F.lit(0))))
            .unionByName(rows(purposes, "purpose_distribution", F.col("purpose"),
                              F.col("_rows")))
            .unionByName(rows(purposes, "purpose_share", F.col("purpose"),
                              F.col("_rows") * F.lit(100.0) / F.col("_den"))))


_TOOL_DAY_SCHEMA = "day date, ai_tool string, n_entries bigint, total_duration bigint"


def tool_day_totals_stream(log: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Running entries and minutes per (day, tool); late rows update their old day."""
    entries = decode_entries(log.select("entry_id", "ts", "ai_tool", "duration")).where(
        F.col("ts").isNotNull() & F.col("ai_tool").isNotNull()).select(
        "entry_id", F.to_date("ts").alias("day"), "ai_tool", "duration")
    return _run_totals(entries, out_dir, checkpoint, ["day", "ai_tool"], {
        "n_entries": F.count(F.lit(1)), "total_duration": F.coalesce(F.sum("duration"), F.lit(0))}, _TOOL_DAY_SCHEMA)


__all__ = [
    "SUBMISSIONS", "USAGE_LOG", "_CUBE_SCHEMA", "_TOOL_DAY_SCHEMA", "clean_entries_stream",
    "digest_cube_stream", "digest_from_cube", "latest_snapshot", "read_accepted",
    "read_clean_table", "read_quarantine", "read_stream", "read_table_stream", "submission_intake_stream",
    "tool_day_totals_stream",
]
