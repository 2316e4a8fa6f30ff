"""File sinks and sources: CSV exchange files, Parquet snapshots and appendable entry tables.

Parquet is the store; CSV is an exchange format (a multi-line CSV cannot be split across
tasks on read). Every writer refuses a target that the plan being written reads, because
overwriting an input destroys it before it has been read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelens.functions import month_start

# Marker written for NULL, so that empty text and NULL stay apart in CSV files. Text that looks
# like it is written with one more backslash.
CSV_NULL = "\\N"

# CSV options that keep every character of free text: quotes doubled inside quoted fields,
# no trimming of leading or trailing white space, timestamps with microseconds, empty text
# quoted and NULL written as the marker above.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "nullValue": CSV_NULL,
    "emptyValue": '""',
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "nullValue": CSV_NULL,
    "emptyValue": "",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "dateFormat": "yyyy-MM-dd",
    "mode": "FAILFAST",
}


def _norm(path: str) -> str:
    p = path.split(":", 1)[1] if path.startswith("file:") else path
    return os.path.normpath(p).rstrip("/") + "/"


def refuse_input_target(df: DataFrame, target: str) -> None:
    """Raise ``ValueError`` when ``target`` is, contains or lies inside a file the plan reads."""
    t = _norm(target)
    for f in df.inputFiles():
        src = _norm(f)
        if src.startswith(t) or t.startswith(src):
            raise ValueError(f"refusing to write {target}: the plan reads {f}")


def _texts(df: DataFrame, change) -> DataFrame:
    return df.select(*[change(F.col(f"`{f.name}`")).alias(f.name)
                       if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")
                       for f in df.schema])


def _guard_marker(df: DataFrame) -> DataFrame:
    """Text made of backslashes and an N gets another backslash, as one of them marks NULL."""
    return _texts(df, lambda c: F.when(c.rlike(r"^\\+N\z"), F.concat(F.lit("\\"), c)).otherwise(c))


def _unguard_marker(df: DataFrame) -> DataFrame:
    return _texts(df, lambda c: F.when(c.rlike(r"^\\{2,}N\z"), F.substring(c, 2, 1 << 30)).otherwise(c))


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as CSV files with a header into a new folder ``path``."""
    refuse_input_target(df, path)
    _guard_marker(df).write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder with an explicit schema; quoted fields may span lines."""
    return _unguard_marker(spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path))


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write a new Parquet snapshot into a folder that must not exist yet."""
    refuse_input_target(df, path)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_month_partitioned(entries: DataFrame, path: str) -> str:
    """A snapshot partitioned by ``month`` (first day of ts's month; NULL without ts).

    Readers filtering on time then skip whole month folders.
    """
    return write_snapshot(entries.withColumn("month", month_start("ts")), path, ["month"])


def append_entries(spark: SparkSession, table: str, new: DataFrame,
                   key: str | list[str] = "entry_id") -> int:
    """Append rows whose ``key`` the table at ``table`` lacks; returns the number appended.

    Appending only missing keys makes a rerun after a stop append nothing twice: an
    interrupted write leaves only uncommitted temporary files, which readers ignore.
    """
    refuse_input_target(new, table)
    if _exists(spark, table):
        present = spark.read.schema(new.schema).parquet(table).select(*([key] if isinstance(key, str) else key))
        new = new.join(present, key, "left_anti")
    new = new.persist()
    try:
        n = new.count()
        if n:
            new.write.mode("append").parquet(table)
    finally:
        new.unpersist()
    return n


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


# Folder values carry this prefix so that '' stays a value of its own: Spark writes an empty
# partition value as its NULL partition.
_EXPORT_PREFIX = "v"

# On a local disk, no hidden checksum file beside each download. The file system starts a process
# for every file it makes, which takes most of the time of an export with many small folders.
_EXPORT_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def export_per_value(df: DataFrame, column: str, path: str) -> str:
    """Write one CSV folder per distinct non-NULL value of ``column``.

    One partitioned write. The rebalance hint lets adaptive execution split a heavy value
    over several tasks and merge light ones, so no value passes through one task or the
    driver and small values do not scatter into many tiny files.
    """
    refuse_input_target(df, path)
    (_guard_marker(df.where(F.col(column).isNotNull())
                   .withColumn("_export", F.concat(F.lit(_EXPORT_PREFIX), F.col(column))))
     .hint("rebalance", "_export")
     .write.mode("errorifexists").options(**CSV_WRITE_OPTIONS, **_EXPORT_OPTIONS)
     .partitionBy("_export").csv(path))
    return path


def read_export(spark: SparkSession, path: str, schema: T.StructType,
                export_col: str = "export_name") -> DataFrame:
    """Read a per-value export back, with each folder's value as ``export_col``."""
    full = T.StructType([*schema.fields, T.StructField("_export", T.StringType(), True)])
    return (_unguard_marker(spark.read.options(**CSV_READ_OPTIONS).option("basePath", path)
                            .schema(full).csv(path))
            .withColumn(export_col, F.expr(f"substring(_export, {len(_EXPORT_PREFIX) + 1})"))
            .drop("_export"))
