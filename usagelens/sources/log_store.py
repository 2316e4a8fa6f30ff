"""Reading and writing the log under any of its stored spellings and backends.

Stored logs come in several generations: the form's logical headers (``AI Tool``,
``Result/Outcome``), the database's column names (``AI_Tool``, ``Result_Outcome``), older tables
without the result, time or legacy columns, and files whose header mixes both spellings. These
helpers bring any of them to the stored-log schema, and back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelens.schema import USAGE_LOG

# Stored or logical column names and the column each one maps to.
COLUMN_SPELLINGS = {
    "entry_id": ["entry_id", "rowid"],
    "name": ["name", "Name"],
    "manager": ["manager", "Manager"],
    "ai_tool": ["ai_tool", "AI_Tool", "AI Tool"],
    "purpose": ["purpose", "Purpose"],
    "duration": ["duration", "Duration"],
    "result_outcome": ["result_outcome", "Result_Outcome", "Result/Outcome"],
    "notes": ["notes", "Notes"],
    "ts": ["ts", "Timestamp"],
    "task_complexity": ["task_complexity", "Task_Complexity", "Task Complexity"],
    "workflow_impact": ["workflow_impact", "Workflow_Impact", "Workflow Impact"],
    "satisfaction": ["satisfaction", "Satisfaction"],
    "time_without_ai": ["time_without_ai", "Time_Without_AI"],
}

# Column names the relational table uses, in its column order.
STORED_NAMES = {
    "name": "Name", "manager": "Manager", "ai_tool": "AI_Tool", "purpose": "Purpose",
    "duration": "Duration", "result_outcome": "Result_Outcome", "notes": "Notes",
    "ts": "Timestamp", "task_complexity": "Task_Complexity", "workflow_impact": "Workflow_Impact",
    "satisfaction": "Satisfaction", "time_without_ai": "Time_Without_AI",
}


def conform_columns(df: DataFrame, schema: T.StructType = USAGE_LOG) -> DataFrame:
    """Rename any accepted spelling to our column names, cast to ``schema`` and add missing
    columns as NULL. When a file carries two spellings of one column, the first non-NULL
    value wins. Values are cast with ``try_cast``, so text that does not fit gives NULL."""
    cols = []
    for field in schema.fields:
        present = [F.col(f"`{n}`") for n in COLUMN_SPELLINGS.get(field.name, [field.name])
                   if n in df.columns]
        value = (F.coalesce(*present) if len(present) > 1 else present[0]) if present \
            else F.lit(None)
        cols.append(value.try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


def upgrade_schema(df: DataFrame, schema: T.StructType = USAGE_LOG) -> DataFrame:
    """Add every column of ``schema`` that ``df`` lacks as NULL; idempotent."""
    missing = {f.name: F.lit(None).cast(f.dataType) for f in schema.fields
               if f.name not in df.columns}
    return df.withColumns(missing) if missing else df


def to_stored_columns(df: DataFrame) -> DataFrame:
    """The log under the relational table's column names (the inverse of ``conform_columns``)."""
    return df.select(*[F.col(c).alias(STORED_NAMES.get(c, c)) for c in df.columns])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.globStatus(p))


# Texts that spreadsheet and dataframe tools commonly write for a missing value; reading them
# as NULL is an option of ``read_log_csv``, off by default.
MISSING_MARKERS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
                   "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
                   "nan", "null"]


def read_log_csv(spark: SparkSession, path: str,
                 missing_markers: list[str] | None = None) -> DataFrame:
    """A CSV log with a header of any accepted spelling; a missing file is an empty log.

    Every field is read as text (quoted fields may span lines) and then cast, so no schema is
    inferred. Empty fields and the NULL marker read as NULL; with ``missing_markers`` (for
    example ``MISSING_MARKERS``), fields equal to one of those texts do too.
    """
    from usagelens.sources.files import CSV_READ_OPTIONS

    if not _exists(spark, path):
        return spark.createDataFrame([], USAGE_LOG)
    raw = spark.read.options(**{**CSV_READ_OPTIONS, "mode": "PERMISSIVE"}).csv(path)
    if missing_markers:
        raw = raw.select(*[F.when(~F.col(f"`{c}`").isin(missing_markers), F.col(f"`{c}`"))
                           .alias(c) for c in raw.columns])
    return conform_columns(raw)


def read_log(spark: SparkSession, backend: str, location: str,
             options: dict[str, str] | None = None) -> DataFrame:
    """The stored log from the named backend: ``parquet``, ``csv`` or ``jdbc``.

    For ``jdbc``, ``location`` is the table and ``options`` must hold ``url`` (and may hold
    partitioning options). An unknown backend raises ``ValueError``.
    """
    kind = backend.strip().lower()
    if kind == "parquet":
        return conform_columns(spark.read.parquet(location))
    if kind == "csv":
        return read_log_csv(spark, location)
    if kind == "jdbc":
        opts = dict(options or {})
        if "url" not in opts:
            raise ValueError("read_log: a jdbc backend needs options['url']")
        return conform_columns(spark.read.format("jdbc").option("dbtable", location)
                               .options(**opts).load())
    raise ValueError(f"read_log: unknown backend {backend!r}")


def union_generations(*generations: DataFrame) -> DataFrame:
    """Stack log generations, each first brought to the stored-log schema by itself.

    Reading generations together with schema merging fails when one stores a column as an
    integer and another as text; conforming each one first avoids that.
    """
    return reduce(lambda a, b: a.unionByName(b), [conform_columns(g) for g in generations])
