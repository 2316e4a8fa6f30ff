"""The clean log as a stored table, kept current by weekly loads.

Reports that read it neither parse nor de-duplicate anything. The table is divided by the month of
the entry time, so reports over a period skip the other months, and by the load that brought the
entries, so a load only has to compare its entries with those of an interrupted one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelens.functions import digest_window_end, month_start
from usagelens.schema import ENTRIES
from usagelens.sources.files import _exists

LOAD_HOUR = 8  # loads run on Mondays at this hour
STORED = T.StructType([*ENTRIES.fields, T.StructField("month", T.DateType()),
                       T.StructField("load_day", T.DateType())])
LOADS = "load_day date"


def read_stored_entries(spark: SparkSession, home: str) -> DataFrame:
    """The stored entries with their ``month`` and ``load_day``; no rows before the first load."""
    if not _exists(spark, f"{home}/entries"):
        return spark.createDataFrame([], STORED)
    return spark.read.schema(STORED).parquet(f"{home}/entries")


def load_arrivals(entries: DataFrame, arrivals: DataFrame, home: str, until: str | None = None) -> None:
    """Add the entries that arrived since the last load, up to the load on the day ``until``.

    An entry belongs to the first load after its earliest ``arrived_at``; later arrivals are copies.
    Entries without an arrival have no load day and are added by whichever load sees them first.
    The finished load is recorded last: if it stops before, the next one adds what is missing.
    Files are only ever added, so months that gain nothing stay as they are.
    """
    spark, finished = entries.sparkSession, f"{home}/loads"
    last = None
    if _exists(spark, finished):
        last = spark.read.schema(LOADS).parquet(finished).agg(F.max("load_day")).first()[0]
    day = F.to_date(digest_window_end("arrived_at", LOAD_HOUR))
    first = arrivals.groupBy("entry_id").agg(F.min("arrived_at").alias("arrived_at"))
    tagged = entries.join(first, "entry_id", "left").select(
        *ENTRIES.names, month_start("ts").alias("month"), day.alias("load_day"))
    open_loads = F.lit(True) if last is None else F.col("load_day").isNull() | (F.col("load_day") > F.lit(last))
    if until is not None:
        tagged = tagged.where(F.col("load_day").isNull() | (F.col("load_day") <= F.lit(until).cast("date")))
    present = read_stored_entries(spark, home).where(open_loads).select("entry_id")
    new = tagged.where(open_loads).join(present, "entry_id", "left_anti")
    # One task per month and load writes a small part; the hint splits the large ones.
    new.hint("rebalance", "month", "load_day").write.mode("append").partitionBy(
        "month", "load_day").parquet(f"{home}/entries")
    reached = F.lit(until).cast("date") if until else F.max(day)
    first.agg(reached.alias("load_day")).coalesce(1).write.mode("append").parquet(finished)


def load_history(stored: DataFrame) -> DataFrame:
    """Per load and month, the entries it added and those stored of that month after it."""
    from pyspark.sql import Window

    run_at = F.col("load_day").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(LOAD_HOUR))
    so_far = Window.partitionBy("month").orderBy("load_day").rowsBetween(Window.unboundedPreceding, 0)
    added = stored.groupBy("load_day", "month").agg(F.count(F.lit(1)).alias("n_added"))
    return added.select(run_at.alias("run_at"), "month", "n_added",
                        F.sum("n_added").over(so_far).alias("n_stored"))
