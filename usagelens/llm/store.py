"""Written intermediate tables and input readers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from usagelens.session import new_run_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet to the shared work area and read back.

    Cuts the lineage: a lost executor costs a re-read of the table, not the work before it.
    """
    path = new_run_dir(df.sparkSession, job)
    # Nobody reads the new folder before the job ends, so tasks may put their files there
    # themselves; otherwise one process moves them all, one by one.
    df.write.option("mapreduce.fileoutputcommitter.algorithm.version", 2).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
