"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.llm.store import written


def unfinished(edges: DataFrame) -> bool:
    """Whether some node of ``edges`` (u, v) has several smaller neighbours, or smaller and larger ones."""
    ends = edges.select("u", F.lit(1).alias("smaller")).union(edges.select("v", F.lit(0)))
    return ends.groupBy("u").agg(F.sum("smaller").alias("all"), F.min("smaller").alias("least")).where(
        "all > least").count() > 0


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every linked id: ``id`` and ``component``.

    ``links`` has two bigint columns, ``a`` and ``b``. Alternates between linking each node's
    larger neighbours and its smaller ones to the smallest of them, until every node is linked to
    its component's smallest id alone; each step is an aggregate and a join, whatever a node's
    number of links.
    """
    edges = written(links.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "components")
    while unfinished(edges):
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.where("v > u").join(least, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        edges = written(small.where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                        .union(least).distinct(), "components")
    roots = edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(roots)
