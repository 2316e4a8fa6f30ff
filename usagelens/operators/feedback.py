"""What users write about each tool: the words that set its feedback apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.functions import fold, is_blank


def tool_feedback_terms(entries: DataFrame, top: int = 10) -> DataFrame:
    """Per tool, the ``top`` words of results and notes that are typical of it.

    Words are runs of at least two letters, in lower case; an entry counts once per word. A word
    scores by how many of the tool's entries have it, times the logarithm of how much more common
    it is there than in all entries. Only scores above 0 count; ties go by word. Tools are compared
    without outer white space and case.

    Entries are counted per tool and word before anything else; the steps after that see the
    vocabulary, not the log.
    """
    text = F.lower(F.concat_ws("\n", "result_outcome", "notes"))
    words = F.array_distinct(F.regexp_extract_all(text, F.lit(r"\p{L}{2,}"), F.lit(0)))
    # The empty word stands for the entry itself, so the same count gives every tool's entries.
    counts = (entries.where(~is_blank("ai_tool"))
              .select(fold("ai_tool").alias("tool"), F.explode(F.concat(words, F.array(F.lit("")))).alias("word"))
              .groupBy("tool", "word").agg(F.count(F.lit(1)).alias("n_entries")))
    tools = counts.where("word = ''").select("tool", F.col("n_entries").alias("_tool"))
    overall = counts.groupBy("word").agg(F.sum("n_entries").alias("_log"))
    whole = overall.where("word = ''").select(F.col("_log").alias("_all"))
    lift = (F.col("n_entries") / F.col("_tool")) / (F.col("_log") / F.col("_all"))
    scored = (counts.where("word <> ''").join(tools, "tool").join(overall, "word").crossJoin(F.broadcast(whole))
              .withColumn("score", F.round(F.col("n_entries") * F.ln(lift), 6)).where("score > 0"))
    rank = F.row_number().over(Window.partitionBy("tool").orderBy(F.desc("score"), "word"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= top).select(
        "tool", "rank", "word", "n_entries", "score")
