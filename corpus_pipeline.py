"""From raw documents to token ids: one written table after each stage.

Each stage takes (spark, docs, data_dir) and works on everything that the stage before it kept.
All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm import jaccard, language, leaks, lines, tokenize
from usagelens.llm.store import read_table, written
from usagelens.llm.vocabulary import Vocabulary


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Set every document's language from its text; documents without any language go."""
    return language.relabel(docs, language.fit(docs, Vocabulary.load()))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep every line once, in its earliest document; documents left without text go."""
    return lines.without_repeats(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates (five-word shingles, 0.8)."""
    first = jaccard.near_duplicates(docs).where("doc_id = component_id")
    return docs.join(first.select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that hold a passage of the benchmark."""
    leaked = leaks.find(docs, read_table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document that is left."""
    return tokenize.encode(docs, Vocabulary.load())


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_leaks),
    ("tokenization", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name)
    return docs
