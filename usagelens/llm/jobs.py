"""One runnable job per corpus operator, each over a whole table of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm import (
    jaccard,
    language,
    leaks,
    lines,
    quantise,
    secrets,
    tokenize,
    toxicity,
    urls,
    vectors,
    warc,
)
from usagelens.llm.store import read_table
from usagelens.llm.vocabulary import Vocabulary
from usagelens.session import new_run_dir


def held_out() -> Column:
    """True for the quarter of documents that no model may learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, with the model fitted to three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    model = language.fit(docs.where(~held_out()), Vocabulary.load())
    return language.predict(docs, model).select("doc_id", held_out().alias("held_out"),
                                                "lang_pred", "score")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token ids, with a check that decoding restores its text."""
    return tokenize.encode(read_table(spark, data_dir, "documents"), Vocabulary.load())


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of those of known formats, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    found = secrets.scan(docs, secrets.fit(secrets.samples_from(docs)))

    def count(kind: str) -> Column:
        rank = secrets.KINDS.index(kind)
        return F.size(F.filter("base", lambda s: s["rank"] == rank)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(secrets.written_out(F.col("base")), 256).alias("base_sha256"),
                        secrets.written_out(F.col("spans")).alias("spans"))


TOXIC_FROM = 0.3  # score from which a document is called toxic


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from the labels of three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    return toxicity.score(docs, toxicity.fit(docs, labels)).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


CRAWLED_AT = "2025-01-01T00:00:00Z"  # the pages of one crawl carry no times of their own


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC files, read these back and list the captures in global order."""
    index = warc.archive_index(read_table(spark, data_dir, "pages"),
                               new_run_dir(spark, "archives"), F.lit(CRAWLED_AT))
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                        "url_key", "captured_at", "archive", "position")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return jaccard.near_duplicates(read_table(spark, data_dir, "documents"), width=4, percent=85)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate embeddings: links per vector and the group it belongs to."""
    return vectors.near_duplicates(read_table(spark, data_dir, "embeddings"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that stand in documents, word for word or slightly edited."""
    return leaks.find(read_table(spark, data_dir, "documents"),
                      read_table(spark, data_dir, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without lines that an earlier document or line already has."""
    return lines.deduplicate(read_table(spark, data_dir, "documents"))


# Sites whose pages a crawl keeps or drops whatever their URLs look like.
SITE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to allow or block the URL of every page, by site rules and then by what it looks like."""
    model = urls.fit(urls.labelled_urls(spark))
    return urls.judge(read_table(spark, data_dir, "pages"), model, SITE_RULES)


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as eight codes of shared codebooks, with the error this makes."""
    return quantise.compress(read_table(spark, data_dir, "embeddings"))
