"""Judging URLs: explicit rules first, then logistic regression on hashed character n-grams.

The regression learns from a small table of labelled URLs. Everything runs as DataFrame
expressions and Spark ML stages inside the JVM, row by row, without any shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from importlib.resources import files
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GRAM_LENGTHS = (3, 4, 5)
FEATURES = 1 << 16
# The model blocks from this probability; sites unlike any example score a little below one half.
BLOCK_FROM = 0.6


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host with A-Z lower-cased, and the path; both empty for NULL or text without ``://``."""
    rest = F.coalesce(F.get(F.split(url, "://", 2), 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*(/[^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule that fits, else NULL.

    A rule is a host and the start of a path, such as ``example.org/en/``. It also fits subdomains.
    """
    def fits(rule: str) -> Column:
        name, slash, start = rule.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)

    ordered = sorted(rules, key=lambda r: (-len(r), r))
    return F.coalesce(*[F.when(fits(r), F.lit(r)) for r in ordered], F.lit(None).cast("string"))


def with_grams(urls: DataFrame) -> DataFrame:
    """Add ``grams``, the character n-grams of ``host`` and ``path``, each with its ends marked.

    Digits count as equal, since most of them belong to ids.
    """
    text = F.translate(F.concat(F.lit("^"), "host", F.lit("$"), "path", F.lit("$")), digits, "0" * 10)

    def grams(length: int) -> Column:
        last = F.size("characters") - length + 1
        pieces = F.transform(F.sequence(F.lit(1), last),
                             lambda i: F.array_join(F.slice("characters", i, F.lit(length)), ""))
        return F.when(last > 0, pieces).otherwise(F.array().cast("array<string>"))

    return (urls.withColumn("characters", F.split(text, ""))
            .withColumn("grams", F.concat(*map(grams, GRAM_LENGTHS))).drop("characters"))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The labelled URLs that come with the library: ``url`` and ``blocked``."""
    lines = F.explode(F.split(F.lit(files(__package__).joinpath("labelled_urls.txt").read_text()), "\n"))
    return (spark.range(1).select(lines.alias("line")).where("line RLIKE '^(block|allow) '")
            .select(F.substring_index("line", " ", -1).alias("url"),
                    F.col("line").startswith("block ").alias("blocked")))


def fit(labelled: DataFrame) -> PipelineModel:
    """Learn from ``url`` and ``blocked``; rows with a NULL label are left out."""
    host, path = host_and_path(F.col("url"))
    rows = labelled.where("blocked IS NOT NULL").select(
        host.alias("host"), path.alias("path"), F.col("blocked").cast("double").alias("label"))
    return Pipeline(stages=[
        HashingTF(inputCol="grams", outputCol="counts", numFeatures=FEATURES, binary=True),
        IDF(inputCol="counts", outputCol="weighted"),
        Normalizer(inputCol="weighted", outputCol="features"),
        LogisticRegression(regParam=0.0001, standardization=False),
    ]).fit(with_grams(rows))


def judge(pages: DataFrame, model: PipelineModel, rules: Mapping[str, str]) -> DataFrame:
    """Whether to allow or block every row's ``url``.

    ``rules`` maps rules to ``allow`` or ``block``; they are meant to be few, as every URL is
    compared with each. Returns ``page_id``, ``host``, ``path``, the longest ``rule`` that fits (or
    NULL), ``verdict`` (the rule's, else the model's) and ``score``, the model's probability that
    the URL should be blocked. A URL that is NULL or has no ``://`` has an empty host and path, fits
    no rule and is judged by the model as one without any n-gram of a known site. Repeated rows stay;
    other columns are ignored.
    """
    host, path = host_and_path(pages["url"].cast("string"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = model.transform(with_grams(urls)).select(
        "page_id", "host", "path", matching_rule(F.col("host"), F.col("path"), rules).alias("rule"),
        F.get(vector_to_array("probability"), 1).alias("score"))
    actions = F.coalesce(*[F.when(F.col("rule") == r, F.lit(a)) for r, a in rules.items()],
                         F.when(F.col("score") >= BLOCK_FROM, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", "rule", actions.alias("verdict"), "score")
