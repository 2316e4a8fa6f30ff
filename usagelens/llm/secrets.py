"""Secret scans: known credential formats, and random strings told apart by Markov models.

Two character Markov models are trained, one on known secrets and one on ordinary words. A long
token whose log-likelihood ratio favours the first is reported as random. Everything runs as
Spark expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
SHORTEST_VALUE = 6  # of an assigned secret
KINDS = ("assign", "access", "hex", "random")  # their order where two spans start together

# What may be a random string; plain numbers, such as those of cards and phones, are not secrets.
TOKEN = r"(?<![A-Za-z0-9+/_-])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{16,}={0,2}"
FIRST, CODES = 32, 95  # the printable ASCII characters
LEAST_RATIO = 12.0  # nats: about one ordinary token in 160,000 would reach it by chance
TRAINING_TEXTS = 20_000
BACKING = 5.0  # occurrences that a character's overall frequency counts for

SPANS = "array<struct<start:int,rank:int,end:int>>"


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratio of each pair of neighbouring characters, random against ordinary."""

    ratios: tuple[float, ...]


def code(char: Column) -> Column:
    """A character's place among the printable ones; others count as a space."""
    c = F.ascii(char) - FIRST
    return F.when((c >= 0) & (c < CODES), c).otherwise(0)


def fit(samples: DataFrame) -> RandomnessModel:
    """Train both models from ``samples``: ``token`` string and ``random`` boolean.

    NULL tokens and tokens of one character teach nothing. Without samples every ratio is 0 and
    nothing is reported.
    """
    pairs = (samples.where("length(token) > 1 AND random IS NOT NULL")
             .select("random", F.explode(F.transform(
                 F.sequence(F.lit(1), F.length("token") - 1),
                 lambda i: code(F.substring("token", i, F.lit(1))) * CODES
                 + code(F.substring("token", i + 1, F.lit(1))))).alias("pair"))
             .groupBy("random", "pair").count())
    # At most two counts for each of the 95 x 95 pairs.
    counts = {True: [0] * CODES ** 2, False: [0] * CODES ** 2}
    for random, pair, n in pairs.collect():
        counts[random][pair] += n

    def chances(kind: bool) -> list[float]:
        """Chance of each character after another; after rare ones, mostly its chance anywhere."""
        n = counts[kind]
        anywhere = [(sum(n[b::CODES]) + 0.5) / (sum(n) + 0.5 * CODES) for b in range(CODES)]
        after = [sum(n[a * CODES:(a + 1) * CODES]) for a in range(CODES)]
        return [(x + BACKING * anywhere[i % CODES]) / (after[i // CODES] + BACKING)
                for i, x in enumerate(n)]

    return RandomnessModel(tuple(math.log(r / o) for r, o in
                                 zip(chances(True), chances(False), strict=True)))


def ratio(token: Column, model: RandomnessModel) -> Column:
    """Log-likelihood ratio of a whole token."""
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in model.ratios)), ",").cast("array<double>")
    return F.aggregate(
        F.sequence(F.lit(1), F.length(token) - 1), F.lit(0.0),
        lambda total, i: total + F.get(table, code(F.substring(token, i, F.lit(1))) * CODES
                                       + code(F.substring(token, i + 1, F.lit(1)))))


def find(text: Column, pattern: str, kind: str, accept=None) -> Column:
    """Leftmost non-overlapping matches that ``accept`` (all by default), as start, rank and end.

    The text between matches and the matches themselves take turns, so their running length
    gives each match's place, in code points.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)

    def step(done: Column, i: Column) -> Column:
        match = F.get(matches_column, i)
        start = done["at"] + F.length(F.get(between_column, i))
        end = start + F.length(match)
        span = F.array(F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"),
                                end.alias("end")))
        found = F.concat(done["found"], span)
        if accept is not None:
            found = F.when(accept(match), found).otherwise(done["found"])
        return F.struct(end.alias("at"), found.cast(SPANS).alias("found"))

    # A one-element transform names both arrays, so that they are computed once per text.
    def place(both: Column) -> Column:
        nonlocal matches_column, between_column
        matches_column, between_column = both["matches"], both["between"]
        return F.aggregate(
            F.sequence(F.lit(0), F.size(matches_column) - 1),
            F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("found")),
            step, lambda done: done["found"])

    matches_column = between_column = None
    both = F.array(F.struct(matches.alias("matches"), between.alias("between")))
    return F.when(text.rlike(pattern), F.get(F.transform(both, place), 0)).otherwise(
        F.array().cast(SPANS))


def written_out(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")


def scan(docs: DataFrame, model: RandomnessModel, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """All secrets of every whole text.

    Returns ``doc_id``, ``base`` (known formats) and ``spans`` (those and random strings that
    touch none of them), each sorted by start, then kind, with ends exclusive. A NULL text
    counts as empty. Other columns are dropped; repeated rows stay.
    """
    text = F.col("text")
    known = (docs.select("doc_id", F.coalesce(docs["text"].cast("string"), F.lit("")).alias("text"))
             .select("doc_id", "text", F.array_sort(F.concat(
                 find(text, ASSIGN, "assign", lambda m: F.length(
                     F.regexp_extract(m, ASSIGN, 2)) >= SHORTEST_VALUE),
                 find(text, ACCESS, "access"), find(text, HEX, "hex"))).alias("base"),
                 find(text, TOKEN, "random", lambda m: ratio(m, model) >= least_ratio)
                 .alias("random")))
    fresh = F.filter("random", lambda r: ~F.exists(
        "base", lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"])))
    return known.select("doc_id", "base", F.array_sort(F.concat("base", fresh)).alias("spans"))


def samples_from(docs: DataFrame, texts: int = TRAINING_TEXTS) -> DataFrame:
    """Labelled tokens of about ``texts`` documents: secrets of known formats, and long words."""
    share = texts / max(docs.count(), 1)
    some = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    secret = F.concat(*[F.regexp_extract_all("text", F.lit(p), F.lit(g))
                        for p, g in ((ASSIGN, 2), (ACCESS, 0), (HEX, 0))])
    ordinary = F.regexp_extract_all("text", F.lit(r"\b[A-Za-z_]{6,}\b"), F.lit(0))
    return some.select(F.explode(F.concat(
        F.transform(secret, lambda t: F.struct(t.alias("token"), F.lit(True).alias("random"))),
        F.transform(ordinary, lambda t: F.struct(t.alias("token"), F.lit(False).alias("random"))),
    )).alias("sample")).select("sample.*")
