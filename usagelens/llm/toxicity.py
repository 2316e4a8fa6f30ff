"""Toxicity by compression distance.

Two zstandard dictionaries are trained on labelled texts: one on ordinary text, one that also
holds what recurs only in toxic text. Each window (a word) is compressed with both; the share of
bytes that the second saves tells how close the window is to toxic text. A document scores by
its closest window, turned into a probability by thresholds calibrated on the labels.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.llm.batches import small_batches
from usagelens.llm.language import sample_per_value
from usagelens.llm.store import written
from usagelens.llm.workers import map_batches

LABELLED_TEXTS = 4_000  # per label, about
ORDINARY_WORDS, TOXIC_WORDS = 2_500, 500  # what the dictionaries hold at most
LEAST_SURROUNDINGS = 0.02  # a toxic word follows this many different words, per toxic text
WIDTH = 3  # copies of each character, so that short words are worth a match
WORD = re.compile(r"[^\W\d_]{1,64}")
WORD_SQL = r"\p{L}{1,64}"
KEPT_WORDS = 300_000
CHARS_AT_ONCE = 2_000_000
# zstandard only looks into dictionaries of some size when inputs are this short.
FILLER = bytes(range(128, 256)) * 256
STEPS = 100  # distances are calibrated in hundredths


def widened(word: str) -> bytes:
    """A window as it is compressed."""
    return "".join(c * WIDTH for c in word + " ").encode()


@dataclass(frozen=True)
class ToxicityModel:
    """The two dictionaries, and the probability of toxicity for each distance in hundredths."""

    ordinary: bytes
    toxic: bytes
    chances: tuple[float, ...]


class Distances(dict):
    """Maps a word to how much shorter the toxic dictionary makes it, from 0 to STEPS."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.compressors = [self.compressor(model.ordinary), self.compressor(model.toxic)]
        self.empty = [len(c(b"")) for c in self.compressors]

    @staticmethod
    def compressor(content: bytes):
        settings = zstandard.ZstdCompressionParameters(
            min_match=7, strategy=zstandard.STRATEGY_GREEDY, window_log=18, hash_log=16,
            chain_log=17, search_log=6, write_content_size=0, write_dict_id=0,
            format=zstandard.FORMAT_ZSTD1_MAGICLESS)
        known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(compression_params=settings)
        return zstandard.ZstdCompressor(dict_data=known, compression_params=settings).compress

    def __missing__(self, word: str) -> int:
        window = widened(word)
        ordinary, toxic = (len(c(window)) - e + 1
                           for c, e in zip(self.compressors, self.empty, strict=True))
        self[word] = found = max(0, round(STEPS * (ordinary - toxic) / max(ordinary, 1)))
        return found

    def closest(self, text: str) -> int:
        """The largest distance among a text's windows; 0 without any."""
        if len(self) > KEPT_WORDS:
            self.clear()
        return max(map(self.__getitem__, set(WORD.findall(text.lower()))), default=0)


def distances(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and the distance of every whole text; NULL and empty texts have 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Distances(model)
        for batch in small_batches(batches, CHARS_AT_ONCE):
            found = [known.closest(t or "") for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int32())],
                                             names=["doc_id", "distance"])

    key = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", docs["text"].cast("string").alias("text"))
    return map_batches(rows, run, f"doc_id {key}, distance int")


def rising(hits: np.ndarray, sizes: np.ndarray) -> list[float]:
    """Shares of hits per step, pooled so that they never fall (isotonic regression)."""
    pools: list[list[float]] = []
    for h, n in zip(hits, sizes, strict=True):
        pools.append([h, n, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    return [h / n if n else 0.0 for h, n, k in pools for _ in range(int(k))]


def fit(docs: DataFrame, labels: DataFrame, texts_per_label: int = LABELLED_TEXTS) -> ToxicityModel:
    """Train on ``docs`` (doc_id, text) by ``labels`` (doc_id, toxic 0/1).

    About ``texts_per_label`` texts of each label are used, chosen by a hash of their id. Rows
    without a text or label are ignored. Without toxic texts every score is 0.
    """
    chosen = sample_per_value(labels.select("doc_id", "toxic").where("toxic IS NOT NULL").distinct(),
                              "toxic", "doc_id", texts_per_label)
    # The sample's size is bounded above, so it can be sent to every task.
    sample = written(docs.select("doc_id", "text").where("text IS NOT NULL")
                     .join(F.broadcast(chosen), "doc_id"), "toxicity_sample")
    toxic_texts = sample.where("toxic = 1").count()
    words = F.expr(f"regexp_extract_all(lower(text), r'{WORD_SQL}', 0)")
    counts = written(
        sample.withColumn("words", words)
        .select("doc_id", "toxic", F.posexplode("words").alias("i", "word"),
                F.col("words").alias("all"))
        .select("doc_id", "toxic", "word", F.expr("get(all, i - 1)").alias("before"))
        .groupBy("word").agg(F.expr("count(DISTINCT CASE WHEN toxic = 0 THEN doc_id END)").alias("ordinary"),
                             F.expr("count(DISTINCT CASE WHEN toxic = 1 THEN coalesce(before, '') END)")
                             .alias("surroundings")), "toxicity_words")

    def most_frequent(rows: DataFrame, by: str, n: int) -> bytes:
        top = rows.orderBy(F.desc(by), "word").limit(n).collect()
        return b"".join(widened(r["word"]) for r in reversed(top))

    ordinary = FILLER + most_frequent(counts.where("ordinary > 0"), "ordinary", ORDINARY_WORDS)
    least = max(2, LEAST_SURROUNDINGS * toxic_texts)
    toxic = most_frequent(counts.where((F.col("ordinary") == 0) & (F.col("surroundings") >= least)),
                          "surroundings", TOXIC_WORDS)
    model = ToxicityModel(ordinary, ordinary + toxic, (0.0,) * (STEPS + 1))
    hits, sizes = np.zeros(STEPS + 1), np.zeros(STEPS + 1)
    counted = (distances(sample, model).join(F.broadcast(chosen), "doc_id")
               .groupBy("distance", "toxic").count())
    for distance, label, n in counted.collect():  # a count per step and label
        hits[min(distance, STEPS)] += n * (label == 1)
        sizes[min(distance, STEPS)] += n
    return ToxicityModel(ordinary, ordinary + toxic, tuple(rising(hits, sizes)))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability that the whole text is toxic."""
    chances = F.array(*map(F.lit, model.chances))
    return distances(docs, model).select(
        "doc_id", F.get(chances, F.least("distance", F.lit(STEPS))).alias("score"))
