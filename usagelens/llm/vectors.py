"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

Rotations learned from a bounded sample turn unit vectors into balanced binary codes. The codes
are cut into parts, and each part indexes one table: vectors that agree in any part meet in a
bucket, where their original vectors are compared. Links are counted in the bucket where a pair
meets first, so no pair is ever written out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.llm.components import components
from usagelens.llm.store import written
from usagelens.llm.workers import map_batches

SAMPLE = 20_000  # vectors from which the rotations are learned, about
ROUNDS = 30
BUCKET = 16  # vectors that an even spread would put into one bucket
RECALL = 0.98  # of pairs exactly at the threshold
PAIRS = 4_000  # by which the recall is measured
MOST_TABLES = 128  # if more were needed, their buckets become larger instead
UNIT = 1_000  # vectors of a bucket that are compared at once with as many others


@dataclass(frozen=True)
class HammingIndex:
    """Projections to bits (one column each), cut into tables of ``width`` bits."""

    mean: np.ndarray
    projections: np.ndarray
    width: int

    @property
    def tables(self) -> int:
        return self.projections.shape[1] // self.width

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """One bucket number per table for each unit vector."""
        bits = ((vectors - self.mean) @ self.projections > 0).reshape(len(vectors), -1, self.width)
        return bits @ (1 << np.arange(self.width, dtype=np.int64))


def at_threshold(sample: np.ndarray, least_cosine: float,
                 random: np.random.Generator) -> tuple[np.ndarray, list[np.ndarray]]:
    """Some of the unit vectors, and partners at exactly ``least_cosine`` from each.

    The first partners lie in any direction, the second ones towards another vector of the
    sample, as differences between real vectors often follow the directions in which all vary.
    """
    left = sample[random.integers(len(sample), size=PAIRS)]
    partners = []
    for towards in (random.normal(size=left.shape), sample[random.integers(len(sample), size=PAIRS)]):
        across = towards - (towards * left).sum(axis=1, keepdims=True) * left
        length = np.sqrt((across * across).sum(axis=1, keepdims=True))
        across = np.where(length > 1e-6, across / np.maximum(length, 1e-6), 0)
        partners.append(least_cosine * left + math.sqrt(1 - least_cosine ** 2) * across)
    return left, partners


def learn(sample: np.ndarray, count: int, least_cosine: float) -> HammingIndex:
    """Learn rotations for an index of ``count`` vectors from unit vectors.

    The width of a table grows with the logarithm of the count. There are at least as many tables
    as vectors around the origin need. More are added until enough pairs at the threshold agree
    in one: the closer the vectors lie to their mean, the more often the bits of such pairs differ.
    """
    width = max(8, math.ceil(math.log2(max(count, 2) / BUCKET)))
    mean = sample.mean(axis=0)
    centred, random = sample - mean, np.random.default_rng(7)
    left, partners = at_threshold(sample, least_cosine, np.random.default_rng(8))
    size = sample.shape[1]
    columns: list[np.ndarray] = []
    while True:
        while len(columns) < width:
            columns.extend(learned_rotation(centred, random).T[random.permutation(size)])
        same = (1 - math.acos(least_cosine) / math.pi) ** width
        least = min(math.ceil(math.log(1 - RECALL) / math.log(1 - same)), MOST_TABLES)
        tables = min(len(columns) // width, MOST_TABLES)
        index = HammingIndex(mean, np.array(columns[:width * tables]).T, width)
        codes = index.codes(left)
        found = np.min([np.logical_or.accumulate(codes == index.codes(p), axis=1).mean(axis=0)
                        for p in partners], axis=0)
        if found[-1] >= RECALL and tables >= least:
            tables = max(int(np.argmax(found >= RECALL)) + 1, least)
            return HammingIndex(mean, index.projections[:, :width * tables], width)
        if tables < MOST_TABLES:
            columns.extend(learned_rotation(centred, random).T[random.permutation(size)])
        elif width > 1:
            width -= 1
        else:
            return index


def learned_rotation(centred: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """A rotation after which the signs of the vectors lie close to them, from a random start."""
    size = centred.shape[1]
    rotation = np.linalg.qr(random.normal(size=(size, size)))[0]
    for _ in range(ROUNDS):
        # The codes nearest to the rotated vectors, then the rotation nearest to the codes.
        u, _, v = np.linalg.svd(np.sign(centred @ rotation).T @ centred)
        rotation = (u @ v).T
    return rotation


def matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors, in double precision, of a list column whose lists are equally long."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    found = flat.reshape(len(column), -1)
    found = found / np.abs(found).max(axis=1, keepdims=True)  # no overflow in the squares
    return found / np.sqrt((found * found).sum(axis=1, keepdims=True))


def bucket_entries(distinct: DataFrame, index: HammingIndex) -> DataFrame:
    """Each vector once per table, with its bucket and all its codes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = index.codes(matrix(batch.column("vector")))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(
                    pa.array(np.arange(len(batch) + 1) * index.tables, pa.int32()),
                    pa.array(codes.ravel()))], names=["id", "copies", "vector", "codes"])

    coded = map_batches(distinct, run,
                        "id bigint, copies bigint, vector array<float>, codes array<bigint>")
    return coded.select("*", F.posexplode("codes").alias("table", "bucket"))


def compare(units: DataFrame, least_cosine: float) -> DataFrame:
    """Per vector and unit: its number of links found there first, and a vector it is linked to."""

    def links(rows: pa.Table) -> pa.RecordBatch:
        ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
        side = rows["side"].to_numpy()
        vectors = matrix(rows["vector"].combine_chunks())
        codes = rows["codes"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
        table, same = rows["table"][0].as_py(), rows["lo"][0].as_py() == rows["hi"][0].as_py()
        left, right = (np.arange(len(ids)),) * 2 if same else map(np.flatnonzero, (side == 0, side == 1))
        a, b = np.nonzero(vectors[left] @ vectors[right].T >= least_cosine)
        a, b = left[a], right[b]
        a, b = (a[a < b], b[a < b]) if same else (a, b)
        new = ~(codes[a, :table] == codes[b, :table]).any(axis=1)
        found = np.bincount(a[new], copies[b[new]], len(ids)) + np.bincount(
            b[new], copies[a[new]], len(ids))
        lowest, before = ids.copy(), None
        while before is None or (lowest != before).any():
            before = lowest.copy()
            np.minimum.at(lowest, a, before[b])
            np.minimum.at(lowest, b, before[a])
        some = (found > 0) | (lowest != ids)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[some]), pa.array(found[some].astype(np.int64)), pa.array(lowest[some])],
            names=["id", "links", "linked_to"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if rest is None else pa.concat_tables([rest, rows])
            key = np.stack([rows[c].to_numpy() for c in ("table", "bucket", "lo", "hi")])
            ends = np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1
            first = 0
            for end in ends.tolist():
                if end - first > 1:
                    yield links(rows.slice(first, end - first))
                first = end
            rest = rows.slice(first)
        if rest is not None and len(rest) > 1:
            yield links(rest)

    key = ["table", "bucket", "lo", "hi"]
    return map_batches(units.repartition(*key).sortWithinPartitions(*key), run,
                       "id bigint, links bigint, linked_to bigint")


def near_duplicates(rows: DataFrame, least_cosine: float = 0.95) -> DataFrame:
    """Links between vectors (vec_id bigint, embedding) whose cosine is at least ``least_cosine``.

    Returns per row ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (the
    smallest id reachable by links) and ``kept`` (whether that is its own). Vectors that are NULL,
    zero, or hold NULL or non-finite components link with nothing. Vectors of different lengths have
    no cosine; each length has an index of its own, so there should be few of them. Ids must be
    unique and not NULL.
    """
    rows = rows.select(F.col("vec_id").cast("bigint").alias("id"),
                       F.col("embedding").cast("array<float>").alias("vector"))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = rows.where(F.col("vector").isNotNull()).where(
        ~bad & F.exists("vector", lambda x: x != 0))
    distinct = written(usable.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
                       .select("id", "copies", "vector"), "vectors")
    found = rows.sparkSession.createDataFrame([], "id bigint, links bigint, linked_to bigint")
    lengths = distinct.groupBy(F.size("vector").alias("length")).count().where("count > 1").collect()
    for length, count in lengths:
        found = found.union(linked(distinct.where(F.size("vector") == length), count, least_cosine))
    group = components(found.select(F.col("id").alias("a"), F.col("linked_to").alias("b")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    results = distinct.join(counts, "id", "left").join(group, "id", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    joined = usable.join(results, "vector").select("id", "n_links", "component_id")
    return rows.select("id").join(joined, "id", "left").select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("component_id", "id") == F.col("id")).alias("kept"))


def linked(distinct: DataFrame, count: int, least_cosine: float) -> DataFrame:
    """Links found among ``count`` different vectors (id, copies, vector) of one length."""
    chosen = distinct.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < SAMPLE / count * (1 << 20))
    sample = chosen.select("vector").toArrow()["vector"].combine_chunks()
    if len(sample) == 0:
        sample = distinct.limit(1).select("vector").toArrow()["vector"].combine_chunks()
    entries = written(bucket_entries(distinct, learn(matrix(sample), count, least_cosine)),
                      "vector_index")
    # A large bucket is cut into parts; each part meets itself and every other one.
    sizes = entries.groupBy("table", "bucket").agg(
        F.ceil(F.count("*") / UNIT).cast("int").alias("parts"), F.count("*").alias("size")).where("size > 1")
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    units = (entries.join(sizes, ["table", "bucket"]).withColumn("part", part).withColumn("other", other)
             .select("id", "copies", "vector", "codes", "table", "bucket",
                     F.least("part", "other").alias("lo"), F.greatest("part", "other").alias("hi"),
                     (F.col("part") > F.col("other")).cast("int").alias("side")))
    return written(compare(units, least_cosine), "vector_links")
