"""Compressing vectors to short codes: codebooks fitted by Lloyd's rounds over cover trees.

A vector is cut into parts, and each part is coded by the nearest entry of its position's codebook.
Every task builds cover trees over the parts of its own vectors, once. A round then walks the trees
from the top: where the triangle inequality shows that all points below a node share their nearest
entry, their cumulative sums are added at once; only the points of ambiguous leaves are compared
one by one. All arithmetic that decides a result is in whole numbers, so results don't depend on
how the vectors are spread over tasks.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelens.llm.store import written
from usagelens.llm.workers import map_batches

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096  # components are stored as whole numbers of this fraction
LARGEST = 1 << 25  # of those numbers, so that no sum of squares overflows
TREE_POINTS = 1024  # a tree's build looks at the distances between all of its points
LEAF_POINTS = 8


@dataclass(frozen=True)
class CoverTree:
    """A cover tree over the rows of ``points``, which stand in tree order.

    Node k covers the rows from ``first[k]`` to ``last[k]`` (exclusive), all within ``radius[k]`` of
    the first. Its children are the nodes from ``child[k]`` to ``child[k + 1]``; a leaf has none.
    """

    points: np.ndarray
    order: np.ndarray
    first: np.ndarray
    last: np.ndarray
    radius: np.ndarray
    child: np.ndarray


def grow(points: np.ndarray) -> CoverTree:
    """Cover the points by balls, and each ball by balls of half its radius whose centres lie
    further apart than that."""
    exact = points.astype(np.float64)
    squares = (exact * exact).sum(axis=1)
    gaps = np.sqrt(np.maximum(squares[:, None] + squares - 2 * exact @ exact.T, 0))
    rounding = np.sqrt(squares.max() * 2.0 ** -48)
    order, child = np.arange(len(points)), [1]
    first, last, radius = [0], [len(points)], [gaps[0].max()]
    node = 0
    while node < len(first):
        start, end = first[node], last[node]
        if end - start > LEAF_POINTS and radius[node] > rounding:
            left, balls = order[start:end], []
            while len(left):
                near = gaps[left[0], left] <= radius[node] / 2
                balls.append(left[near])
                left = left[~near]
            order[start:end] = np.concatenate(balls)
            for ball in balls:
                first.append(start)
                start += len(ball)
                last.append(start)
                radius.append(gaps[ball[0], ball].max())
        child.append(len(first))
        node += 1
    return CoverTree(points[order], order, np.array(first), np.array(last),
                     np.array(radius) + rounding, np.array(child))


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    gaps = points[:, None, :].astype(np.int64) - entries
    return (gaps * gaps).sum(axis=2)


def ranges(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All whole numbers of the ranges, one after the other."""
    sizes = last - first
    return np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)


def assign(tree: CoverTree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of rows in tree order with the same nearest entry: first row, last (exclusive), entry.

    Together the runs hold every row once. Of equally near entries, the first counts.
    """
    found, nodes = [], np.array([0])
    while len(nodes):
        gaps = np.sqrt(squared_distances(tree.points[tree.first[nodes]], entries))
        nearest = gaps.argmin(axis=1)
        least = gaps.min(axis=1)
        gaps[np.arange(len(nodes)), nearest] = np.inf
        sure = least + 2 * tree.radius[nodes] < gaps.min(axis=1) * (1 - 1e-12)
        found.append((tree.first[nodes[sure]], tree.last[nodes[sure]], nearest[sure]))
        nodes = nodes[~sure]
        leaf = tree.child[nodes] == tree.child[nodes + 1]
        rows = ranges(tree.first[nodes[leaf]], tree.last[nodes[leaf]])
        found.append((rows, rows + 1, squared_distances(tree.points[rows], entries).argmin(axis=1)))
        nodes = ranges(tree.child[nodes[~leaf]], tree.child[nodes[~leaf] + 1])
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def plant(vectors: DataFrame) -> DataFrame:
    """The vectors of every task as cover trees, one per part and TREE_POINTS vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["numbers"].value_lengths().to_numpy()
            for length in np.unique(lengths).tolist():
                same = batch.filter(pa.array(lengths == length))
                for start in range(0, len(same), TREE_POINTS):
                    rows = same.slice(start, TREE_POINTS)
                    numbers = rows["numbers"].flatten().to_numpy().reshape(len(rows), length)
                    trees = [grow(p) for p in np.array_split(numbers, PARTS, axis=1)]
                    packed = pickle.dumps((rows.select(["id", "label"]), trees))
                    yield pa.record_batch({"length": pa.array([length], pa.int32()),
                                           "trees": pa.array([packed], pa.binary())})

    return written(map_batches(vectors, run, "length int, trees binary"), "cover_trees")


def first_codebooks(vectors: DataFrame) -> dict[int, list[np.ndarray]]:
    """Per vector length, the parts of the vectors with the smallest ids."""
    rank = F.row_number().over(Window.partitionBy("length").orderBy("id"))
    vectors = vectors.withColumn("id", F.coalesce("id", F.lit((1 << 63) - 1)))
    ids = vectors.select("id", F.size("numbers").alias("length")).distinct()
    chosen = [r["id"] for r in ids.withColumn("rank", rank).where(F.col("rank") <= ENTRIES).collect()]
    rows = (vectors.where(F.col("id").isin(chosen)).groupBy(F.size("numbers").alias("length"), "id")
            .agg(F.min("numbers").alias("numbers")).orderBy("length", "id").collect())
    books: dict[int, list] = {}
    for row in rows:
        books.setdefault(row["length"], []).append(row["numbers"])
    return {length: np.array_split(np.array(found, np.int64).reshape(len(found), length)[:ENTRIES], PARTS, axis=1)
            for length, found in books.items()}


def improve(trees: DataFrame, books: dict[int, list[np.ndarray]]) -> dict[int, list[np.ndarray]]:
    """One of Lloyd's rounds: every used entry becomes the mean of the parts nearest to it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                for part, tree in enumerate(pickle.loads(row["trees"])[1]):
                    entries = books[row["length"]][part]
                    first, last, nearest = assign(tree, entries)
                    ones = np.ones((len(tree.points), 1), np.int64)
                    totals = np.cumsum(np.hstack([ones, tree.points]), axis=0, dtype=np.int64)
                    totals = np.vstack([np.zeros_like(totals[:1]), totals])
                    own = sums.setdefault((row["length"], part),
                                          np.zeros((len(entries), totals.shape[1]), np.int64))
                    np.add.at(own, nearest, totals[last] - totals[first])
        for (length, part), own in sums.items():
            entry, place = np.indices(own.shape).reshape(2, -1).astype(np.int32)
            yield pa.record_batch({"length": pa.array(np.full(own.size, length, np.int32)),
                                   "part": pa.array(np.full(own.size, part, np.int32)),
                                   "entry": pa.array(entry), "place": pa.array(place),
                                   "total": pa.array(own.ravel())})

    key = ["length", "part", "entry", "place"]
    totals = (map_batches(trees, run, "length int, part int, entry int, place int, total bigint")
              .groupBy(*key).agg(F.sum("total").alias("total")))
    new = {length: [np.zeros((len(b), b.shape[1] + 1), np.int64) for b in parts]
           for length, parts in books.items()}
    for r in totals.collect():
        new[r["length"]][r["part"]][r["entry"], r["place"]] = r["total"]
    return {length: [np.where(n[:, :1] > 0, n[:, 1:] // np.maximum(n[:, :1], 1), old)
                     for n, old in zip(new[length], parts, strict=True)]
            for length, parts in books.items()}


def digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all components by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()


def encode(trees: DataFrame, books: dict[int, list[np.ndarray]], label: T.DataType) -> DataFrame:
    """The final code of every vector and its squared distance from what the code stands for."""
    digests = {length: digest(parts) for length, parts in books.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rows, parts = pickle.loads(row["trees"])
                codes = np.zeros((len(rows), PARTS), np.uint8)
                errors = np.zeros(len(rows), np.int64)
                for part, tree in enumerate(parts):
                    entries = books[row["length"]][part]
                    first, last, nearest = assign(tree, entries)
                    by_row = np.argsort(first)
                    nearest = np.repeat(nearest[by_row], (last - first)[by_row])
                    gaps = tree.points - entries[nearest]
                    codes[tree.order, part] = nearest
                    errors[tree.order] += (gaps * gaps).sum(axis=1)
                yield pa.record_batch({
                    "id": rows["id"], "label": rows["label"],
                    "code": pa.array([c.tobytes().hex() for c in codes], pa.string()),
                    "error": pa.array(errors),
                    "codebooks": pa.array([digests[row["length"]]] * len(rows), pa.string())})

    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("label", label),
                           T.StructField("code", T.StringType()), T.StructField("error", T.LongType()),
                           T.StructField("codebooks", T.StringType())])
    return map_batches(trees, run, schema)


def compress(rows: DataFrame) -> DataFrame:
    """Codes of all vectors (``vec_id`` bigint, ``embedding``, ``label``).

    Components become ``floor(4096 * x)``. Codebooks start with the parts of the vectors with the
    smallest ids; a repeated id counts once there, by its smallest vector, and NULL is the largest id. Vectors of each length
    have codebooks of their own, which the driver holds: lengths are meant to be few. A length that
    isn't a multiple of eight gives its first parts one component more.

    Returns per row ``vec_id``, ``code`` (two hexadecimal digits per part), ``error`` (squared
    distances from the entries, over all parts), ``label_error`` (errors of all rows with the same
    label; NULL is a label too) and ``codebooks_sha256``. Rows whose vector is NULL or holds a NULL
    or non-finite component are left out; repeated rows stay. Components beyond 8192 count as that.
    """

    def number(x: Column) -> Column:
        return F.floor(F.greatest(F.least(x * SCALE, F.lit(float(LARGEST))), F.lit(float(-LARGEST)))).cast("int")

    vectors = rows.select(F.col("vec_id").cast("bigint").alias("id"), "label",
                          F.col("embedding").cast("array<double>").alias("vector"))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = vectors.where(F.col("vector").isNotNull()).where(~bad).select(
        "id", "label", F.transform("vector", number).alias("numbers"))
    trees, books = plant(vectors), first_codebooks(vectors)
    for _ in range(ROUNDS):
        books = improve(trees, books)
    coded = written(encode(trees, books, vectors.schema["label"].dataType), "vector_codes")
    errors = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return coded.join(errors, F.col("label").eqNullSafe(F.col("same"))).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error",
        F.col("codebooks").alias("codebooks_sha256"))
