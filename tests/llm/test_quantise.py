"""Vector codes against plain Lloyd's rounds over all vectors. All vectors are made up for the tests."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from usagelens.llm import quantise

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string"


def plain_codes(vectors):
    """Codes, errors and the codebooks' digest of vectors that stand in the order of their ids."""
    numbers = np.floor(np.array(vectors, np.float32).astype(float) * 4096).astype(np.int64)
    codes, errors, books = [], 0, []
    for part in np.split(numbers, 8, axis=1):
        book = part[:16].copy()
        for last in [False] * 6 + [True]:
            gaps = ((part[:, None] - book) ** 2).sum(axis=2)
            nearest = gaps.argmin(axis=1)
            for entry in set() if last else set(nearest.tolist()):
                members = part[nearest == entry]
                book[entry] = [int(s) // len(members) for s in members.sum(axis=0)]
        codes.append(nearest)
        errors = errors + gaps.min(axis=1)
        books += [str(x) for x in book.ravel()]
    return (["".join(f"{c:02x}" for c in row) for row in np.array(codes).T], errors.tolist(),
            hashlib.sha256(",".join(books).encode()).hexdigest())


def test_codes_equal_plain_rounds(spark):
    r = np.random.default_rng(1)
    vectors = np.concatenate([r.normal(size=(1500, 24)) * 0.1, np.repeat(r.normal(size=(3, 24)), 400, 0),
                              r.integers(-1, 2, size=(600, 24)) / 4]).astype(np.float32)
    r.shuffle(vectors)
    labels = [None if i % 7 == 0 else i % 3 for i in range(len(vectors))]
    rows = [(i, v.tolist(), label, "x") for i, (v, label) in enumerate(zip(vectors, labels, strict=True))]
    odd = [(-1, None, 1, ""), (-2, [float("nan")] + [0.0] * 23, 1, ""), (-3, [None] + [0.0] * 23, 1, ""),
           (-4, [float("inf")] + [0.0] * 23, 1, "")]
    found = quantise.compress(spark.createDataFrame(rows + odd, SCHEMA).repartition(5)).orderBy("vec_id").collect()
    codes, errors, digest = plain_codes(vectors)
    assert [f.vec_id for f in found] == list(range(len(vectors)))
    assert [f.code for f in found] == codes and [f.error for f in found] == errors
    assert {f.codebooks_sha256 for f in found} == {digest}
    by_label = {k: sum(e for e, x in zip(errors, labels, strict=True) if x == k) for k in set(labels)}
    assert [f.label_error for f in found] == [by_label[x] for x in labels]


def test_few_repeated_and_uneven_vectors(spark):
    rows = [(1, [0.5] * 8, 1, ""), (1, [0.5] * 8, 1, ""), (2, [1e30] * 8, None, ""), (None, [0.25] * 8, 2, ""),
            (4, [1.0, 2.0, 3.0], 1, ""), (5, [], 1, "")]
    found = quantise.compress(spark.createDataFrame(rows, SCHEMA))
    assert sorted((f.vec_id or 0, f.code, f.error) for f in found.collect()) == [
        (0, "02" * 8, 0), (1, "00" * 8, 0), (1, "00" * 8, 0), (2, "01" * 8, 0), (4, "00" * 8, 0), (5, "00" * 8, 0)]
    empty = quantise.compress(spark.createDataFrame(rows, SCHEMA).where(F.lit(False)))
    assert empty.count() == 0


def test_trees_cover_their_points():
    r = np.random.default_rng(2)
    for points in (r.integers(-99, 99, size=(500, 3)), np.zeros((300, 2), int), np.arange(40)[:, None] ** 3):
        tree = quantise.grow(points)
        assert (tree.points == points[tree.order]).all()
        for node in range(len(tree.first)):
            own = tree.points[tree.first[node]:tree.last[node]]
            assert (np.sqrt(((own - own[0]) ** 2).sum(axis=1)) <= tree.radius[node]).all()
            kids = range(tree.child[node], tree.child[node + 1])
            assert not kids or sum(tree.last[k] - tree.first[k] for k in kids) == len(own)
