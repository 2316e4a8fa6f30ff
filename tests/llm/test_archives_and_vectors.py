"""WARC archives by round trip, embedding links by brute force. All data is made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from usagelens.llm import vectors, warc


def test_archives_keep_every_page(spark, tmp_path):
    bodies = ["<p>a</p>", "<p>a</p>", "", None, "é\r\n\r\nWARC/1.1\r\n\r\n", "x" * 3_000_000, "<p>a</p>"]
    urls = ["http://www.b.org/1", "https://a.org/x y?q#f", None, "not a url", "http://a.org:80/\n", "", "http://b.org"]
    rows = [(i, u, b, f"2025-01-0{9 - i}T00:00:00Z") for i, (u, b) in enumerate(zip(urls, bodies, strict=True))]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, at string")
    found = warc.archive_index(pages, str(tmp_path / "warc"), F.col("at")).collect()
    assert [r.page_id for r in found] == [r.page_id for r in sorted(found, key=lambda r: r[:3])]
    latest = {b or "": i for i, b in enumerate(bodies)}
    for r in found:
        body = (bodies[r.page_id] or "").encode()
        first = latest[body.decode()]
        assert r.payload_bytes == len(body)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert (r.record_type, r.refers_to) == (
            ("response", None) if first == r.page_id else ("revisit", first))
    empty = warc.archive_index(pages.limit(0), str(tmp_path / "none"), F.col("at"))
    assert len(found) == len(bodies) and empty.count() == 0


def test_loser_tree_merges_any_number_of_runs():
    r = random.Random(2)
    for k in range(9):
        runs = [sorted((r.randrange(9), r.randrange(9), r.randrange(99)) for _ in range(r.randrange(7)))
                for _ in range(k)]
        assert list(warc.LoserTree([iter(x) for x in runs])) == sorted(x for run in runs for x in run)


def test_vector_links_match_brute_force(spark):
    r = np.random.default_rng(4)
    centres = r.normal(size=(40, 16))
    rows = [c + r.normal(size=16) * s for c in centres for s in (0, 0, 0.05, 0.1, 0.2)]
    rows = [np.array(x, np.float32).tolist() for x in rows]
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    table = spark.createDataFrame([*enumerate(rows + odd)], "vec_id bigint, embedding array<float>")
    unit = np.array(rows, float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    links = (unit @ unit.T >= 0.95) & ~np.eye(len(unit), dtype=bool)
    found = {r.vec_id: r for r in vectors.near_duplicates(table).collect()}
    got = np.array([found[i].n_links for i in range(len(rows))])
    assert (got <= links.sum(axis=1)).all() and got.sum() >= 0.9 * links.sum()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(len(rows), len(rows) + len(odd)))
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())


def test_vectors_of_every_length_are_compared(spark):
    r = np.random.default_rng(6)
    rows = []
    for length in (4, 12, 16):
        base = r.normal(size=(5, length))
        rows += [*base, *(base * 2), base[0]]  # the same directions again, and one equal vector
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(rows)], "vec_id bigint, embedding array<float>")
    found = {x.vec_id: (x.n_links, x.component_id) for x in vectors.near_duplicates(table).collect()}
    cosine = [[len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.95 for b in rows] for a in rows]
    assert {i: n for i, (n, _) in found.items()} == {i: sum(c) - 1 for i, c in enumerate(cosine)}
    assert all(found[i][1] == c.index(True) for i, c in enumerate(cosine))
    assert vectors.near_duplicates(table.limit(0)).count() == 0


@pytest.mark.parametrize("common", [0, 0.7, 0.9])
def test_index_finds_pairs_of_vectors_with_a_common_direction(common):
    r = np.random.default_rng(3)

    def unit(x):
        return x / np.linalg.norm(x, axis=1)[:, None]

    rows = unit(r.normal(size=(6_000, 32))) * np.sqrt(1 - common ** 2)
    rows[:, 0] += common
    rows = unit(rows)
    index = vectors.learn(rows[:4_000], 100_000, 0.95)
    one = rows[4_000:]
    across = r.normal(size=one.shape)
    across = unit(across - (across * one).sum(axis=1)[:, None] * one)
    other = 0.95 * one + np.sqrt(1 - 0.95 ** 2) * across
    assert (index.codes(one) == index.codes(other)).any(axis=1).mean() >= 0.96
