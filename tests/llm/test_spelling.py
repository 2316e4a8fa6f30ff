"""Spelling variants against a comparison of all pairs. All words are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from usagelens.llm import spelling


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(short == long[:i] + long[i + 1:] for i in range(len(long)))


def expected(words):
    n = {w: k for w, k in Counter(words).items() if w and len(w) >= 7 and k >= 2}
    near = {w: [x for x in n if one_edit_apart(w, x)] for w in n}
    best = {w: min(near[w], key=lambda x: (-n[x], x), default=None) for w in n}
    form = {w: b if b and n[b] >= 10 * n[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def check(spark, words):
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n int").repartition(4)
    found = spelling.group_variants(table)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected(words)
    return rows


def test_variants_match_all_pairs(spark):
    r = random.Random(3)
    words = []
    for _ in range(60):
        base = "".join(r.choice("abcé") for _ in range(r.randrange(6, 11)))
        variants = [base]
        for _ in range(12):
            at, kind, letter = r.randrange(len(base)), r.randrange(3), r.choice("abcé")
            variants.append(base[:at] + letter * (kind > 0) + base[at + (kind < 2):])
        words += [w for w in variants for _ in range(r.choice((1, 2, 3, 40)))]
    assert sum(x[1] is not None for x in check(spark, words)) > 50


def test_chains_ties_and_odd_words(spark):
    words = ["aaaaaaa"] * 2 + ["aaaaaaaa"] * 20 + ["aaaaaaaab"] * 200 + ["aaaaaaaabb"] * 2000  # forms of forms
    words += ["bananas"] * 2 + ["bananaz"] * 30 + ["bananay"] * 30  # equally frequent near words
    words += ["x" * 20_000] * 2 + ["x" * 19_999 + "y"] * 20 + [None, None, "", "", "short", "short", "onlyonce"]
    rows = {r[0]: r for r in check(spark, words)}
    assert rows["aaaaaaa"][2] == "aaaaaaaabb" and rows["bananas"][1] == "bananay"
    assert rows["x" * 20_000][1] == "x" * 19_999 + "y"
    assert spelling.group_variants(spark.createDataFrame([], "word string")).count() == 0


def test_words_are_unbroken_runs_of_letters(spark):
    text = "Überfluß, NAÏVETÉ-Abcdefg×1abcdefgh_short ÀÉabcdeZ"
    found = spark.range(1).select(spelling.words_of(F.lit(text)).alias("w"),
                                  spelling.words_of(F.lit(None).cast("string")).alias("none")).first()
    assert found.w == ["Überfluß", "naÏvetÉ", "abcdefg×", "abcdefgh", "ÀÉabcdez"] and found.none == []
