"""Text operators against plain-Python versions, round trips and held-out texts.

All texts, credentials and labels here are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
import string
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from usagelens.llm import (
    components,
    jaccard,
    jobs,
    language,
    leaks,
    licences,
    lines,
    secrets,
    tokenize,
    toxicity,
)
from usagelens.llm.lattice import Lattice
from usagelens.llm.vocabulary import Vocabulary

ODD = ["", None, " \n\t", "é ▁ x\0y 你好 🙂", "word", "a b c", "long " * 5_000]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


def table(spark, texts, **more):
    """Texts with ids, and extra columns whose names the operators use themselves."""
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, key string, n int")


def prose(seed, words=60, pool="the of and river stone light paper garden window music".split()):
    r = random.Random(seed)
    return " ".join(r.choice(pool) + r.choice(["", "s", "ing", "er"]) for _ in range(words))


def test_tokens_restore_every_text(spark, vocabulary):
    docs = table(spark, ODD)
    tokens = tokenize.encode(docs, vocabulary)
    found = {r.doc_id: r for r in tokens.collect()}
    assert found[0].n_tokens == 0 and found[1].token_ids is None and found[1].restored is None
    assert all(r.restored for i, r in found.items() if i != 1)
    assert {r.doc_id: r.text for r in tokenize.decode(tokens, vocabulary).collect()} == dict(enumerate(ODD))
    assert tokenize.encode(docs.limit(0), vocabulary).count() == 0


def test_tokens_have_the_best_score(vocabulary):
    scores = {p: s for p, s in zip(vocabulary.surfaces, vocabulary.scores, strict=True) if p}
    encoder = tokenize.Encoder(vocabulary)
    for text in ("thereandthere", "an unlikely compound,word", "Grüße  aus"):
        whole = " " + text
        best = [0.0] + [-np.inf] * len(whole)
        for end in range(1, len(whole) + 1):
            best[end] = max(best[a] + scores.get(whole[a:end], -np.inf) for a in range(end))
        ids = memoryview(encoder.encode([text])[0]).cast("i")
        assert sum(vocabulary.scores[i] for i in ids) == pytest.approx(best[-1])


def test_language_of_held_out_texts(spark, vocabulary):
    pools = {"en": "the house with garden and river light over stone".split(),
             "de": "das haus mit garten und fluss licht über stein".split()}
    rows = [(i, prose(i, 30, pools[k]), k) for i in range(60) for k in [("en", "de")[i % 2]]]
    docs = spark.createDataFrame([*rows, (60, None, "en"), (61, "12 34 ...", "de"), (62, "haus", None)],
                                 "doc_id bigint, text string, lang string")
    model = language.fit(docs.where("doc_id < 40"), vocabulary)
    found = {r.doc_id: r for r in language.predict(docs, model).collect()}
    assert all(found[i].lang_pred == k for i, _, k in rows[40:])
    assert found[60].lang_pred == found[61].lang_pred == "und" and found[62].lang_pred == "de"
    assert all(0 <= r.score <= 1 for r in found.values())
    nothing = language.fit(docs.limit(0), vocabulary)
    assert {r.lang_pred for r in language.predict(docs, nothing).collect()} == {"und"}


@pytest.mark.parametrize("word", ["thereof", "overseas" * 13, "ж" * 40])
def test_word_likelihood_sums_all_segmentations(vocabulary, word):
    chance = np.random.default_rng(1).random(len(vocabulary.surfaces) + 1) / 50
    piece = {p: Fraction(chance[i]) for i, p in enumerate(vocabulary.surfaces) if p}
    total = [Fraction(1)]
    for end in range(1, len(word) + 1):
        total.append(sum(total[a] * piece.get(word[a:end], 0) for a in range(max(0, end - 20), end)))
    exact = math.log(total[-1].numerator) - math.log(total[-1].denominator)
    model = language.LanguageModel(("x",), chance[:, None], vocabulary)
    scorer = language.Scorer(model)
    scorer.learn([word, "other"])
    assert scorer.known[0, 0] == pytest.approx(exact)


def test_expected_pieces_of_a_word(vocabulary):
    logs = np.log(np.random.default_rng(2).random(len(vocabulary.surfaces) + 1) / 50)
    words = ["thereof", "there", "a"]
    lattice = Lattice(vocabulary, words)
    share = lattice.shares(logs[lattice.piece])
    expected = np.zeros(len(share))
    for start, end in zip(lattice.starts, lattice.ends, strict=True):
        paths = [([], start, 0.0)]  # every segmentation in full
        done = []
        while paths:
            arcs, at, weight = paths.pop()
            if at == end:
                done.append((arcs, math.exp(weight)))
            else:
                paths += [([*arcs, i], lattice.target[i], weight + logs[lattice.piece[i]])
                          for i in np.flatnonzero(lattice.source == at)]
        for arcs, weight in done:
            expected[arcs] += weight / sum(w for _, w in done)
    assert share == pytest.approx(expected)


def test_relabelled_documents_keep_their_columns(spark, vocabulary):
    docs = spark.createDataFrame(
        [(1, 0.5, "the house with garden", "de", "x", [1]), (1, 0.5, "the house with garden", "de", "x", [1]),
         (2, None, None, "en", None, None), (3, 0.1, "12 34", "en", "x", []), (4, 0.2, "das haus", None, "y", [2])],
        "doc_id bigint, score double, text string, lang string, lang_pred string, whole_text array<int>")
    labelled = spark.createDataFrame([(1, "the house with garden", "en"), (2, "das haus mit garten", "de")],
                                     "doc_id bigint, text string, lang string")
    found = language.relabel(docs, language.fit(labelled, vocabulary))
    assert found.columns == docs.columns
    assert sorted(map(tuple, found.collect())) == [
        (1, 0.5, "the house with garden", "en", "x", [1]), (1, 0.5, "the house with garden", "en", "x", [1]),
        (4, 0.2, "das haus", "de", "y", [2])]
    assert language.relabel(docs.limit(0), language.fit(labelled, vocabulary)).count() == 0


def test_secrets_match_plain_patterns(spark):
    token = "9f8Xq2LmZ7pRk4TvB1nW"
    texts = [*ODD, 'x password = "hunter22" token: abc api-key=1 APIKEY:\'ab/cd+ef\' 🙂 secret=token=abcdefg',
             "AKIA" + "Q7" * 10 + " " + "0a" * 15 + " AKIASHORT", f"see {token} and 4111111111111111",
             "password=token: abcdefgh"]
    docs = table(spark, texts)
    r = random.Random(6)
    samples = spark.createDataFrame(
        [("".join(r.choices(string.ascii_letters + string.digits, k=24)), True) for _ in range(400)]
        + [(w, False) for w in prose(1, 400).split()], "token string, random boolean")
    got = {r.doc_id: r for r in secrets.scan(docs, secrets.fit(samples)).select(
        "doc_id", secrets.written_out(secrets.F.col("base")).alias("base"),
        secrets.written_out(secrets.F.col("spans")).alias("spans")).collect()}
    patterns = {"assign": re.compile(secrets.ASSIGN.replace("(?i)", ""), re.I | re.A),
                "access": re.compile("AKIA[A-Z0-9]+"), "hex": re.compile("[0-9a-f]+")}
    least = {"assign": 6, "access": 20, "hex": 24}
    for i, text in enumerate(texts):
        spans = [(m.start(), rank, m.end(), kind) for rank, (kind, p) in enumerate(patterns.items())
                 for m in p.finditer(text or "")
                 if len(m[2] if kind == "assign" else m[0]) >= least[kind]]
        assert got[i].base == ",".join(f"{k}:{a}:{b}" for a, _, b, k in sorted(spans))
        assert set(got[i].base.split(",")) <= {*got[i].spans.split(","), ""}
    assert got[len(ODD) + 2].spans == "random:4:24"


def test_toxic_words_of_held_out_texts(spark):
    bad = ["blorgwit", "frumpnak", "zadgrob"]  # invented insults
    texts = [prose(i) + (f" {bad[i % 3]} {prose(i + 500, 5)}" if i % 4 == 0 else "") for i in range(160)]
    docs = table(spark, [*texts, "", None])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(120)], "doc_id bigint, toxic int")
    found = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.fit(docs, labels)).collect()}
    assert all((found[i] >= 0.3) == (i % 4 == 0) for i in range(120, 160))
    assert found[160] < 0.3 and found[161] < 0.3


def test_licences_are_stated_or_inherited(spark):
    files = spark.createDataFrame([
        ("a/LICENSE", "Released under the MIT License."), ("a/b/c.txt", "text"),
        ("a/b/d.txt", "x\nLicensed under the Apache License, Version 2.0.\ny"), ("e.txt", None),
        ("a/f/COPYING", "This work is licensed under the GNU General Public License, version 3."),
        ("a/f/g/h.txt", ""), (None, "text")], "path string, text string")
    found = {r.path: (r.licence, r.stated_in) for r in licences.scan(files).collect()}
    assert found == {
        "a/LICENSE": ("MIT", "a/LICENSE"), "a/b/c.txt": ("MIT", "a/LICENSE"),
        "a/b/d.txt": ("Apache-2.0", "a/b/d.txt"), "e.txt": (None, None),
        "a/f/COPYING": ("GPL-3.0", "a/f/COPYING"), "a/f/g/h.txt": ("GPL-3.0", "a/f/COPYING"),
        None: (None, None)}


def test_licence_headers_texts_and_tags(spark):
    header = ("# This program is free software: you can redistribute it and/or modify\n"
              "# it under the terms of the GNU General Public License as published by\n"
              "# the Free Software Foundation, either version {} of the License, or\n"
              "# (at your option) any later version.\nimport os\n")
    grant = ("Copyright (c) 2020 A. Person\n\nPermission is hereby granted, free of charge, to any person "
             "obtaining a copy\nof this software and associated documentation files (the \"Software\"), to "
             "deal\nin the Software without restriction, including without limitation the rights\nto use, "
             "copy, modify, merge, publish, distribute, sublicense, and/or sell\ncopies of the Software.\n")
    files = spark.createDataFrame([
        ("a/3.py", header.format(3)), ("a/2.py", header.format(2)), ("b/LICENSE", grant), ("b/c/d.txt", "text"),
        ("a/tag.c", "/* SPDX-License-Identifier: MIT */"),
        ("a/tags.c", "// SPDX-License-Identifier: GPL-2.0-only OR Apache-2.0\nint x;")], "path string, text string")
    found = {r.path: (r.licence, r.stated_in) for r in licences.scan(files).collect()}
    assert found == {
        "a/3.py": ("GPL-3.0", "a/3.py"), "a/2.py": ("GPL-2.0", "a/2.py"), "b/LICENSE": ("MIT", "b/LICENSE"),
        "b/c/d.txt": ("MIT", "b/LICENSE"), "a/tag.c": ("MIT", "a/tag.c"),
        "a/tags.c": ("GPL-2.0 OR Apache-2.0", "a/tags.c")}


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80)])
def test_similar_texts_match_brute_force(spark, width, percent):
    r, texts = random.Random(3), list(ODD)
    for seed in range(12):
        words = prose(seed, 80).split()
        texts.append(" ".join(words))
        for _ in range(8):  # copies of copies, one word changed at a time
            words[r.randrange(len(words))] = "changed"
            texts.append(" ".join(words).title())
    sets = [shingles(t, width) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = group[a], group[b]
                group = [min(x, y) if g in (x, y) else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id)
             for r in jaccard.near_duplicates(table(spark, texts), width, percent).collect()}
    assert found == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


def test_near_copies_are_first_compared_with_the_most_typical(spark, monkeypatch):
    r, compared = random.Random(5), []
    words = [f"w{k}" for k in range(150)]
    texts = [" ".join(words)]
    for t in range(60):  # copies with two words changed: similar to the first text, not to each other
        copy = list(words)
        for k in r.sample(range(5, 145, 10), 2):
            copy[k] = f"changed{t}x{k}"
        texts.insert(r.randrange(len(texts) + 1), " ".join(copy))
    verified = jaccard.verified

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return verified(pairs, *rest)

    monkeypatch.setattr(jaccard, "verified", counted)
    found = jaccard.near_duplicates(table(spark, texts), 4, 85).collect()
    assert {x.component_id for x in found} == {0}
    assert sum(compared) < 2 * len(texts)


def test_finished_components_take_no_further_step(spark, monkeypatch):
    steps = []
    monkeypatch.setattr(components, "written", lambda df, job: steps.append(job) or df.localCheckpoint())
    links = spark.createDataFrame([(1, 2), (3, 1), (1, 4), (9, 7)], "a bigint, b bigint")
    assert {tuple(x) for x in components.components(links).collect()} == {
        (1, 1), (2, 1), (3, 1), (4, 1), (7, 7), (9, 7)}
    assert len(steps) == 1


def test_shared_shingles_are_found_in_one_shuffle(spark, capsys):
    r = random.Random(4)
    few = {s: r.sample(range(40), k) for s, k in enumerate((1, 2, 3, jaccard.FEW, jaccard.FEW + 1, 30))}
    rows = [(d, 10 + d % 4, [s for s, texts in few.items() if d in texts]) for d in range(40)]
    found = jaccard.shared_shingles(
        spark.createDataFrame(rows, "doc_id bigint, n bigint, first array<bigint>"), "n = n_b AND i <= i_b")
    found.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    expected = set()
    for s, texts in few.items():
        for d in texts:
            partners = tuple(sorted(e for e in texts if len(texts) <= jaccard.FEW and d < e and rows[d][1] == rows[e][1]
                                    and rows[d][2].index(s) <= rows[e][2].index(s)))
            if partners or len(texts) > jaccard.FEW:
                expected.add((s, d, len(texts), partners))
    assert any(partners for *_, partners in expected)
    assert {(x.shingle, x.doc_id, x.texts, tuple(x.partners)) for x in found.collect()} == expected


def test_benchmark_passages_with_edits(spark):
    items = [prose(100 + i, 12 + 3 * i, [f"w{i}x{k}" for k in range(40)]) for i in range(10)]
    texts, expected = [*ODD], set()
    for i, item in enumerate(items):
        for edits in (0, 1, 2):
            words = item.split()
            for k in range(edits):
                words[4 + 5 * k] = "edited"
            expected.add((len(texts), i, edits))
            texts.append(f"{prose(i)} {' '.join(words)} {prose(i + 1)}")
    bench = spark.createDataFrame([*enumerate(items), (98, None), (99, "too short")], "item_id bigint, text string")
    found = {tuple(r) for r in leaks.find(table(spark, texts), bench).collect()}
    assert found == expected
    assert leaks.find(table(spark, texts), bench.limit(0)).count() == 0


@pytest.mark.parametrize("where", ["start", "middle", "end", "even"])
def test_benchmark_passages_at_the_full_edit_bound(where):
    r, items, texts, expected = random.Random(8), [], [], set()
    for n in (5, 9, 10, 15, 38, 55, 59, 100, 200):
        for _ in range(10):
            words = [f"w{r.randrange(5_000)}" for _ in range(n)]
            k = n // 5
            first = {"start": 0, "middle": (n - k) // 2, "end": n - k, "even": 2}[where]
            copy = list(words)
            for i in range(k):  # edits of all three kinds
                at = first + i * (5 if where == "even" else 1)
                copy[at] = r.choice(["", "edited", f"added {words[at]}"])
            expected.add((len(texts), len(items)))
            items.append(" ".join(words))
            texts.append(f"{prose(n)} {' '.join(copy)} {prose(n + 1)}")
    passages = leaks.prepare([*range(len(items))], items)
    assert {(t, i) for t, i, _ in leaks.leaks_in(pa.array(texts), passages)} == expected


def test_edit_distance_is_exact():
    r = random.Random(5)
    for _ in range(200):
        a = [r.randrange(4) for _ in range(r.randint(1, 9))]
        b = [r.randrange(4) for _ in range(r.randint(0, 12))]
        row = list(range(len(a) + 1))
        best = row[-1]
        for w in b:
            new = [0]
            for i, x in enumerate(a, 1):
                new.append(min(row[i - 1] + (x != w), row[i] + 1, new[i - 1] + 1))
            row, best = new, min(best, new[-1])
        assert leaks.edit_distance(np.array(a), np.array(b)) == best


def test_repeated_lines_match_brute_force(spark):
    r, texts = random.Random(9), list(ODD)
    base = [prose(i, 10) for i in range(12)]
    for _ in range(30):
        some = []
        for line in r.sample(base, 4):
            words = line.split()
            if (kind := r.randrange(4)) == 1:
                words[r.randrange(len(words))] = r.choice(["changed", "other"])
            elif kind == 2:
                del words[r.randrange(len(words))]
            elif kind == 3:
                words.insert(r.randrange(len(words)), "added")
            some.append(" ".join(words))
        texts.append("\n".join(some))
    all_lines = [(i, k, x.lower().split()) for i, t in enumerate(texts) for k, x in enumerate((t or "").split("\n"))]
    removed = {(i, k) for n, (i, k, x) in enumerate(all_lines) if x and any(
        x == y or min(len(x), len(y)) >= lines.SHORTEST and lines.one_edit(x, y) for *_, y in all_lines[:n])}
    docs = table(spark, texts)
    assert {(r.doc_id, r.line) for r in lines.repeated_lines(docs).collect()} == removed
    kept = {r.doc_id: r.text for r in lines.deduplicate(docs).collect()}
    assert kept == {i: t and "\n".join(x for k, x in enumerate(t.split("\n")) if (i, k) not in removed)
                    for i, t in enumerate(texts)}


def test_line_removal_keeps_other_columns(spark):
    text = "one line\nanother"
    docs = spark.createDataFrame(
        [("a", text, 1, 7, 0), ("b", "one line", 2, 8, 1), ("c", "ONE  line\nnew\n", 3, 9, 2), (None, None, 4, None, 3),
         ("e", " \n", 5, 0, 4)], "removed_lines string, text string, doc_id bigint, n_removed int, c0 int")
    found = lines.without_repeats(docs)
    assert found.columns == docs.columns
    assert {r.doc_id: tuple(r) for r in found.collect()} == {
        1: ("a", text, 1, 7, 0), 3: ("c", "new\n", 3, 9, 2), 4: (None, None, 4, None, 3), 5: ("e", " \n", 5, 0, 4)}
    assert {r.doc_id: (r.n_removed, r.text) for r in lines.deduplicate(docs).collect()}[2] == (1, "")
    assert lines.without_repeats(docs.limit(0)).count() == 0


def test_line_removal_in_a_very_long_text(spark):
    rows = [(1, "the same line\n" * 60_000 + "\n".join(f"line {i} of this text has its own number" for i in range(60_000)))]
    found = lines.deduplicate(spark.createDataFrame(rows, "doc_id bigint, text string")).first()
    assert found.n_removed >= 59_999 and found.text.startswith("the same line\n")
    assert found.text.count("the same line") == 1


def test_word_hashes_ignore_case_and_place():
    hashes, first = leaks.word_hashes(pa.array(["One two\tONE", None, "two", ""]))
    assert first.tolist() == [0, 3, 3, 4, 4]
    assert hashes[0] == hashes[2] != hashes[1] == hashes[3]


def test_jobs_run_on_odd_tables(spark, odd):
    for job in (jobs.document_secrets, jobs.document_toxicity, jobs.documents_without_repeated_lines):
        assert job(spark, odd).count() == spark.read.parquet(f"{odd}/documents.parquet").count()
