"""All stages from documents to tokens, over a small table made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

POOLS = {"en": "the house with garden and river light over stone where people walk every morning".split(),
         "de": "das haus mit garten und fluss licht über stein wo leute jeden morgen gehen".split()}


def prose(seed, lang, words=60):
    r = random.Random(seed)
    return " ".join(r.choice(POOLS[lang]) + str(r.randrange(50)) for _ in range(words))


def test_stages_keep_what_is_clean(spark, tmp_path):
    texts = [(i, prose(i, k), k) for i in range(20) for k in [("en", "de")[i % 2]]]
    shared, passage = "this line stands in two documents", prose(99, "en", 40)
    texts += [(20, prose(20, "en") + "\n" + shared, "en"), (21, shared + "\n" + prose(21, "en"), "en"),
              (22, shared, "en"),                        # nothing is left of it
              (23, texts[0][1] + " and more", "en"),     # one more word at the end: a near copy
              (24, prose(24, "en") + " " + passage + " " + prose(25, "en"), "en"),  # a leaked passage
              (25, None, "en"), (26, "", "de"), (27, "12 34 56", "de")]
    docs = spark.createDataFrame(
        [(i, t, k, "made up", len(t or ""), 0.5, "x", [i], i) for i, t, k in texts],
        "doc_id bigint, text string, lang string, source string, n_chars bigint, "
        "score double, lang_pred string, removed_lines array<bigint>, n_removed bigint")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")

    kept = docs
    for name, stage in corpus_pipeline.STAGES:
        kept = corpus_pipeline.written(stage(spark, kept, str(tmp_path)), name)
        if name != "tokenization":
            assert kept.columns == docs.columns, name
    assert sorted(r.doc_id for r in kept.select("doc_id").collect()) == [*range(22)]
