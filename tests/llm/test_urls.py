"""URL rules and the URL model. All URLs are made up for the tests."""

from __future__ import annotations

import pytest

from usagelens.llm import urls

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


@pytest.fixture(scope="module")
def model(spark):
    return urls.fit(urls.labelled_urls(spark))


def judged(spark, model, found):
    pages = spark.createDataFrame([(i, u, "kept apart") for i, u in enumerate(found)],
                                  "page_id bigint, url string, host string")
    return {found[r.page_id]: r for r in urls.judge(pages, model, RULES).collect()}


def test_rules_fit_subdomains_and_the_start_of_the_path(spark, model):
    expected = {
        "http://a.net/x": ("a.net", "/x", "net/", "block"),
        "http://NET/": ("net", "/", "net/", "block"),
        "https://www.Example.NET/en/1?a=/b#c": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "http://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
        "http://m.example.com/de/7#top": ("m.example.com", "/de/7", "example.com/de/", "block"),
        "http://x.org/fr/": ("x.org", "/fr/", "org/fr/", "allow"),
        "http://garden.org/fr": ("garden.org", "/fr", None, "allow"),
        "http://rose-garden.net": ("rose-garden.net", "", None, "allow"),
        "http://rose-garden.net?q=/": ("rose-garden.net", "", None, "allow"),
        "x://y://z/a": ("y:", "//z/a", None, "allow"),
        "É://Été.net/": ("Été.net", "/", "net/", "block"),
        "no scheme/at all": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    found = judged(spark, model, list(expected))
    assert {u: (r.host, r.path, r.rule, r.verdict) for u, r in found.items()} == expected


def test_model_tells_unseen_sites_apart(spark, model):
    bad = ["https://lucky-casino-games.site/en/12", "http://bet-online.shop/odds", "https://buy-pills.biz/de/4",
           "http://hot-adult-cams.tv/", "http://spam-links-farm.info/fr/9"]
    good = ["https://village-library.org/en/12", "http://mathematics-teachers.edu/odds",
            "https://recipes-from-home.com/de/4", "http://river-fishing.info/fr/9"]
    found = judged(spark, model, bad + good)
    assert [found[u].verdict for u in bad] == ["block"] * len(bad)
    assert [found[u].verdict for u in good] == ["allow"] * len(good)
    assert all(0 <= r.score <= 1 for r in found.values())


def test_very_long_repeated_and_no_urls(spark, model):
    long = "http://site.org/" + "abc/" * 200_000
    pages = spark.createDataFrame([(1, long), (1, long), (None, "http://a.b")], "page_id bigint, url string")
    rows = urls.judge(pages, model, {}).collect()
    assert len(rows) == 3 and len(rows[0].path) == 800_001 and rows[0] == rows[1]
    assert urls.judge(pages.limit(0), model, RULES).count() == 0
