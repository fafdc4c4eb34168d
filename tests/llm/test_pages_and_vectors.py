"""URL filtering and vector search on small made-up rows."""

import math
import random

from marketframe.llm.url_filter import judge_urls
from marketframe.llm.vector_search import largest_products


def test_url_rules_and_terms(spark):
    cases = {
        "http://A.Example.org/es/1": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/2?x": ("example.org", "/en/2", "org/", "allow"),
        "https://shop.com/fr/porn": ("shop.com", "/fr/porn", "com/fr/", "allow"),
        "https://free-porn.net/": ("free-porn.net", "/", None, "block"),
        "https://sussex.net/adult-education": ("sussex.net", "/adult-education", None, "allow"),
        "https://casino.net/poker#a": ("casino.net", "/poker", None, "block"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    found = {x.page_id: (x.host, x.path, x.rule, x.verdict) for x in judge_urls(pages).collect()}
    assert found == dict(enumerate(cases.values()))
    assert judge_urls(pages.limit(0)).isEmpty()


def test_largest_products_match_brute_force(spark):
    draw = random.Random(8)
    rows = [(i, [draw.gauss(0, 1 + i % 3) for _ in range(6)]) for i in range(300)]
    rows += [(i, [0.5] * 6) for i in range(300, 360)] + [(20, [9.0] * 6), (400, None), (401, [None] * 6), (402, [math.nan] * 6), (403, [1.0])]
    sound = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    want = []
    for at, (i, query) in enumerate(sound):
        if i % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(query, v)), j) for place, (j, v) in enumerate(sound) if place != at)[:20]
            want += [(i, rank, j, -score) for rank, (score, j) in enumerate(scores, 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert sorted(map(tuple, largest_products(vectors).collect())) == sorted(want)
    assert largest_products(vectors.limit(0)).isEmpty()
