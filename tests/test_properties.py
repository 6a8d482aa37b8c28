"""Operators against brute-force Python on random small tables (fixed seeds)."""

import math
import random

from linkmend.operators import health, matching

LOCALES = ("en-us", "us-en", "us/en", "en/us")


def rank(url):
    if url is None:
        return 5
    for i, p in enumerate(LOCALES, 1):
        if p in url:
            return i
    return 5


def test_best_link_matches_brute_force(spark):
    rnd = random.Random(11)
    dates = ["2026-11-03", "2026-11-10", "2026-11-17"]
    paths = ["/products/a", "/en-us/products/a", "/us/en/products/b", "/collections/c", "/EN-US/x", "/en/us/y"]
    rows = []
    for _ in range(300):
        start = rnd.choice(dates)
        url = None if rnd.random() < 0.1 else f"https://s{rnd.randint(1, 3)}.example{rnd.choice(paths)}"
        rows.append((f"id{rnd.randint(1, 40)}", url, start, rnd.choice([start, "2026-12-01"])))
    got = {tuple(r) for r in matching.best_link(spark.createDataFrame(rows, "id string, url string, startdate string, enddate string")).collect()}

    def key(r):
        _, url, start, end = r
        return (
            -int(start.replace("-", "")),
            rank(url),
            (1, "") if url is None else (0, url),
            -int(end.replace("-", "")),
        )

    expected = set()
    for i in {r[0] for r in rows}:
        expected.add(min((r for r in rows if r[0] == i), key=key))
    assert got == expected


def test_vote_matches_brute_force(spark):
    rnd = random.Random(5)
    rows = [(f"u{i}", f"d{rnd.randint(1, 15)}", None, None, rnd.random() < 0.5) for i in range(400)]
    df = spark.createDataFrame(rows, "url string, domain string, https_status int, http_status int, is_broken boolean")
    got = {r.domain: (r.n_sampled, r.n_broken, r.needs_fix) for r in health.domain_vote(df).collect()}
    expected = {}
    for d in {r[1] for r in rows}:
        n = sum(1 for r in rows if r[1] == d)
        b = sum(1 for r in rows if r[1] == d and r[4])
        expected[d] = (n, b, b >= math.ceil(n / 2))
    assert got == expected
