"""Probe verdicts, the shop vote and the seeded sample, on small hand-made tables."""

from pyspark.sql import functions as F

from linkmend.operators import health
from linkmend.schemas import PROBE_RESPONSES


def responses(spark, rows):
    """(stored url, https status or 'none'/'absent', http status or 'none'/'absent')."""
    out = []
    for url, https, http in rows:
        for prefix, status in (("https://www.", https), ("http://www.", http)):
            if status != "absent":
                out.append((prefix + url, None if status == "none" else status, None))
    return spark.createDataFrame(out, PROBE_RESPONSES)


def test_link_verdict_truth_table(spark):
    cases = {
        "b1": (404, 404, True), "b2": (500, 404, True), "b3": (404, "absent", True), "b4": ("none", "none", True),
        "h1": (200, 404, False), "h2": (404, 200, False), "h3": (403, 403, False), "h4": ("none", 500, False),
        "b5": ("absent", "absent", True),
    }
    resp = responses(spark, [(u, s, h) for u, (s, h, _) in cases.items()])
    urls = spark.createDataFrame([(u, "shop.example") for u in cases], "url string, domain string")
    got = {r.url: r for r in health.probe_urls(urls, resp).collect()}
    for url, (_, _, broken) in cases.items():
        assert got[url].is_broken is broken, url
    assert got["h1"].http_status is None  # HTTPS answered 200, so the retry was never made
    assert got["b4"].https_status is None and got["b4"].http_status is None


def test_repeated_answers_count_once(spark):
    resp = responses(spark, [("a", 404, 404), ("a", 404, 404)])
    urls = spark.createDataFrame([("a", "s")], "url string, domain string")
    assert health.probe_urls(urls, resp).count() == 1


def test_vote_threshold_rounds_up(spark):
    shops = {"f1": (5, 10), "f2": (2, 3), "f3": (1, 2), "f4": (1, 1), "n1": (4, 10), "n2": (1, 3), "n3": (0, 1)}
    rows = []
    for shop, (broken, n) in shops.items():
        rows += [(f"{shop}-{i}", shop, None, None, i < broken) for i in range(n)]
    verdicts = spark.createDataFrame(rows, "url string, domain string, https_status int, http_status int, is_broken boolean")
    got = {r.domain: r.needs_fix for r in health.domain_vote(verdicts).collect()}
    assert got == {"f1": True, "f2": True, "f3": True, "f4": True, "n1": False, "n2": False, "n3": False}


def test_sample_sizes_and_partitioning(spark):
    rows = [(f"d3.example/p{i}", "d3") for i in range(3)]
    rows += [(f"d10.example/p{i}", "d10") for i in range(10)]
    rows += [(f"d25.example/p{i}", "d25") for i in range(25)]
    eligible = spark.createDataFrame(rows, "url string, domain string")
    base = sorted(health.sample_per_domain(eligible).collect())
    sizes = {}
    for r in base:
        sizes[r.domain] = sizes.get(r.domain, 0) + 1
    assert sizes == {"d3": 3, "d10": 10, "d25": 10}
    for parts in (1, 3, 7):
        shuffled = eligible.repartition(parts).orderBy(F.rand(parts))
        assert sorted(health.sample_per_domain(shuffled).collect()) == base


def test_sample_keeps_repeated_rows(spark):
    eligible = spark.createDataFrame([("s/a", "s"), ("s/a", "s"), ("s/b", "s")], "url string, domain string")
    assert sorted(r.url for r in health.sample_per_domain(eligible, k=10).collect()) == ["s/a", "s/a", "s/b"]


def test_sample_order_is_the_seeded_md5(spark):
    import hashlib

    urls = [f"s/{i}" for i in range(30)]
    eligible = spark.createDataFrame([(u, "s") for u in urls], "url string, domain string")
    expected = sorted(urls, key=lambda u: (hashlib.md5(f"42:{u}".encode()).hexdigest(), u))[:10]
    assert sorted(r.url for r in health.sample_per_domain(eligible, seed=42).collect()) == sorted(expected)
