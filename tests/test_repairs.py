"""Repairs product by product, similar handles against all pairs, and links that are probed before the merge."""

import random

import pytest

from linkmend.operators import repair
from linkmend.plans import jobs, repairs
from linkmend.sources.mapping_store import read_plain_text_mapping


def test_similar_links_equal_a_comparison_of_all_pairs(spark):
    rnd = random.Random(3)
    words = ["red", "Wool", "mug", "v2", "set", "of", "two", "", "blue", "mini"]

    def handles(n):
        return ["-".join(rnd.choices(words, weights=range(10, 0, -1), k=rnd.randint(0, 7))) for _ in range(n)]

    products = [(f"s{i % 2}_{i // 3}", f"s{i % 2}", h) for i, h in enumerate(handles(150))]
    links = [(f"s{i % 2}", f"https://s{i % 2}/{rnd.choice(['', 'en-us/'])}{i}/{h}", h) for i, h in enumerate(handles(150))]

    def split(h):
        return {w for w in h.lower().split("-") if w}

    best = {}
    for pid, shop, handle in products:
        for other, url, link_handle in links:
            a, b = split(handle), split(link_handle)
            if shop == other and a and b and len(a & b) / len(a | b) >= 0.75:
                found = (-len(a & b) / len(a | b), 1 if "en-us" in url else 5, url, handle)
                best[pid, shop] = min(best.get((pid, shop), found), found)
    got = repair.similar_links(spark.createDataFrame(products, "id string, domain string, producthandle string"),
                               spark.createDataFrame(links, "domain string, url string, producthandle string"))
    assert {(r.id, r.domain): (-r.similarity, r.url, r.producthandle) for r in got.collect()} == {k: (s, u, h) for k, (s, _, u, h) in best.items()}
    assert len(best) > 20


def test_reasons_name_the_first_step_that_lost_a_product(spark):
    ids = spark.createDataFrame([(i,) for i in "abcd"], "id string")
    catalog = spark.createDataFrame([("a", None, "s"), ("b", "mug", "s"), ("c", "cup", "t"), ("d", "cup", "s"), ("e", "x", "s")],
                                    "id string, producthandle string, domain string")
    candidates = spark.createDataFrame([("s", "https://s/mug", "mug")], "domain string, url string, producthandle string")
    got = repair.reasons_without_link(ids, catalog, candidates, spark.createDataFrame([("s",)], "domain string"))
    assert {r.id: r.reason for r in got.collect()} == {
        "a": "not_in_catalog", "b": "shop_not_flagged", "c": "sitemap_not_read", "d": "not_listed"}


@pytest.mark.parametrize("answer", [200, 404])
def test_only_links_that_answer_reach_the_mapping(spark, sf_dir, answer):
    # Made-up answers: links below a locale path are gone, the others give the status under test.
    def fetcher(url):
        return (404 if "en-us" in url else answer), None, None

    got = repairs.live_verified_refresh(spark, sf_dir, fetcher)
    new = [r.url for r in got.where("startdate = '2026-11-24'").collect()]
    assert not [url for url in new if "en-us" in url] and bool(new) == (answer == 200)
    assert got.count() >= jobs.best_link(spark, sf_dir).count()


def test_plain_text_keeps_everything_behind_the_first_comma(spark, tmp_path):
    # Made-up lines with all that an unquoted file can hold.
    folder = tmp_path / "startdate=2026-11-10" / "enddate=2026-11-17"
    folder.mkdir(parents=True)
    (folder / "part-0.txt").write_text('a,https://s/x,"y" \\ \nb,\\N\nc,\n', encoding="utf-8")
    got = sorted(tuple(r) for r in read_plain_text_mapping(spark, str(tmp_path)).collect())
    assert got == [("a", 'https://s/x,"y" \\ ', "2026-11-10", "2026-11-17"), ("b", None, "2026-11-10", "2026-11-17"), ("c", "", "2026-11-10", "2026-11-17")]
