"""Jobs on single products against plain Python over the same rows."""

import re
from collections import Counter
from datetime import datetime

from linkmend.functions.columns import product_key
from linkmend.operators import catalog as cat
from linkmend.operators import health
from linkmend.plans import jobs
from linkmend.sources.tables import Inputs

DETAILS = "domain string, productid string, producthandle string, createdat string, ingested_at timestamp"


def _instant(text):
    """When a row was observed; None without a valid date."""
    for form in ("%Y-%m-%dT%H:%M:%S.%fZ", "%Y-%m-%d %H:%M:%S"):
        try:
            return datetime.strptime(text or "", form)
        except ValueError:
            pass
    day = re.match(r"\d{4}-\d{2}-\d{2}(?=[ T]|\Z)", text or "")
    try:
        return day and datetime.strptime(day[0], "%Y-%m-%d")
    except ValueError:
        return None


def _latest(rows):
    """The handle of each product's latest row; later arrival, then the smaller handle decide between equal times."""
    best = {}
    for r in sorted(rows, key=lambda r: r.producthandle or "", reverse=True):
        seen = _instant(r.createdat)
        if r.id is not None and r.producthandle is not None and seen:
            order = (seen, r.ingested_at or datetime.min)
            if r.id not in best or order >= best[r.id][0]:
                best[r.id] = (order, r.producthandle)
    return {k: handle for k, (_, handle) in best.items()}


def test_matches_by_latest_handle_are_those_of_all_handles_that_are_latest(spark, sf_dir):
    details = Inputs(spark, sf_dir).details
    latest = _latest(details.select(product_key().alias("id"), "producthandle", "createdat", "ingested_at").collect())
    found = jobs.Job(spark, sf_dir, "expected_matches").discovery()
    links = {}
    for c in found.candidates.collect():
        links.setdefault((c.domain, c.producthandle), []).append(c.url)
    expected = Counter((r.id, url) for r in found.catalog.collect() if r.producthandle is not None and latest.get(r.id) == r.producthandle
                       for url in links.get((r.domain, r.producthandle), []))
    assert expected and Counter(map(tuple, jobs.handle_match_by_latest_handle(spark, sf_dir).collect())) == expected


def test_join_gaps_name_the_side_and_likely_misspellings(spark):
    products = spark.createDataFrame([("s_1",), ("s_2",), ("s_2",), ("S_3 ",), ("s_4",), ("s_5\n",), ("s_5",)], "id string")
    crawled = [("s", "1"), ("s", "3"), ("s", "3"), ("s", "5"), ("s", "6"), (None, "7"), ("s", None)]
    details = spark.createDataFrame([(d, p, "h", "never", None) for d, p in crawled], DETAILS)
    assert sorted(map(tuple, cat.join_gaps(products, details).collect())) == [
        ("S_3 ", "product_details", 1, True), ("s_2", "product_details", 2, False), ("s_3", "shop_products", 2, True),
        ("s_4", "product_details", 1, False), ("s_5\n", "product_details", 1, True), ("s_6", "shop_products", 1, False)]


def test_working_url_is_the_smallest_stored_one_that_answers_else_the_mapped_link(spark):
    products = spark.createDataFrame(
        [("a", "s/2"), ("a", "s/1"), ("a", "s/0"), ("b", "s/http"), ("b", "s/http"), ("c", "s/0"), ("d", None), ("e", "s/0"), ("g", "s/busy")], "id string, url string")
    answers = {"https://www.s/0": 404, "http://www.s/0": 404, "https://www.s/1": 200, "https://www.s/2": 200,
               "https://www.s/http": None, "http://www.s/http": 301, "http://www.s/busy": 500}
    responses = spark.createDataFrame(list(answers.items()), "request_url string, status int")
    mapping = spark.createDataFrame([("a", "https://m/a"), ("c", "https://m/c"), ("e", None), ("f", "https://m/f")], "id string, url string")
    assert {tuple(r) for r in health.working_urls(products, responses, mapping).collect()} == {
        ("a", "https://www.s/1", "stored"), ("b", "http://www.s/http", "stored"), ("c", "https://m/c", "mapped"),
        ("d", None, "none"), ("e", None, "none"), ("g", "http://www.s/busy", "stored")}
