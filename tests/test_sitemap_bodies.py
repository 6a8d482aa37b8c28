"""Sitemap bodies as shops really write them, made up for these tests."""

import pytest

from linkmend.operators import sitemap

URLS = "<urlset><url><loc>https://a.example/products/x</loc></url></urlset>"


@pytest.mark.parametrize("body, found", [
    (f'<?xml version="1.0"?>\n<?xml-stylesheet type="text/xsl" href="s.xsl"?>\n{URLS}', 1),
    ("﻿" + URLS, 1),
    (f"<!DOCTYPE urlset [<!ELEMENT urlset ANY>]>\n{URLS}", 1),
    (f"<!-- {'long comment - ' * 7000} -->{URLS}", 1),
    ("<!-- a -->" * 5000 + URLS + "\n<!-- end -->\n", 1),
    (URLS + "<broken text after the root", 0),
    (URLS + " more", 0),
    (URLS.replace("</loc>", "</loc><loc>https://a.example/products/y</loc>"), 2),
    ("<urlset/>", 0),
    ("<html><body>Not found</body></html>", 0),
    (URLS[:40], 0),
    ("", 0),
])
def test_page_locations(spark, body, found):
    docs = spark.createDataFrame([("https://a.example/s.xml", 200, body)], "request_url string, status int, body string")
    assert [r["url"][-1] for r in sitemap.url_locs(docs).orderBy("loc_pos").collect()] == ["x", "y"][:found]


def test_a_body_with_two_roots_or_a_stray_end_tag_gives_no_rows(spark):
    # Made-up bodies, most of them damaged on purpose.
    page = "<urlset><url><loc>https://s/a</loc></url></urlset>"
    bodies = {
        "two": page + page, "spaced": page + "\n <!-- x --> " + page, "stray": page + "</urlset>", "empty first": "<urlset/>" + page,
        "other last": page + "<sitemapindex></sitemapindex>", "prefixed": page + page.replace("urlset", "s:urlset"),
        "one": page, "quoted": page.replace("<loc>", "<note><![CDATA[</urlset>]]></note><loc>"), "commented": page + "<!-- </urlset> -->",
    }
    docs = spark.createDataFrame([(name, 200, body) for name, body in bodies.items()], "request_url string, status int, body string")
    assert sorted(r.request_url for r in sitemap.url_locs(docs).collect()) == ["commented", "one", "quoted"]
