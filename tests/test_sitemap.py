"""Sitemap parsing and the two-hop crawl on hand-written documents."""

from linkmend.operators import sitemap
from linkmend.schemas import SITEMAP_DOCS

# Made-up sitemap documents for the tests.
INDEX = """<?xml version="1.0" encoding="UTF-8"?>
<sitemapindex xmlns="http://x.example/0.9">
  <sitemap><loc>https://s.example/sitemap_products_1.xml?from=1&amp;to=9</loc></sitemap>
  <sitemap><loc>https://s.example/sitemap_pages_1.xml</loc></sitemap>
  <sitemap><loc>https://s.example/sitemap-products.xml</loc></sitemap>
  <sitemap><loc>https://s.example/sitemap_collections_1.xml</loc></sitemap>
  <sitemap><loc>https://s.example/sitemap_products_2.xml</loc></sitemap>
</sitemapindex>"""
DIRTY = """<?xml version="1.0" encoding="UTF-8"?>
<urlset xmlns="http://x.example/0.9" xmlns:image="http://x.example/image">
  <url><loc>
     https://s.example/products/padded\t</loc>
    <image:image><image:loc>https://cdn.example/padded.jpg</image:loc></image:image></url>
  <url><loc><![CDATA[https://s.example/products/cdata]]></loc></url>
  <url><loc>https://s.example/products/a?x=1&amp;y=2</loc></url>
</urlset>"""
THIRD = """<urlset><url><loc>https://s.example/collections/c/products/z</loc></url></urlset>"""
TRUNCATED = """<?xml version="1.0"?><urlset><url><loc>https://s.example/products/t</loc></url><url><loc>https://s.exa"""
HTML = "<!DOCTYPE html><html><body><h1>500</h1></body></html>"
FLAT_ROOT = """<urlset><url><loc>https://f.example/products/p1</loc></url></urlset>"""


def docs(spark, rows):
    return spark.createDataFrame([(u, s, b, None) for u, s, b in rows], SITEMAP_DOCS)


def test_url_locs_decode_trim_and_skip_images(spark):
    d = docs(spark, [("https://s.example/sitemap_products_1.xml?from=1&to=9", 200, DIRTY)])
    got = [(r.loc_pos, r.url) for r in sitemap.url_locs(d).orderBy("loc_pos").collect()]
    assert got == [
        (1, "https://s.example/products/padded"),
        (2, "https://s.example/products/cdata"),
        (3, "https://s.example/products/a?x=1&y=2"),
    ]


def test_unreadable_documents_give_no_rows(spark):
    d = docs(spark, [
        ("https://s.example/a.xml", 200, TRUNCATED),
        ("https://s.example/b.xml", 200, HTML),
        ("https://s.example/c.xml", 200, '<urlset xmlns="http://x.example"/>'),
        ("https://s.example/d.xml", 200, ""),
    ])
    assert sitemap.url_locs(d).count() == 0


def test_child_filter_and_flat_root(spark):
    d = docs(spark, [("https://s.example/sitemap.xml", 200, INDEX), ("https://f.example/sitemap.xml", 200, FLAT_ROOT)])
    index = sitemap.index_locs(d)
    assert index.where("domain = 'f.example'").count() == 1
    kept = [r.child_url for r in sitemap.select_children(index).orderBy("child_pos").collect()]
    assert kept == [
        "https://s.example/sitemap_products_1.xml?from=1&to=9",
        "https://s.example/sitemap_collections_1.xml",
        "https://s.example/sitemap_products_2.xml",
    ]


def test_failed_child_loses_only_its_own_links(spark):
    d = docs(spark, [
        ("https://s.example/sitemap.xml", 200, INDEX),
        ("https://s.example/sitemap_products_1.xml?from=1&to=9", 200, DIRTY),
        ("https://s.example/sitemap_collections_1.xml", 500, HTML),
        ("https://s.example/sitemap_products_2.xml", 200, THIRD),
    ])
    domains = spark.createDataFrame([("s.example",), ("nosite.example",)], "domain string")
    links = sitemap.sitemap_crawl(domains, d).orderBy("child_pos", "loc_pos").collect()
    assert [(r.child_pos, r.loc_pos) for r in links] == [(1, 1), (1, 2), (1, 3), (5, 1)]
    outcomes = {(r.request_url, r.kind): (r.outcome, r.n_locs) for r in sitemap.fetch_outcomes(sitemap.read_crawl(domains, d)).collect()}
    assert outcomes[("https://s.example/sitemap_collections_1.xml", "child")] == ("http_error", 0)
    assert outcomes[("https://s.example/sitemap_products_2.xml", "child")] == ("ok", 1)
    assert outcomes[("https://s.example/sitemap.xml", "root")] == ("ok", 5)
    assert outcomes[("https://nosite.example/sitemap.xml", "root")] == ("missing", 0)


def test_candidate_handles_are_the_last_segment(spark):
    links = spark.createDataFrame(
        [("s", "https://s/products/a"), ("s", "https://s/products/a/"), ("s", "https://s/products/a?v=1")],
        "domain string, url string",
    )
    assert [r.producthandle for r in sitemap.link_candidates(links).collect()] == ["a", "", "a?v=1"]
