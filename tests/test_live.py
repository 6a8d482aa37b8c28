"""Live fetch stages with an injected fetcher; no network is used."""

import ssl
import uuid

from linkmend.functions.columns import is_broken
from linkmend.sources import http


def fake_fetcher(url):
    # Made-up answers standing in for real servers.
    if "www.ok." in url:
        return (200, "fine", None)
    if url.startswith("https://www.moved."):
        return (404, None, None)
    if url.startswith("http://www.moved."):
        return (200, "fine", None)
    if url.endswith("/sitemap.xml"):
        return (200, "<urlset><url><loc>https://x/products/a</loc></url></urlset>", None)
    return (None, None, "ConnectionError: made up")


def test_probe_live_retries_over_http_only_after_a_failure(spark):
    sample = spark.createDataFrame([("ok.example/p", "ok"), ("moved.example/p", "moved"), ("dead.example/p", "dead")],
                                   "url string, domain string")
    probed = http.probe_live(sample, fake_fetcher).withColumn("is_broken", is_broken("https_status", "http_status"))
    got = {r.domain: (r.https_status, r.http_status, r.is_broken) for r in probed.collect()}
    assert got == {"ok": (200, None, False), "moved": (404, 200, False), "dead": (None, None, True)}


def test_requests_share_the_trusted_certificates(monkeypatch):
    loaded, load = [], ssl.create_default_context
    monkeypatch.setattr(ssl, "create_default_context", lambda *args, **kwargs: loaded.append(1) or load(*args, **kwargs))
    http._opener.cache_clear()
    # Hosts under .invalid never exist, so every request fails.
    answers = [http.url_fetcher()(f"{scheme}://shop{i}.invalid/") for i in range(5) for scheme in ("https", "http")]
    assert len(loaded) == 1 and all(a[:2] == (None, None) and a[2] for a in answers)


def test_fetch_documents_keeps_status_body_and_error(spark):
    urls = spark.createDataFrame([("s", "https://s/sitemap.xml"), ("t", "https://t/other.xml")], "domain string, request_url string")
    got = {r.domain: (r.status, r.body is not None, r.error) for r in http.fetch_documents(urls, fake_fetcher).collect()}
    assert got == {"s": (200, True, None), "t": (None, False, "ConnectionError: made up")}


def test_a_task_holds_few_bodies_and_fetches_a_shared_url_once(spark, tmp_path):
    def large_documents(url):
        # Made-up bodies of 3 MB; each request leaves a file that tells how many answers were out at that time.
        (tmp_path / f"asked-{url.rsplit('/', 1)[-1]}-{uuid.uuid4().hex}").touch()
        return 200, "x" * 3_000_000, None

    urls = [("a", f"https://a/{i}") for i in range(40)] + [("b", "https://a/7")]
    df = spark.createDataFrame(urls, "domain string, request_url string")
    got = http.fetch_documents(df, large_documents, tasks=1).selectExpr("domain", "request_url", "length(body) n").collect()
    assert sorted((r.domain, r.request_url, r.n) for r in got) == sorted(("a", url, 3_000_000) for _, url in urls[:40])
    assert len(list(tmp_path.iterdir())) == 40


def test_requests_wait_until_answers_are_taken():
    asked = []
    rows = http.answered(((i, "row") for i in range(100)), lambda i: (asked.append(i), "x" * 10)[1:], at_once=3)
    for taken, (row, answer) in enumerate(rows, 1):
        assert (row, answer) == ((taken - 1, "row"), ("x" * 10,))
        assert len(asked) <= taken + 3
    sizes = [len(p) for p in http.portions(((i, "x" * 10, None) for i in range(7)), most_rows=5, most_text=30)]
    assert sizes == [3, 3, 1]
    assert [len(p) for p in http.portions(((i, None) for i in range(7)), most_rows=5, most_text=30)] == [5, 2]


def test_a_child_that_two_shops_list_is_kept_for_both(spark):
    from linkmend.plans.discovery import Fetchers, fetch_sitemaps
    from linkmend.sources.storage import Workspace, storage_root

    def documents(url):
        # Made-up sitemaps: both shops list the same child on a third host.
        if url.endswith("/sitemap.xml"):
            return 200, "<sitemapindex><sitemap><loc>https://cdn/sitemap_products_1.xml</loc></sitemap></sitemapindex>", None
        return 200, "<urlset><url><loc>https://cdn/products/mug</loc></url></urlset>", None

    steps = Workspace(spark, f"{storage_root(spark)}/test-shared-{uuid.uuid4().hex}").run(None)
    fetched = fetch_sitemaps(steps, spark.createDataFrame([("s",), ("t",)], "domain string"), None, Fetchers(documents=documents))
    assert fetched.child_docs.count() == 1
    assert sorted((r.domain, r.kind) for r in fetched.by_shop().collect()) == [("s", "child"), ("s", "root"), ("t", "child"), ("t", "root")]
    assert sorted((r.domain, r.url) for r in fetched.parsed().links().collect()) == [(d, "https://cdn/products/mug") for d in "st"]


def test_live_jobs_run_over_the_tables_with_a_fake_fetcher(spark, sf_dir):
    from linkmend.plans import jobs

    probes = jobs.live_url_probe(spark, sf_dir, fetcher=fake_fetcher)
    assert probes.count() == jobs.sample_per_domain(spark, sf_dir).count()
    assert probes.where("is_broken IS NULL").count() == 0
    docs = jobs.live_sitemap_fetch(spark, sf_dir, fetcher=fake_fetcher)
    flagged = jobs.domain_vote(spark, sf_dir).where("needs_fix").count()
    assert docs.where("kind = 'root'").count() == flagged


def test_a_live_run_publishes_links_found_by_its_own_fetches(spark, sf_dir):
    from linkmend.plans import jobs
    from linkmend.plans.discovery import Fetchers
    from linkmend.sources.tables import Inputs

    product = jobs.product_catalog(spark, sf_dir).where("producthandle > ''").orderBy("id").first()
    shop, link = product.domain, f"https://{product.domain}/en-us/products/{product.producthandle}"

    def documents(url):
        # Made-up sitemaps: one shop has a child that lists one link, the others have none.
        if url == f"https://{shop}/sitemap.xml":
            return 200, f"<sitemapindex><sitemap><loc>https://{shop}/sitemap_products_1.xml</loc></sitemap></sitemapindex>", None
        if url == f"https://{shop}/sitemap_products_1.xml":
            return 200, f"<urlset><url><loc>{link}</loc></url></urlset>", None
        return 404, None, None

    got = jobs.live_link_repair_run(spark, sf_dir, Fetchers(lambda url: (404, None, None), documents))
    new = {(r.id, r.url) for r in got.where("enddate = '2026-12-01' AND startdate = '2026-11-24'").collect()}
    assert (product.id, link) in new
    assert {r.id for r in Inputs(spark, sf_dir).mapping.collect()} <= {r.id for r in got.collect()}
