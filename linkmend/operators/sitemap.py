"""Sitemap crawl over recorded documents: root index -> selected children -> page links.

Fetching is kept apart from interpreting: every function here takes a documents table
(``request_url, status, body``), whether recorded or freshly fetched.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkmend.functions.columns import CHILD_MARKERS, contains_any, last_segment, locale_rank
from linkmend.functions.sitemap_xml import locations, parse_body, root_kind
from linkmend.operators.joins import checked_broadcast, cut_lineage


def root_url(domain: str = "domain") -> F.Column:
    """``https://<domain>/sitemap.xml`` (no ``www.``)."""
    return F.concat(F.lit("https://"), F.col(domain), F.lit("/sitemap.xml"))


def parse_documents(docs: DataFrame, keep: tuple[str, ...] = (), only: str | None = None) -> DataFrame:
    """Parse each document once: ``request_url, status, kind, locs`` (the body is dropped).

    ``locs`` is empty for a document that is not well-formed, has another root than ``only`` (when
    given) or is not status 200, so exploding it drops such documents. Callers never filter on
    ``kind`` or ``locs``: the optimizer would push that filter below this projection and parse every
    body a second time.
    """
    parsed = docs.select(*keep, "request_url", "status", parse_body("body").alias("_parsed"), "body")
    kinded = parsed.select(*keep, "request_url", "status", root_kind("body", "_parsed").alias("kind"), "_parsed")
    usable = F.col("status") == 200
    if only is not None:
        usable = usable & (F.col("kind") == only)
    empty = F.array().cast("array<string>")
    return kinded.select(
        *keep,
        "request_url",
        "status",
        "kind",
        F.when(usable, locations("kind", "_parsed")).otherwise(empty).alias("locs"),
    )


def explode_locations(parsed: DataFrame, keys: list[str], pos: str, value: str) -> DataFrame:
    """One row per location with its 1-based position.

    The outer form, then dropping the empty-array rows, keeps the optimizer from inferring a
    ``size(locs) > 0`` filter that it would push below the parse (parsing every body twice).
    """
    return (
        parsed.select(*keys, F.posexplode_outer("locs").alias("_p", value))
        .where(F.col("_p").isNotNull())
        .select(*keys, (F.col("_p") + 1).cast("int").alias(pos), value)
    )


def index_locs(docs: DataFrame) -> DataFrame:
    """Ordered child locations of every recorded root sitemap (status 200, ``.../sitemap.xml``)."""
    roots = docs.where((F.col("status") == 200) & F.col("request_url").endswith("/sitemap.xml"))
    parsed = parse_documents(roots).withColumn(
        "domain", F.regexp_extract("request_url", r"^https://([^/]+)/", 1)
    )
    return explode_locations(parsed, ["domain"], "child_pos", "child_url")


def url_locs(docs: DataFrame) -> DataFrame:
    """Ordered page locations of every readable ``<urlset>`` document; image locations are left out."""
    parsed = parse_documents(docs.where(F.col("status") == 200), only="urlset")
    return explode_locations(parsed, ["request_url"], "loc_pos", "url")


def select_children(index: DataFrame, markers: tuple[str, ...] = CHILD_MARKERS) -> DataFrame:
    """Keep root entries that point to product or collection sitemaps (case-sensitive substrings)."""
    return index.where(contains_any("child_url", markers))


def needed_documents(docs: DataFrame, urls: DataFrame) -> DataFrame:
    """The documents whose ``request_url`` is in ``urls``, found without shuffling any body.

    The wanted URL set (one or a few per shop) is broadcast when its counted size allows;
    documents are filtered where they are read and only the needed ones are parsed.
    """
    wanted = checked_broadcast(urls.select("request_url").distinct())
    return docs.select("request_url", "status", "body").join(wanted, "request_url", "left_semi")


def domain_roots(domains: DataFrame, docs: DataFrame) -> DataFrame:
    """Root document of each shop: ``domain, request_url, status, kind, locs`` (NULLs when missing)."""
    wanted = domains.select("domain", root_url().alias("request_url"))
    return wanted.join(parse_documents(needed_documents(docs, wanted)), "request_url", "left")


@dataclass
class Crawl:
    """The sitemaps read for some shops; each document is parsed once and everything is derived from that.

    ``roots`` holds ``domain, request_url, status, kind, locs``, ``children`` the selected
    ``domain, child_pos, child_url`` and ``child_docs`` their ``request_url, status, kind, locs``.
    """

    roots: DataFrame
    children: DataFrame
    child_docs: DataFrame

    def links(self) -> DataFrame:
        return crawl_links(self.children, self.child_docs.where(F.col("kind") == "urlset"))


def read_crawl(
    domains: DataFrame,
    docs: DataFrame,
    markers: tuple[str, ...] = CHILD_MARKERS,
    store: Callable[[str, Callable[[], DataFrame]], DataFrame] | None = None,
) -> Crawl:
    """Read the root of each shop, then its selected children; only parsed locations are stored or shuffled.

    ``store(name, build)`` keeps a parsed result, by default as a checkpoint; a run passes its own steps.
    """
    store = store or (lambda name, build: cut_lineage(build()))
    roots = store("sitemap_roots", lambda: domain_roots(domains, docs))
    children = cut_lineage(select_children(explode_locations(roots, ["domain"], "child_pos", "child_url"), markers))
    needed = children.select(F.col("child_url").alias("request_url"))
    child_docs = store("sitemap_children", lambda: parse_documents(needed_documents(docs, needed)))
    return Crawl(roots, children, child_docs)


def crawl_links(children: DataFrame, parsed_children: DataFrame) -> DataFrame:
    """Links of the selected children: ``domain, child_pos, loc_pos, url``, repeats kept.

    A child that is missing, not status 200 or not a well-formed ``<urlset>`` has no locations and
    contributes nothing; the other children of the shop still count.
    """
    readable = parsed_children.select(F.col("request_url").alias("child_url"), "locs")
    return explode_locations(children.join(readable, "child_url"), ["domain", "child_pos"], "loc_pos", "url")


def sitemap_crawl(domains: DataFrame, docs: DataFrame, markers: tuple[str, ...] = CHILD_MARKERS) -> DataFrame:
    """Two-hop crawl, root then its product and collection children; no recursion, no dedup."""
    return read_crawl(domains, docs, markers).links()


def link_candidates(links: DataFrame) -> DataFrame:
    """``domain, url, producthandle``: the handle is the text after the URL's last '/', kept as is."""
    return links.select("domain", "url", last_segment("url").alias("producthandle"))


def _outcome(status: F.Column, kind: F.Column) -> F.Column:
    return (
        F.when(status.isNull(), F.lit("missing"))
        .when(status != 200, F.lit("http_error"))
        .when(kind.isNull(), F.lit("unparsable"))
        .otherwise(F.lit("ok"))
    )


def fetch_outcomes(crawl: Crawl) -> DataFrame:
    """Outcome of every document the crawl needs: roots of all shops, then their selected children.

    ``missing`` (no document), ``http_error`` (status not 200), ``unparsable`` (not well-formed XML
    with a ``sitemapindex`` or ``urlset`` root) or ``ok``; ``n_locs`` counts the locations read.
    """
    root_rows = crawl.roots.select(
        "domain",
        "request_url",
        F.lit("root").alias("kind"),
        _outcome(F.col("status"), F.col("kind")).alias("outcome"),
        "status",
        F.when(_outcome(F.col("status"), F.col("kind")) == "ok", F.size("locs")).otherwise(0).cast("long").alias("n_locs"),
    )
    wanted = crawl.children.select("domain", F.col("child_url").alias("request_url")).distinct()
    child_rows = wanted.join(crawl.child_docs, "request_url", "left").select(
        "domain",
        "request_url",
        F.lit("child").alias("kind"),
        _outcome(F.col("status"), F.col("kind")).alias("outcome"),
        "status",
        F.when(F.col("kind") == "urlset", F.size("locs")).otherwise(0).cast("long").alias("n_locs"),
    )
    return root_rows.unionByName(child_rows)


def link_inventory(domains: DataFrame, crawl: Crawl) -> DataFrame:
    """Per shop: selected children, children read, links and distinct links; zeros when none."""
    child_outcomes = fetch_outcomes(crawl).where(F.col("kind") == "child").select(
        "domain", F.col("request_url").alias("child_url"), "outcome"
    )
    per_child = crawl.children.join(child_outcomes, ["domain", "child_url"], "left").groupBy("domain").agg(
        F.count(F.lit(1)).alias("n_children"), F.count_if(F.col("outcome") == "ok").alias("n_children_read")
    )
    n_links = crawl.links().groupBy("domain").agg(
        F.count(F.lit(1)).alias("n_links"), F.count_distinct("url").alias("n_distinct_links")
    )
    zero = F.lit(0).cast("long")
    return (
        domains.join(per_child, "domain", "left")
        .join(n_links, "domain", "left")
        .select(
            "domain",
            F.coalesce("n_children", zero).alias("n_children"),
            F.coalesce("n_children_read", zero).alias("n_children_read"),
            F.coalesce("n_links", zero).alias("n_links"),
            F.coalesce("n_distinct_links", zero).alias("n_distinct_links"),
        )
    )


def duplicate_links(links: DataFrame) -> DataFrame:
    """Links a shop lists more than once, with the position of the first listing."""
    return (
        links.groupBy("domain", "url")
        .agg(
            F.count(F.lit(1)).alias("n_listed"),
            F.min(F.struct("child_pos", "loc_pos")).alias("_first"),
        )
        .where(F.col("n_listed") >= 2)
        .select(
            "domain",
            "url",
            "n_listed",
            F.col("_first.child_pos").alias("first_child_pos"),
            F.col("_first.loc_pos").alias("first_loc_pos"),
        )
    )


def locale_link_share(links: DataFrame) -> DataFrame:
    """Crawl rows per shop and locale rank of the link (repeats counted)."""
    return (
        links.groupBy("domain", locale_rank("url").alias("locale_rank"))
        .agg(F.count(F.lit(1)).alias("n_links"))
    )
