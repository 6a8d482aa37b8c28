"""Detection and discovery: sample stored URLs, judge them, vote per shop, harvest sitemap links."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmend.functions.columns import is_broken
from linkmend.operators.catalog import eligible_urls, product_catalog
from linkmend.operators.health import domain_vote, probe_urls, sample_per_domain
from linkmend.operators.joins import checked_broadcast, cut_lineage
from linkmend.operators.sitemap import (
    Crawl,
    explode_locations,
    link_candidates,
    parse_documents,
    read_crawl,
    root_url,
    select_children,
)
from linkmend.schemas import CATALOG
from linkmend.sources import http
from linkmend.sources.exchange import read_candidates, write_candidates
from linkmend.sources.storage import RunSteps, Versioned, publish_table

CATALOG_DDL = "id string, producthandle string, domain string"


@dataclass
class Discovery:
    catalog: DataFrame
    sample: DataFrame
    verdicts: DataFrame
    vote: DataFrame
    flagged: DataFrame
    children: DataFrame
    links: DataFrame
    candidates: DataFrame
    sample_empty: bool


@dataclass
class Fetchers:
    """Live fetchers; when absent, the recorded response tables answer instead."""

    probe: http.Fetcher | None = None
    documents: http.Fetcher | None = None


def rebuild_catalog(spark: SparkSession, steps: RunSteps, products: DataFrame, details: DataFrame) -> DataFrame:
    """Persist the catalog for this run and make it the ``product_catalog`` table."""
    catalog = steps.step("catalog", lambda: product_catalog(products, details))
    publish_table(spark, "product_catalog", steps.location("catalog"), CATALOG_DDL)
    return catalog.select(*CATALOG.fieldNames())


def recorded_documents(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Look up ``domain, request_url`` in the recorded documents; NULL status and body when missing.

    The wanted URLs go to the documents, so bodies stay where they are read; URLs without a document
    follow as rows without a body.
    """
    wanted = checked_broadcast(wanted.select("domain", "request_url"))
    found = docs.select("request_url", "status", "body").join(wanted, "request_url").select("domain", "request_url", "status", "body")
    missing = wanted.join(docs.select("request_url"), "request_url", "left_anti")
    return found.unionByName(missing, allowMissingColumns=True)


def _documents(docs: DataFrame | None, wanted: DataFrame, fetchers: Fetchers) -> DataFrame:
    if fetchers.documents is not None or docs is None:
        return http.fetch_documents(wanted, fetchers.documents)
    return recorded_documents(docs, http.one_per_url(wanted)).withColumn("error", F.lit(None).cast("string"))


@dataclass
class SitemapDocuments:
    """Persisted root and child sitemap documents of some shops, each URL once, and the children selected."""

    roots: DataFrame
    children: DataFrame
    child_docs: DataFrame

    def parsed(self) -> Crawl:
        """The crawl these documents make up."""
        return Crawl(parse_documents(self.roots, keep=("domain",)), self.children, cut_lineage(parse_documents(self.child_docs)))

    def by_shop(self) -> DataFrame:
        """``domain, request_url, kind, status, body, error`` for every document that a shop needs.

        A child that several shops list appears for each of them.
        """
        listed = checked_broadcast(self.children.select("domain", F.col("child_url").alias("request_url")).distinct())
        children = self.child_docs.drop("domain").join(listed, "request_url").withColumn("kind", F.lit("child"))
        roots = self.roots.withColumn("kind", F.lit("root"))
        return roots.select("domain", "request_url", "kind", "status", "body", "error").unionByName(children)


def fetch_sitemaps(steps: RunSteps, shops: DataFrame, docs: DataFrame | None, fetchers: Fetchers) -> SitemapDocuments:
    """Root sitemap of each shop, then its product and collection children, each persisted once."""
    root_docs = steps.step(
        "sitemap_roots",
        lambda: _documents(docs, shops.select("domain", root_url().alias("request_url")), fetchers),
    )
    roots = parse_documents(root_docs, keep=("domain",))
    children = cut_lineage(select_children(explode_locations(roots, ["domain"], "child_pos", "child_url")))
    child_docs = steps.step(
        "sitemap_children",
        lambda: _documents(docs, children.select("domain", F.col("child_url").alias("request_url")).distinct(), fetchers),
    )
    return SitemapDocuments(root_docs, children, child_docs)


def discover(
    spark: SparkSession,
    steps: RunSteps,
    products: DataFrame,
    details: DataFrame,
    responses: DataFrame | None,
    docs: DataFrame | None,
    candidates_store: Versioned,
    seed: int | str = 42,
    sample_size: int = 10,
    fetchers: Fetchers | None = None,
) -> Discovery:
    """Flag shops whose sampled links mostly failed and list every product link of their sitemaps.

    Every fetch result (probe verdicts, root and child sitemaps) is persisted as a run step before
    anything branches on it, so a restarted run reuses it instead of fetching again.
    """
    fetchers = fetchers or Fetchers()
    catalog = rebuild_catalog(spark, steps, products, details)
    sample = sample_per_domain(eligible_urls(products, catalog), k=sample_size, seed=seed)

    def verdicts_build() -> DataFrame:
        if fetchers.probe is not None or responses is None:
            probed = http.probe_live(sample, fetchers.probe)
            return probed.withColumn("is_broken", is_broken("https_status", "http_status"))
        return probe_urls(sample, responses)

    verdicts = steps.step("probe_verdicts", verdicts_build)
    vote = domain_vote(verdicts)
    flagged = vote.where("needs_fix").select("domain")

    if fetchers.documents is not None or docs is None:
        crawl = fetch_sitemaps(steps, flagged, docs, fetchers).parsed()
    else:
        crawl = read_crawl(flagged, docs, store=steps.step)
    links = steps.step("links", crawl.links)

    candidates = steps.step(
        "candidates_csv",
        lambda: link_candidates(links),
        writer=write_candidates,
        reader=read_candidates,
        store=candidates_store,
    )
    candidates_store.commit(steps.location("candidates_csv"))
    return Discovery(
        catalog=catalog,
        sample=sample,
        verdicts=verdicts,
        vote=vote,
        flagged=flagged,
        children=crawl.children,
        links=links,
        candidates=candidates,
        sample_empty=verdicts.isEmpty(),
    )
