"""Repair jobs beside the weekly run, each over the tables of one folder: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmend.operators import catalog as cat
from linkmend.operators import matching, repair, sitemap
from linkmend.operators.health import working_urls
from linkmend.operators.joins import cut_lineage
from linkmend.plans.jobs import RUN_DATE, Job
from linkmend.plans.refresh import publish_snapshot, refresh_and_publish
from linkmend.schemas import URL_MAPPING
from linkmend.sources import http
from linkmend.sources.mapping_store import read_plain_text_mapping


def _whole_crawl(job: Job) -> sitemap.Crawl:
    """The sitemaps of every catalog shop, flagged or not."""
    return sitemap.read_crawl(cat.distinct_domains(job.catalog()), job.inputs.docs)


def product_level_repair_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair every product whose own URLs no longer work, whatever its shop's other links do, and publish."""
    job = Job(spark, data_dir, "product_level_repair_run")
    i = job.inputs
    candidates = job.steps.step("candidates", lambda: sitemap.link_candidates(_whole_crawl(job).links()))
    return publish_snapshot(job.steps, job.mapping_store(), lambda: repair.product_level_refresh(
        i.products, i.responses, job.catalog(), candidates, i.mapping, RUN_DATE))


def unrepaired_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each stored product without a working link has none."""
    job = Job(spark, data_dir, "unrepaired_products")
    links = working_urls(job.inputs.products, job.inputs.responses, job.refreshed())
    lost = cut_lineage(links.where("source = 'none'").select("id"))
    crawl = _whole_crawl(job)
    listed = cut_lineage(crawl.links())
    read = repair.fully_read_shops(listed, sitemap.fetch_outcomes(crawl))
    return repair.reasons_without_link(lost, job.catalog(), sitemap.link_candidates(listed), read)


def fuzzy_match_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shop, how often the substring match finds one of the links that a product's handle names exactly."""
    job = Job(spark, data_dir, "fuzzy_match_precision")
    catalog = job.catalog()
    links = cut_lineage(sitemap.read_crawl(cat.distinct_domains(catalog), job.inputs.docs).links())
    candidates = job.steps.step("candidates", lambda: sitemap.link_candidates(links))
    matches = matching.fuzzy_first_match(matching.fuzzy_inputs(catalog, job.inputs.products), links)
    return repair.match_precision(matches, catalog, candidates)


def similar_handle_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product of a flagged shop without an exact link, the unclaimed link with the most similar handle."""
    job = Job(spark, data_dir, "similar_handle_links")
    d = job.discovery()
    unmatched = matching.unmatched_products(d.catalog, d.flagged, matching.matched_ids(d.catalog, d.candidates))
    products = d.catalog.where("producthandle is not null").join(unmatched.select("id", "domain"), ["id", "domain"], "left_semi")
    return repair.similar_links(products, matching.orphan_links(d.candidates, d.catalog))


def live_verified_refresh(spark: SparkSession, data_dir: str, fetcher: http.Fetcher | None = None) -> DataFrame:
    """Refresh the mapping with links that answer now: each product gets its best link among those that do.

    Every link that a catalog handle names is requested once. A product of which no new link answers keeps its
    previous one.
    """
    job = Job(spark, data_dir, "live_verified_refresh")
    d = job.discovery()
    named = cut_lineage(d.candidates.join(d.catalog.select("domain", "producthandle"), ["domain", "producthandle"], "left_semi"))
    answers = job.steps.step("link_answers", lambda: http.probe_links(named, fetcher))
    answering = answers.where(F.col("status").between(200, 399)).select("url")
    links = matching.handle_match(d.catalog, matching.best_candidates(named.join(answering, "url", "left_semi")))
    return refresh_and_publish(job.steps, job.mapping_store(), links, job.inputs.mapping, RUN_DATE)


def legacy_mapping_import(spark: SparkSession, text_folder: str, data_dir: str, job_name: str = "link_repair_run") -> DataFrame:
    """Publish the best row of each id in an unquoted text mapping as the mapping that ``job_name`` continues from.

    The weekly run over ``data_dir`` starts from it with ``continue_published=True``. The text files stay as they are.
    """
    store = Job(spark, data_dir, job_name).mapping_store()
    return store.publish(matching.best_link(read_plain_text_mapping(spark, text_folder))).select(*URL_MAPPING.fieldNames())
