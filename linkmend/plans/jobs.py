"""Jobs over one data folder holding the five input tables, one function per query.

Each function takes ``(spark, data_dir)``, reads the tables it needs with their fixed schemas,
writes its side outputs under the session's shared storage (``spark.checkpoint.dir``) and returns
the result DataFrame without collecting it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmend import __version__

from linkmend.functions.columns import HTTP_PREFIX, HTTPS_PREFIX, is_broken
from linkmend.functions.columns import locale_rank as locale_rank_of
from linkmend.operators import catalog as cat
from linkmend.operators import graph, health, matching, monitoring, quality, sitemap
from linkmend.operators.joins import cut_lineage
from linkmend.plans.discovery import Discovery, Fetchers, discover, fetch_sitemaps, rebuild_catalog, recorded_documents
from linkmend.plans.refresh import refresh_and_publish, snapshot_changes, weekly_backfill, weekly_snapshots
from linkmend.schemas import URL_MAPPING
from linkmend.sources import http
from linkmend.sources.exchange import append_matches, read_candidates, read_matches, write_candidates
from linkmend.sources.mapping_store import (
    PARTITIONS, MappingStore, publish_text_table, register_partitioned_folder, replace_rows,
)
from linkmend.sources.storage import RunSteps, Workspace, publish_table, write_partitioned
from linkmend.sources.tables import CatalogTables, Inputs, Source, input_fingerprint, read_table

# Run date of the recorded fetches, and the seed of the URL sample.
RUN_DATE = "2026-12-01"
NEXT_RUN_DATE = "2026-12-08"
SEED = 42
# Run dates replayed by the weekly backfill, oldest first.
BACKFILL_DATES = ("2026-11-10", "2026-11-17", "2026-11-24", "2026-12-01")


class Job:
    """Inputs, workspace and run steps of one job over one data folder or the tables of a catalog."""

    def __init__(self, spark: SparkSession, source: Source, name: str, run_id: str | None = None):
        self.spark = spark
        self.inputs = Inputs(spark, source)
        self.workspace = Workspace.for_job(spark, name, source)
        self.steps: RunSteps = self.workspace.run(run_id)

    def catalog(self) -> DataFrame:
        return rebuild_catalog(self.spark, self.steps, self.inputs.products, self.inputs.details)

    def discovery(self, seed: int = SEED, fetchers: Fetchers | None = None) -> Discovery:
        i = self.inputs
        return discover(
            self.spark, self.steps, i.products, i.details, i.responses, i.docs,
            self.workspace.versioned("candidates"), seed=seed, fetchers=fetchers,
        )

    def mapping_store(self) -> MappingStore:
        return MappingStore(self.spark, self.workspace.path("mapping"))

    def refreshed(self, found: Discovery | None = None) -> DataFrame:
        """The refreshed mapping as a stored result of this job, without publishing it."""
        d = found or self.discovery()
        return self.steps.step(
            "refreshed", lambda: matching.refresh_mapping(d.catalog, d.candidates, self.inputs.mapping, RUN_DATE))

    def publish(self, found: Discovery, previous: DataFrame, as_of: str = RUN_DATE) -> DataFrame:
        """The refreshed mapping, published as the new snapshot of the mapping table."""
        new_links = matching.handle_match(found.catalog, matching.best_candidates(found.candidates))
        return refresh_and_publish(self.steps, self.mapping_store(), new_links, previous, as_of)


# Catalog and crawl history

def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return Job(spark, data_dir, "product_catalog").catalog()


def distinct_handles(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.distinct_handles(Inputs(spark, data_dir).details)


def distinct_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return cat.distinct_domains(cat.product_catalog(i.products, i.details))


def eligible_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return cat.eligible_urls(i.products, cat.product_catalog(i.products, i.details))


def handle_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.handle_lists(Inputs(spark, data_dir).details)


def recent_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.recent_details(Inputs(spark, data_dir).details, RUN_DATE)


# Link health

def _sample(i: Inputs) -> DataFrame:
    catalog = cat.product_catalog(i.products, i.details)
    return health.sample_per_domain(cat.eligible_urls(i.products, catalog), seed=SEED)


def sample_per_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sample(Inputs(spark, data_dir))


def probe_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return health.probe_urls(_sample(i), i.responses)


def _persisted_verdicts(job: Job) -> DataFrame:
    i = job.inputs
    return job.steps.step("probe_verdicts", lambda: health.probe_urls(_sample(i), i.responses))


def domain_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.domain_vote(_persisted_verdicts(Job(spark, data_dir, "domain_vote")))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return health.url_verdicts(i.products, i.responses)


def full_domain_broken_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return health.full_domain_broken_rate(health.url_verdicts(i.products, i.responses))


def sample_vote_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir, "sample_vote_agreement")
    i = job.inputs
    vote = health.domain_vote(_persisted_verdicts(job))
    rate = health.full_domain_broken_rate(health.url_verdicts(i.products, i.responses))
    return health.sample_vote_agreement(vote, rate)


def probe_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return health.probe_status_breakdown(health.url_verdicts(i.products, i.responses))


def unanswered_probe_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return health.unanswered_probe_urls(health.url_verdicts(i.products, i.responses, keep_rows=True))


# Sitemaps

def _catalog_domains(i: Inputs) -> DataFrame:
    return cat.distinct_domains(cat.product_catalog(i.products, i.details))


def sitemap_index_locs(spark: SparkSession, data_dir: str) -> DataFrame:
    return sitemap.index_locs(Inputs(spark, data_dir).docs)


def sitemap_child_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return sitemap.select_children(sitemap.index_locs(Inputs(spark, data_dir).docs))


def sitemap_url_locs(spark: SparkSession, data_dir: str) -> DataFrame:
    return sitemap.url_locs(Inputs(spark, data_dir).docs)


def fetch_sitemap_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir, "fetch_sitemap_documents")
    roots = _catalog_domains(job.inputs).select("domain", sitemap.root_url().alias("request_url"))
    return job.steps.step("root_documents", lambda: recorded_documents(job.inputs.docs, roots))


def sitemap_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir, "sitemap_crawl")
    i = job.inputs
    crawl = sitemap.read_crawl(_catalog_domains(i), i.docs)
    # Every needed document that could not be read is reported in its own table.
    job.steps.step("failed_documents", lambda: sitemap.fetch_outcomes(crawl).where(F.col("outcome") != "ok"))
    return crawl.links()


def link_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return sitemap.link_candidates(sitemap.sitemap_crawl(_catalog_domains(i), i.docs))


def sitemap_fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return sitemap.fetch_outcomes(sitemap.read_crawl(_catalog_domains(i), i.docs))


def sitemap_link_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    domains = cut_lineage(_catalog_domains(i))
    return sitemap.link_inventory(domains, sitemap.read_crawl(domains, i.docs))


def duplicate_sitemap_links(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return sitemap.duplicate_links(sitemap.sitemap_crawl(_catalog_domains(i), i.docs))


def locale_link_share(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return sitemap.locale_link_share(sitemap.sitemap_crawl(_catalog_domains(i), i.docs))


# Detection, matching and the mapping

def detect_and_discover(spark: SparkSession, data_dir: str) -> DataFrame:
    return Job(spark, data_dir, "detect_and_discover").discovery().candidates


def handle_match(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Job(spark, data_dir, "handle_match").discovery()
    return matching.handle_match(d.catalog, d.candidates)


def carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir, "carry_forward")
    d = job.discovery()
    return matching.carry_forward(job.inputs.mapping, matching.matched_ids(d.catalog, d.candidates))


def unseen_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir, "unseen_matches")
    d = job.discovery()
    return matching.unseen_matches(matching.handle_match(d.catalog, d.candidates), job.inputs.mapping)


def stage_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir, "stage_upsert")
    d = job.discovery()
    staged = job.steps.step(
        "staged",
        lambda: matching.stage_upsert(matching.handle_match(d.catalog, d.candidates), job.inputs.mapping, RUN_DATE),
    )
    return publish_table(spark, "staged_mapping", job.steps.location("staged"),
                         "id string, url string, startdate string, enddate string")


def best_link(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.best_link(Inputs(spark, data_dir).mapping)


def refresh_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: the refreshed mapping, published as a new snapshot and read back from the table."""
    job = Job(spark, data_dir, "refresh_mapping")
    return job.publish(job.discovery(), job.inputs.mapping)


def append_new_mappings(spark: SparkSession, data_dir: str, as_of: str = RUN_DATE, table: str | None = None) -> DataFrame:
    """Append links of products and URLs that the mapping table lacks, and return the appended rows.

    ``table`` names a mapping table of this job, which starts as the given mapping; later run dates see the
    rows that earlier ones appended. By default each state of the input files has its own. A run started
    again returns the same rows and appends only what is not there yet.
    """
    table = table or input_fingerprint(spark, data_dir)
    job = Job(spark, data_dir, "append_new_mappings", f"{table}-{as_of}")
    tables = job.workspace.run(table)
    tables.step("mapping_table", lambda: job.inputs.mapping.select(*URL_MAPPING.fieldNames()),
                writer=lambda df, path: write_partitioned(df, path, PARTITIONS))
    path = tables.location("mapping_table")
    held = job.mapping_store().read(path)

    def new_rows() -> DataFrame:
        d = job.discovery()
        return matching.append_new_mappings(d.catalog, d.candidates, held, as_of)

    rows = job.steps.step("new_rows", new_rows)
    absent = rows.join(held.select("id", "url"), ["id", "url"], "left_anti")
    write_partitioned(absent.select(*URL_MAPPING.fieldNames()), path, PARTITIONS, mode="append")
    register_partitioned_folder(spark, "appended_mapping", path)
    return rows


def recent_handles_report(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir, "recent_handles_report")
    d = job.discovery()
    return cat.recent_handles_report(job.inputs.products, job.inputs.details, d.candidates, RUN_DATE)


def fuzzy_link_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir, "fuzzy_link_repair")
    d = job.discovery()
    flagged_catalog = d.catalog.join(d.flagged, "domain", "left_semi")
    inputs = matching.fuzzy_inputs(flagged_catalog, job.inputs.products)
    matches = matching.fuzzy_first_match(inputs, d.links).select("id", F.col("matched_url").alias("url"))
    out = job.workspace.versioned("fuzzy_matches").new_path()
    append_matches(matches, out)
    return read_matches(spark, out)


def fuzzy_first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    catalog = cut_lineage(cat.product_catalog(i.products, i.details))
    links = sitemap.sitemap_crawl(cat.distinct_domains(catalog), i.docs)
    return matching.fuzzy_first_match(matching.fuzzy_inputs(catalog, i.products), links)


def ambiguous_handle_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Job(spark, data_dir, "ambiguous_handle_matches").discovery()
    return matching.ambiguous_matches(matching.handle_match(d.catalog, d.candidates))


def unmatched_catalog_products(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Job(spark, data_dir, "unmatched_catalog_products").discovery()
    return matching.unmatched_products(d.catalog, d.flagged, matching.matched_ids(d.catalog, d.candidates))


def orphan_sitemap_links(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Job(spark, data_dir, "orphan_sitemap_links").discovery()
    return matching.orphan_links(d.candidates, d.catalog)


def mapping_url_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.url_conflicts(Job(spark, data_dir, "mapping_url_conflicts").refreshed())


def mapping_coverage_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir, "mapping_coverage_by_domain")
    mapping = job.refreshed()
    return matching.coverage_by_domain(job.catalog(), mapping, RUN_DATE)


def mapping_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir, "mapping_changes")
    return matching.mapping_changes(matching.best_link(job.inputs.mapping), job.refreshed())


def mapping_history_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.mapping_history(Inputs(spark, data_dir).mapping)


def product_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir, "product_identity_clusters")
    d = job.discovery()
    return graph.clusters_by_handle(d.catalog, d.candidates, job.inputs.mapping)


# Sinks

def candidates_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir, "candidates_csv_roundtrip")
    d = job.discovery()
    store = job.workspace.versioned("candidates_export")
    path = store.new_path()
    write_candidates(sitemap.link_candidates(d.links), path)
    store.commit(path)
    return read_candidates(spark, store.current())


def fuzzy_matches_csv_append(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir, "fuzzy_matches_csv_append")
    rows = job.steps.step("fuzzy_rows", lambda: fuzzy_link_repair(spark, data_dir))
    out = job.workspace.versioned("fuzzy_append").new_path()
    append_matches(rows, out)
    append_matches(rows, out)
    return read_matches(spark, out)


def publish_mapping_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir, "publish_mapping_snapshot")
    job.publish(job.discovery(), job.inputs.mapping)
    return spark.table(job.mapping_store().name)


def recover_mapping_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir, "recover_mapping_partitions")
    store = job.workspace.versioned("partition_folders")
    path = store.new_path()
    write_partitioned(job.inputs.mapping, path, PARTITIONS)
    store.commit(path)
    register_partitioned_folder(spark, "recovered_mapping", path)
    spark.catalog.refreshTable("recovered_mapping")
    return spark.table("recovered_mapping").select(*URL_MAPPING.fieldNames())


# Validation and ingest

def shop_products_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.shop_products_validation(Inputs(spark, data_dir).products)


def _ingest(job: Job) -> tuple[DataFrame, DataFrame]:
    """Validate the crawl rows of this run; append valid rows and rejected rows to their tables.

    The run's split is persisted first; the appends then copy it into the observations table
    (partitioned by creation date) and the quarantine table, once per run.
    """
    valid, quarantined = quality.split_details(job.inputs.details)
    q = job.steps.step("quarantine", lambda: quarantined)
    v = job.steps.step("observations", lambda: valid)
    if not job.steps.done("appended"):
        write_partitioned(v, job.workspace.path("observations_table"), ("created_date",), mode="append")
        q.write.mode("append").parquet(job.workspace.path("quarantine_table"))
        job.steps.step("appended", lambda: q.limit(0))
    return v, q


def crawl_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(Job(spark, data_dir, "crawl_row_quarantine", input_fingerprint(spark, data_dir)))[1]


def ingest_product_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid crawl rows, appended to their table once for each state of the input files."""
    return _ingest(Job(spark, data_dir, "ingest_product_details", input_fingerprint(spark, data_dir)))[0]


def crawl_rows_with_mapped_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid crawl row with the link that the mapping held for its product on that day."""
    i = Inputs(spark, data_dir)
    rows = quality.split_details(i.details)[0].select("id", "producthandle", "created_date", "ingested_at")
    return matching.links_known_at(rows, i.mapping)


def dedup_product_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dedup_details(Inputs(spark, data_dir).details)


# Monitoring

def daily_crawl_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.daily_crawl_volume(Inputs(spark, data_dir).details)


def handle_rename_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.handle_rename_history(Inputs(spark, data_dir).details)


def latest_handle_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.latest_handle_per_product(Inputs(spark, data_dir).details)


def duplicate_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.duplicate_product_ids(Inputs(spark, data_dir).products)


def catalog_handle_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return monitoring.catalog_handle_conflicts(cat.product_catalog(i.products, i.details))


def approx_distinct_urls_per_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.approx_distinct_urls(Inputs(spark, data_dir).products)


def approx_daily_active_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.approx_daily_active_products(Inputs(spark, data_dir).details)


def approx_links_per_shop_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.approx_quantiles(sitemap_link_inventory(spark, data_dir), "n_links")


def approx_frequent_handles(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.frequent_items(Inputs(spark, data_dir).details, "producthandle")


# Whole runs

def link_repair_run(spark: SparkSession, data_dir: str, run_id: str | None = None,
                    job_name: str = "link_repair_run", as_of: str = RUN_DATE, seed: int = SEED,
                    fetchers: Fetchers | None = None, continue_published: bool = False) -> DataFrame:
    """Weekly run: detect, discover, refresh and publish; nothing is published for an empty sample.

    ``as_of`` is the run date and ``seed`` draws the URL sample. With ``fetchers`` the URLs are probed and
    the sitemaps downloaded within the run, otherwise recorded answers are used. The previous mapping is
    the given table, or the last one that this job published if ``continue_published`` is set.
    """
    job = Job(spark, data_dir, job_name, run_id)
    d = job.discovery(seed, fetchers)
    if d.sample_empty:
        return spark.createDataFrame([], URL_MAPPING)
    given = job.inputs.mapping
    return job.publish(d, job.mapping_store().previous_or(given) if continue_published else given, as_of)


def catalog_table_repair_run(spark: SparkSession, tables: CatalogTables, as_of: str = RUN_DATE, seed: int = SEED) -> DataFrame:
    """The weekly run on tables of the session's catalog; the mapping table that it reads gets the refreshed rows.

    A mapping table that doesn't exist counts as empty and is created. After an empty sample it stays as it was,
    and no rows are returned.
    """
    job = Job(spark, tables, "catalog_table_repair_run")
    d = job.discovery(seed)
    if d.sample_empty:
        return spark.createDataFrame([], URL_MAPPING)
    refreshed = job.steps.step(
        "refreshed", lambda: matching.refresh_mapping(d.catalog, d.candidates, job.inputs.mapping, as_of))
    replace_rows(spark, tables.url_mapping, refreshed, job.workspace.versioned("mapping_table").new_path())
    return read_table(spark, tables, "url_mapping")


def next_weekly_repair_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two successive weekly runs: the second starts from the mapping that the first one published."""
    link_repair_run(spark, data_dir, job_name="next_weekly_repair_run")
    return link_repair_run(spark, data_dir, job_name="next_weekly_repair_run", as_of=NEXT_RUN_DATE, seed=SEED + 1,
                           continue_published=True)


def resume_link_repair_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly run under a stable run id: a restart reuses every step a stopped attempt finished.

    The id names the run date, seed, library version and a fingerprint of the input files, so a
    restart of the same run resumes, while new inputs or a new release start a fresh run.
    """
    run_id = f"{RUN_DATE}-seed{SEED}-v{__version__}-{input_fingerprint(spark, data_dir)}"
    return link_repair_run(spark, data_dir, run_id=run_id, job_name="resume_link_repair_run")


def weekly_mapping_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the weekly refreshes in order; the flagged shops and links come from the recorded fetches."""
    job = Job(spark, data_dir, "weekly_mapping_backfill")
    d = job.discovery()
    run = job.steps.root.rsplit("/", 1)[-1]
    weeks = [job.workspace.run(f"{run}-{as_of}") for as_of in BACKFILL_DATES]
    return weekly_backfill(
        weeks, job.mapping_store(), job.inputs.products, job.inputs.details, d.candidates,
        job.inputs.mapping, list(BACKFILL_DATES),
    )


def mapped_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each link of the refreshed mapping still stands in its shop's current sitemaps."""
    job = Job(spark, data_dir, "mapped_link_audit")
    d = job.discovery()
    crawl = sitemap.read_crawl(cat.distinct_domains(d.catalog), job.inputs.docs)
    return matching.audit_links(job.refreshed(d), crawl.links(), sitemap.fetch_outcomes(crawl))


# Live network stages

def live_link_repair_run(spark: SparkSession, data_dir: str, fetchers: Fetchers | None = None) -> DataFrame:
    """The weekly run against the shops themselves: URLs are probed and sitemaps downloaded within the run."""
    live = fetchers or Fetchers(http.url_fetcher(with_body=False), http.url_fetcher())
    return link_repair_run(spark, data_dir, job_name="live_link_repair_run", fetchers=live)


def live_url_probe(spark: SparkSession, data_dir: str, fetcher: http.Fetcher | None = None) -> DataFrame:
    """Probe each sampled URL over the network (HTTPS with www, then HTTP) and persist the answers.

    A request that fails to connect records a NULL status; the verdict follows the usual rule.
    """
    job = Job(spark, data_dir, "live_url_probe")
    sample = _sample(job.inputs)
    return job.steps.step(
        "live_probes",
        lambda: http.probe_live(sample, fetcher).withColumn("is_broken", is_broken("https_status", "http_status")),
    )


def live_sitemap_fetch(spark: SparkSession, data_dir: str, fetcher: http.Fetcher | None = None) -> DataFrame:
    """Download the root and selected child sitemaps of the flagged shops, with status, body and error."""
    job = Job(spark, data_dir, "live_sitemap_fetch")
    flagged = health.domain_vote(_persisted_verdicts(job)).where("needs_fix").select("domain")
    return fetch_sitemaps(job.steps, flagged, None, Fetchers(documents=fetcher or http.url_fetcher())).by_shop()


# Building blocks, each over the whole input tables

def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored products, read with their declared schema and only the named columns."""
    return read_table(spark, data_dir, "shop_products", ["id", "domain", "url"])


def request_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request the run would make: both probe forms of each sampled URL, and each shop's root sitemap."""
    i = Inputs(spark, data_dir)
    sample = _sample(i)
    probes = sample.select(
        "domain", "url", F.explode(F.array(
            F.struct(F.lit("https").alias("kind"), F.concat(F.lit(HTTPS_PREFIX), "url").alias("request_url")),
            F.struct(F.lit("http").alias("kind"), F.concat(F.lit(HTTP_PREFIX), "url").alias("request_url")),
        )).alias("r"),
    ).select("domain", "url", "r.kind", "r.request_url")
    roots = _catalog_domains(i).select(
        "domain", F.lit(None).cast("string").alias("url"), F.lit("sitemap").alias("kind"),
        sitemap.root_url().alias("request_url"),
    )
    return probes.unionByName(roots)


def match_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three fuzzy-match tokens of every catalog row paired with each stored row of its id."""
    i = Inputs(spark, data_dir)
    return matching.fuzzy_inputs(cat.product_catalog(i.products, i.details), i.products)


def locale_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locale rank of every mapped URL, the second key of the best-link order."""
    return Inputs(spark, data_dir).mapping.select("id", "url", locale_rank_of("url").alias("locale_rank"))


def affected_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time handle lists of the stored products of the shops that have candidate links."""
    job = Job(spark, data_dir, "affected_products")
    d = job.discovery()
    return cat.affected_products(job.inputs.products, cat.handle_lists(job.inputs.details), d.candidates)


def fetch_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded roots and selected children of every catalog shop, persisted as the fetch result."""
    job = Job(spark, data_dir, "fetch_documents")
    shops = cut_lineage(_catalog_domains(job.inputs))
    return fetch_sitemaps(job.steps, shops, job.inputs.docs, Fetchers()).by_shop().drop("error")


def partitioned_text_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The given mapping stored as a quoted CSV table partitioned by its window, declared and read back."""
    job = Job(spark, data_dir, "partitioned_text_table")
    store = job.workspace.versioned("text_mapping")
    path = store.new_path()
    table = publish_text_table(spark, f"text_mapping_{path.rsplit('-', 1)[-1]}", path, job.inputs.mapping)
    store.commit(path)
    return table.select(*URL_MAPPING.fieldNames())


# Repair overviews

def shop_health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per catalog shop: URL health (sample and full), the vote, sitemap size and coverage."""
    job = Job(spark, data_dir, "shop_health_summary")
    i = job.inputs
    d = job.discovery()
    mapping = job.refreshed(d)
    domains = cat.distinct_domains(d.catalog)
    rate = health.full_domain_broken_rate(health.url_verdicts(i.products, i.responses))
    links = sitemap.sitemap_crawl(domains, i.docs).groupBy("domain").agg(F.count(F.lit(1)).alias("n_links"))
    coverage = matching.coverage_by_domain(d.catalog, mapping, RUN_DATE)
    zero = F.lit(0).cast("long")
    return (
        domains.join(d.vote, "domain", "left")
        .join(rate.select("domain", "n_urls", F.col("broken_share").alias("full_broken_share")), "domain", "left")
        .join(links, "domain", "left")
        .join(coverage.select("domain", "n_products", "n_mapped", "coverage"), "domain", "left")
        .select(
            "domain",
            F.coalesce("n_urls", zero).alias("n_urls"),
            "full_broken_share",
            F.coalesce("n_sampled", zero).alias("n_sampled"),
            F.coalesce("n_broken", zero).alias("n_broken"),
            F.coalesce("needs_fix", F.lit(False)).alias("needs_fix"),
            F.coalesce("n_links", zero).alias("n_links"),
            "n_products",
            "n_mapped",
            "coverage",
        )
    )


def stale_handle_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Handle matches made through a handle other than the product's latest one: likely wrong links."""
    job = Job(spark, data_dir, "stale_handle_matches")
    d = job.discovery()
    latest = monitoring.latest_handle_per_product(job.inputs.details).select(
        "id", F.col("producthandle").alias("latest_handle")
    )
    matched = d.catalog.join(d.candidates.select("domain", "producthandle", "url"), ["domain", "producthandle"])
    return (
        matched.join(latest, "id")
        .where(F.col("producthandle") != F.col("latest_handle"))
        .select("id", "url", "producthandle", "latest_handle")
    )


def mapping_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of the replayed weekly runs: per published snapshot, ids held, added, removed and changed.

    Each snapshot is compared with the one before it; the first with the best row per id of the
    given mapping.
    """
    job = Job(spark, data_dir, "mapping_snapshot_history")
    d = job.discovery()
    run = job.steps.root.rsplit("/", 1)[-1]
    weeks = [job.workspace.run(f"{run}-{as_of}") for as_of in BACKFILL_DATES]
    snapshots = weekly_snapshots(
        weeks, MappingStore(spark, job.workspace.path("mapping"), "replayed_mapping"), job.inputs.products, job.inputs.details, d.candidates,
        job.inputs.mapping, list(BACKFILL_DATES),
    )
    before = matching.best_link(job.inputs.mapping)
    rows = None
    for as_of, after in snapshots:
        row = snapshot_changes(before, after, as_of)
        rows = row if rows is None else rows.unionByName(row)
        before = after
    return rows


def probe_retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored URLs that got no response on either scheme, with both request URLs to fetch again."""
    i = Inputs(spark, data_dir)
    unanswered = health.unanswered_probe_urls(health.url_verdicts(i.products, i.responses, keep_rows=True))
    return unanswered.select(
        "domain",
        "url",
        F.concat(F.lit(HTTPS_PREFIX), "url").alias("https_request"),
        F.concat(F.lit(HTTP_PREFIX), "url").alias("http_request"),
    )


def handle_match_by_latest_handle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Handle matches made through each product's latest crawled handle only."""
    job = Job(spark, data_dir, "handle_match_by_latest_handle")
    d = job.discovery()
    latest = monitoring.latest_handle_per_product(job.inputs.details).select("id", "producthandle")
    return matching.handle_match(d.catalog.join(latest, ["id", "producthandle"], "left_semi"), d.candidates)


def catalog_join_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that only the stored table or only the crawl knows, and whether a misspelt id may be why."""
    i = Inputs(spark, data_dir)
    return cat.join_gaps(i.products, i.details)


def working_product_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each stored product its stored URL while that works, otherwise its link from the refreshed mapping."""
    job = Job(spark, data_dir, "working_product_urls")
    return health.working_urls(job.inputs.products, job.inputs.responses, job.refreshed())
