"""Streaming jobs over one data folder, each run to completion and read back as a DataFrame.

Each job streams its input table from the data folder with ``availableNow`` (everything present
now, in as many micro-batches as the trigger options give) and keeps its checkpoint and outputs in
the session's shared storage. Started again with the same ``run_id`` after a stop, a job resumes
from its checkpoint without losing or repeating a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkmend.operators import catalog as cat
from linkmend.operators.health import sample_per_domain
from linkmend.operators.joins import cut_lineage
from linkmend.plans.jobs import RUN_DATE, SEED, Job
from linkmend.schemas import CANDIDATES, CATALOG, DOMAIN_VOTE, PRODUCT_DETAILS
from linkmend.sources.storage import publish_table
from linkmend.streaming.catalog import catalog_stream, dedup_stream, handle_count_stream, lists_from_counts
from linkmend.streaming.crawl_counts import DAY_COUNTS, OPEN_COUNTS, daily_count_stream, newly_closed
from linkmend.streaming.keyed_table import KeyedTable
from linkmend.streaming.sources import folder_stream, table_stream
from linkmend.streaming.upserts import ANSWERS, NEW_LINKS, MappingMerger, VoteMerger

HANDLE_COUNTS = "id string, domain string, producthandle string, n_rows long"


class StreamRun:
    """Workspace of one streaming run: its outputs and checkpoints live under the run's folder."""

    def __init__(self, spark: SparkSession, data_dir: str, name: str, run_id: str | None):
        self.job = Job(spark, data_dir, name, run_id)
        self.spark = spark
        self.data_dir = data_dir

    def path(self, name: str) -> str:
        return f"{self.job.steps.root}/{name}"

    def run(self, stream_writer, name: str):
        query = stream_writer.option("checkpointLocation", self.path(f"checkpoints/{name}")).trigger(
            availableNow=True
        ).start()
        query.awaitTermination()
        return query


def _schema(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def stream_product_catalog(spark: SparkSession, data_dir: str, run_id: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Catalog maintained as observations arrive; each new catalog row is appended once."""
    r = StreamRun(spark, data_dir, "stream_product_catalog", run_id)
    details = table_stream(spark, data_dir, "product_details", max_files_per_trigger)
    out = r.path("catalog")
    r.run(catalog_stream(details, r.job.inputs.products).writeStream.format("parquet").option("path", out), "catalog")
    publish_table(spark, "product_catalog_stream", out, "id string, producthandle string, domain string")
    return spark.read.schema(CATALOG).parquet(out)


def stream_handle_lists(spark: SparkSession, data_dir: str, run_id: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Handle lists kept current from per-handle counts merged batch by batch."""
    r = StreamRun(spark, data_dir, "stream_handle_lists", run_id)
    table = KeyedTable(spark, r.path("handle_counts"), ["id", "domain", "producthandle"], _schema(HANDLE_COUNTS))
    counts = handle_count_stream(table_stream(spark, data_dir, "product_details", max_files_per_trigger))
    writer = counts.writeStream.outputMode("update").foreachBatch(lambda df, epoch: table.write(df, epoch))
    r.run(writer, "handle_counts")
    return lists_from_counts(table.current())


def stream_deduplicated_details(spark: SparkSession, data_dir: str, run_id: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Observations with redeliveries dropped, appended once each to the cleaned table."""
    r = StreamRun(spark, data_dir, "stream_deduplicated_details", run_id)
    out = r.path("cleaned")
    clean = dedup_stream(table_stream(spark, data_dir, "product_details", max_files_per_trigger))
    r.run(clean.writeStream.format("parquet").option("path", out), "cleaned")
    return spark.read.schema(PRODUCT_DETAILS).parquet(out)


def stream_daily_crawl_counts(spark: SparkSession, data_dir: str, run_id: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Crawl rows per shop and creation day, counted as they stream in.

    A day closes when rows arrive that are newer than its end plus three days; it is then written once to
    the run's append-only ``closed_days`` table. Rows that arrive later than that are not counted, and
    ``late_rows`` reports their number over all batches and restarts. The result holds all days, also
    those still open at the end of the input.
    """
    r = StreamRun(spark, data_dir, "stream_daily_crawl_counts", run_id)
    table = KeyedTable(spark, r.path("day_counts"), ["domain", "created_date"], _schema(OPEN_COUNTS))
    counts = daily_count_stream(table_stream(spark, data_dir, "product_details", max_files_per_trigger))
    writer = counts.writeStream.outputMode("update").foreachBatch(lambda df, epoch: table.write(df, epoch))
    r.run(writer, "day_counts")
    found, closed = cut_lineage(table.current()), r.path("closed_days")
    spark.createDataFrame([], _schema(DAY_COUNTS)).write.mode("append").parquet(closed)
    written = cut_lineage(spark.read.schema(_schema(DAY_COUNTS)).parquet(closed))
    newly_closed(found, written).write.mode("append").parquet(closed)
    found.agg(F.coalesce(F.sum("n_late"), F.lit(0)).alias("late_rows")).write.mode("overwrite").parquet(r.path("late_rows"))
    return found.where("n_rows > 0").select("domain", "created_date", "n_rows")


def stream_domain_vote(spark: SparkSession, data_dir: str, run_id: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Shop vote over the fixed sample, updated as probe answers stream in."""
    r = StreamRun(spark, data_dir, "stream_domain_vote", run_id)
    i = r.job.inputs

    def sample_build() -> DataFrame:
        catalog = cat.product_catalog(i.products, i.details)
        return sample_per_domain(cat.eligible_urls(i.products, catalog), seed=SEED)

    sample = r.job.steps.step("sample", sample_build)
    merger = VoteMerger(
        sample,
        KeyedTable(spark, r.path("answers"), ["url"], ANSWERS),
        KeyedTable(spark, r.path("votes"), ["domain"], DOMAIN_VOTE),
    )
    merger.start()
    answers = table_stream(spark, data_dir, "probe_responses", max_files_per_trigger)
    r.run(answers.writeStream.foreachBatch(merger.merge), "answers")
    return merger.votes.current()


def stream_mapping_upsert(spark: SparkSession, data_dir: str, run_id: str | None = None,
                          max_files_per_trigger: int | None = 1) -> DataFrame:
    """Mapping merged by id as each flagged shop's candidate links arrive."""
    r = StreamRun(spark, data_dir, "stream_mapping_upsert", run_id)
    d = r.job.discovery()
    merger = MappingMerger(d.catalog, KeyedTable(spark, r.path("new_links"), ["id"], NEW_LINKS), RUN_DATE)
    source = r.job.steps.location("candidates_csv")
    options = {"header": "true", "escape": '"', "nullValue": "\\N", "multiLine": "true"}
    if max_files_per_trigger:
        options["maxFilesPerTrigger"] = str(max_files_per_trigger)
    links = folder_stream(spark, source, CANDIDATES, fmt="csv", **options)
    r.run(links.writeStream.foreachBatch(merger.merge), "links")
    return merger.mapping(r.job.inputs.mapping)
