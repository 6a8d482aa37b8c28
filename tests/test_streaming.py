"""Streams over a crawl table split into several files, consumed in several micro-batches."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from linkmend.operators import catalog as cat
from linkmend.operators import quality
from linkmend.plans import jobs
from linkmend.sources.tables import Inputs
from linkmend.streaming import jobs as stream_jobs
from linkmend.streaming.keyed_table import KeyedTable
from linkmend.streaming.upserts import NEW_LINKS, MappingMerger
from tests.compare import normalized


@pytest.fixture(scope="module")
def split_dir(sf_dir):
    """A copy of the small tables with the crawl stream and the probe answers cut into three files each, in order."""
    folder = tempfile.mkdtemp(prefix="linkmend-stream-")
    for name in ("shop_products", "sitemap_docs", "url_mapping"):
        shutil.copy(os.path.join(sf_dir, f"{name}.parquet"), folder)
    for name in ("product_details", "probe_responses"):
        whole, table = pq.read_table(os.path.join(sf_dir, f"{name}.parquet")), os.path.join(folder, f"{name}.parquet")
        os.makedirs(table)
        step = -(-whole.num_rows // 3)
        for i in range(3):
            pq.write_table(whole.slice(i * step, step), os.path.join(table, f"part-{i}.parquet"))
    return folder


def rows(df):
    return normalized(tuple(r) for r in df.collect())


def test_dedup_stream_equals_batch_and_survives_restart(spark, split_dir):
    expected = rows(quality.dedup_details(Inputs(spark, split_dir).details))
    run = f"dedup-{id(split_dir)}"
    first = stream_jobs.stream_deduplicated_details(spark, split_dir, run_id=run, max_files_per_trigger=1)
    assert rows(first) == expected
    again = stream_jobs.stream_deduplicated_details(spark, split_dir, run_id=run, max_files_per_trigger=1)
    assert rows(again) == expected


def test_handle_lists_stream_equals_batch(spark, split_dir):
    expected = rows(cat.handle_lists(Inputs(spark, split_dir).details))
    assert rows(stream_jobs.stream_handle_lists(spark, split_dir, max_files_per_trigger=1)) == expected


def test_catalog_stream_equals_batch(spark, split_dir):
    i = Inputs(spark, split_dir)
    expected = rows(cat.product_catalog(i.products, i.details))
    assert rows(stream_jobs.stream_product_catalog(spark, split_dir, max_files_per_trigger=1)) == expected


def test_vote_stream_over_several_files_equals_batch(spark, split_dir):
    got = stream_jobs.stream_domain_vote(spark, split_dir, max_files_per_trigger=1)
    expected = jobs.domain_vote(spark, split_dir)
    assert rows(got.select(*expected.columns)) == rows(expected)


def test_mapping_merged_in_several_batches_equals_one_refresh(spark, split_dir):
    job = jobs.Job(spark, split_dir, "merged_in_batches")
    found = job.discovery()
    merger = MappingMerger(found.catalog, KeyedTable(spark, job.steps.root + "/merged", ["id"], NEW_LINKS), jobs.RUN_DATE)
    for batch in (0, 1, 2, 2):  # the last one is replayed
        merger.merge(found.candidates.where(F.pmod(F.xxhash64("url"), F.lit(3)) == batch), batch)
    expected = job.refreshed(found)
    assert rows(merger.mapping(job.inputs.mapping).select(*expected.columns)) == rows(expected)


def test_keyed_table_compaction_keeps_the_latest_rows(spark):
    import tempfile as tf

    from pyspark.sql.types import LongType, StringType, StructField, StructType

    from linkmend.streaming.keyed_table import KeyedTable

    schema = StructType([StructField("k", StringType()), StructField("v", LongType())])
    table = KeyedTable(spark, tf.mkdtemp(prefix="keyed-"), ["k"], schema, compact_every=3)
    expected = {}
    for epoch in range(8):
        rows = [(f"k{(epoch * 2 + j) % 5}", epoch * 10 + j) for j in range(2)] + [(None, epoch)]
        table.write(spark.createDataFrame(rows, schema), epoch)
        if epoch == 7:
            table.write(spark.createDataFrame(rows, schema), epoch)  # a replayed batch is read once
        expected.update({k: v for k, v in rows})
    assert sorted((r.k or "", r.v) for r in table.current().collect()) == sorted((k or "", v) for k, v in expected.items())
    assert len(table._paths(None)) == 2  # the base written at epoch 6, then epoch 7
