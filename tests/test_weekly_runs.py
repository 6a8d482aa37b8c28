"""Runs that follow each other, and estimates against exact counts."""

import os
import shutil
from linkmend.plans import jobs


def rows(df):
    return sorted(map(tuple, df.select("id", "url", "startdate", "enddate").collect()), key=str)


def test_second_week_starts_from_the_published_mapping(spark, sf_dir):
    first = {r[0] for r in rows(jobs.link_repair_run(spark, sf_dir))}
    second = rows(jobs.next_weekly_repair_run(spark, sf_dir))
    assert first <= {r[0] for r in second} and len({r[0] for r in second}) == len(second)
    assert ("2026-12-01", "2026-12-08") in {r[2:] for r in second}


def test_a_finished_run_returns_its_own_snapshot_after_another_run(spark, sf_dir):
    args = {"job_name": "own_snapshot"}
    first = rows(jobs.link_repair_run(spark, sf_dir, run_id="a", **args))
    later = rows(jobs.link_repair_run(spark, sf_dir, run_id="b", as_of="2026-12-08", **args))
    assert later != first and rows(jobs.link_repair_run(spark, sf_dir, run_id="a", **args)) == first
    assert rows(spark.table("link_mapping")) == later
    jobs.mapping_changes(spark, sf_dir).count()
    assert rows(spark.table("link_mapping")) == later


def test_missing_mapping_counts_as_empty(spark, sf_dir, tmp_path):
    for name in ("shop_products", "product_details", "probe_responses", "sitemap_docs"):
        shutil.copy(os.path.join(sf_dir, f"{name}.parquet"), tmp_path)
    assert {r[2] for r in rows(jobs.refresh_mapping(spark, str(tmp_path)))} == {"2026-11-24"}
