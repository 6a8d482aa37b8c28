"""Physical plans: pruned and filtered scans, group limits, no cartesian products or Python stages."""

from linkmend.operators import catalog as cat
from linkmend.operators import health, matching, sitemap
from linkmend.sources.tables import Inputs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns_and_pushes_filters(spark, sf_dir):
    i = Inputs(spark, sf_dir)
    p = plan(cat.eligible_urls(i.products, cat.product_catalog(i.products, i.details)))
    assert "PushedFilters: [IsNotNull(url)" in p
    assert "ReadSchema: struct<domain:string,url:string>" in p


def test_sample_uses_a_group_limit(spark, sf_dir):
    i = Inputs(spark, sf_dir)
    p = plan(health.sample_per_domain(cat.eligible_urls(i.products, cat.product_catalog(i.products, i.details))))
    assert "WindowGroupLimit" in p


def test_best_link_uses_a_group_limit(spark, sf_dir):
    assert "WindowGroupLimit" in plan(matching.best_link(Inputs(spark, sf_dir).mapping))


def test_no_cartesian_product_or_python_in_core_jobs(spark, sf_dir):
    i = Inputs(spark, sf_dir)
    catalog = cat.product_catalog(i.products, i.details)
    links = sitemap.sitemap_crawl(cat.distinct_domains(catalog), i.docs)
    for df in (
        health.url_verdicts(i.products, i.responses),
        matching.refresh_mapping(catalog, sitemap.link_candidates(links), i.mapping, "2026-12-01"),
        matching.fuzzy_first_match(matching.fuzzy_inputs(catalog, i.products), links),
    ):
        p = plan(df)
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "MapInPandas"):
            assert bad not in p, bad


def test_one_shuffle_per_side_for_verdicts_and_catalog(spark, sf_dir):
    """With broadcasts and runtime re-planning off, as for big inputs, each side shuffles once."""
    i = Inputs(spark, sf_dir)
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for df in (health.url_verdicts(i.products, i.responses), cat.product_catalog(i.products, i.details)):
            assert plan(df).count("Exchange hashpartitioning") == 2
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
