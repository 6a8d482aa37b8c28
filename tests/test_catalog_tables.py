"""Runs on tables of the catalog: inputs by name, and a mapping table that is replaced as a whole."""

import uuid

import pytest

from linkmend.plans import jobs
from linkmend.sources import mapping_store
from linkmend.sources.storage import storage_root
from linkmend.sources.tables import CatalogTables, Inputs
from tests.compare import normalized

COLUMNS = ["id", "url", "startdate", "enddate"]


def rows(df):
    return normalized(df.select(*COLUMNS).collect())


@pytest.fixture
def database(spark):
    name = f"shops_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name}")
    return name


def register(spark, sf_dir, database, **write):
    """Every table under another name, with its columns turned round and one more column."""
    inputs = Inputs(spark, sf_dir)
    given = {"shop_products": inputs.products, "product_details": inputs.details, "probe_responses": inputs.responses,
             "sitemap_docs": inputs.docs, "url_mapping": inputs.mapping}
    for name, df in given.items():
        writer = df.selectExpr("'more' AS other", *reversed(df.columns)).write.format(write.get("file_format", "parquet"))
        if name == "url_mapping" and "partitions" in write:
            writer = writer.partitionBy(*write["partitions"])
        writer.saveAsTable(f"{database}.my_{name}")
    return CatalogTables(**{name: f"{database}.my_{name}" for name in given})


@pytest.mark.parametrize("write", [{}, {"partitions": ("startdate", "enddate")}])
def test_a_run_on_catalog_tables_equals_one_on_a_folder(spark, sf_dir, database, write):
    tables = register(spark, sf_dir, database, **write)
    expected, products = rows(jobs.link_repair_run(spark, sf_dir)), spark.table(tables.shop_products).count()
    assert rows(jobs.catalog_table_repair_run(spark, tables)) == expected
    assert rows(spark.table(tables.url_mapping)) == expected
    assert rows(jobs.catalog_table_repair_run(spark, tables)) == expected
    assert spark.table(tables.shop_products).count() == products


def test_a_failed_or_empty_run_leaves_the_mapping_table(spark, sf_dir, database, monkeypatch):
    tables = register(spark, sf_dir, database)
    before = rows(spark.table(tables.url_mapping))
    monkeypatch.setattr(jobs.matching, "refresh_mapping", lambda *a: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        jobs.catalog_table_repair_run(spark, tables)
    assert rows(spark.table(tables.url_mapping)) == before
    spark.createDataFrame([], "id string, domain string, url string").write.saveAsTable(f"{database}.none")
    empty = CatalogTables(f"{database}.none", tables.product_details, tables.probe_responses, tables.sitemap_docs, tables.url_mapping)
    assert jobs.catalog_table_repair_run(spark, empty).count() == 0
    assert rows(spark.table(tables.url_mapping)) == before


@pytest.mark.parametrize("layout", ["missing", "csv", "csv by startdate"])
def test_rows_are_replaced_in_tables_of_any_layout(spark, database, layout):
    name = f"{database}.mapping"
    first = spark.createDataFrame([("a", "x", "2026-11-17", "2026-11-24"), ("b", "y", "2026-11-10", "2026-11-17")], ", ".join(f"{c} string" for c in COLUMNS))
    if layout != "missing":
        partitions = "PARTITIONED BY (startdate)" if "by" in layout else ""
        spark.sql(f"CREATE TABLE {name} (url string, enddate string, note int, id string, startdate string) USING csv OPTIONS (sep ';') {partitions}")
        first.selectExpr("url", "enddate", "1", "id", "startdate").write.insertInto(name)
    for links in ([("c", "z;1")], [("c", "z2"), ("d", None)]):
        new = spark.createDataFrame([(i, u, "2026-11-24", "2026-12-01") for i, u in links], first.schema)
        mapping_store.replace_rows(spark, name, new, f"{storage_root(spark)}/replaced/version-{uuid.uuid4().hex}")
        assert rows(spark.table(name)) == rows(new)


def test_a_missing_input_table_fails_the_run(spark, sf_dir, database):
    with pytest.raises(Exception, match="TABLE_OR_VIEW_NOT_FOUND"):
        jobs.catalog_table_repair_run(spark, CatalogTables(*(f"{database}.absent{i}" for i in range(5))))


def test_files_follow_the_data_not_the_tasks(spark, tmp_path):
    from linkmend.sources.storage import write_partitioned

    def files(folder, value="*"):
        return len(list(folder.glob(f"day={value}/*.parquet")))

    few = spark.range(0, 20_000, 1, 16).selectExpr("id", "CAST(id % 50 AS string) AS day")
    write_partitioned(few, str(tmp_path / "few"), ("day",))
    assert files(tmp_path / "few") <= 60
    hot = spark.range(0, 400_000, 1, 16).selectExpr("md5(CAST(id AS string)) AS id", "IF(id % 10 < 9, 'hot', CAST(id % 50 AS string)) AS day")
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        write_partitioned(hot, str(tmp_path / "hot"), ("day",))
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", size)
    assert files(tmp_path / "hot", "hot") > 3
    assert spark.read.parquet(str(tmp_path / "hot")).count() == 400_000
