"""Read the input tables with their declared schemas."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmend.schemas import TABLES
from linkmend.sources.storage import FileStore


@dataclass(frozen=True)
class CatalogTables:
    """Names in the session's catalog (``table`` or ``database.table``) under which the input tables are known."""

    shop_products: str = "shop_products"
    product_details: str = "product_details"
    probe_responses: str = "probe_responses"
    sitemap_docs: str = "sitemap_docs"
    url_mapping: str = "url_mapping"


# A folder with one Parquet file or folder for each input table, or their names in the catalog.
Source = str | CatalogTables


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: Source, name: str, columns: list[str] | None = None) -> DataFrame:
    """Scan one input table with its fixed schema; ``columns`` prunes the read.

    Columns of a catalog table are found by name and cast to the declared types; others are left out.
    """
    schema = TABLES[name]
    if isinstance(source, CatalogTables):
        df = spark.table(getattr(source, name)).select(*(F.col(f.name).cast(f.dataType) for f in schema))
    else:
        df = spark.read.schema(schema).parquet(table_path(source, name))
    return df.select(*columns) if columns else df


def _exists(spark: SparkSession, source: Source, name: str) -> bool:
    if isinstance(source, CatalogTables):
        return spark.catalog.tableExists(getattr(source, name))
    return FileStore(spark).signature(table_path(source, name)) != "missing"


def input_fingerprint(spark: SparkSession, source: Source) -> str:
    """Short digest of the input tables' files, to key resumable runs.

    Folders are told apart by size and modification time, catalog tables by the names of their files.
    """
    if isinstance(source, CatalogTables):
        parts = [f"{name}={sorted(read_table(spark, source, name).inputFiles())}" for name in sorted(TABLES) if _exists(spark, source, name)]
    else:
        files = FileStore(spark)
        parts = [f"{name}={files.signature(table_path(source, name))}" for name in sorted(TABLES)]
    return hashlib.sha1(";".join(parts).encode()).hexdigest()[:12]


class Inputs:
    """The five input tables of one data folder or catalog, read lazily."""

    def __init__(self, spark: SparkSession, source: Source):
        self.spark = spark
        self.source = source

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source, name)

    @property
    def products(self) -> DataFrame:
        return self._read("shop_products")

    @property
    def details(self) -> DataFrame:
        return self._read("product_details")

    @property
    def responses(self) -> DataFrame:
        return self._read("probe_responses")

    @property
    def docs(self) -> DataFrame:
        return self._read("sitemap_docs")

    @property
    def mapping(self) -> DataFrame:
        """The mapping left by earlier runs; empty if there is none."""
        if not _exists(self.spark, self.source, "url_mapping"):
            return self.spark.createDataFrame([], TABLES["url_mapping"])
        return self._read("url_mapping")
