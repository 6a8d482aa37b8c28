"""The published product -> URL mapping: immutable snapshots partitioned by the run window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmend.schemas import URL_MAPPING
from linkmend.sources.storage import Versioned, publish_table, write_partitioned

MAPPING_DDL = "id string, url string, startdate string, enddate string"
PARTITIONS = ("startdate", "enddate")


class MappingStore:
    """Each publish writes a complete snapshot to a new folder and then repoints the table name.

    The table being read (the previous snapshot) is never overwritten, an id whose window moved
    cannot leave a stale row in an old partition, and until the new snapshot is committed readers
    keep seeing the last one.
    """

    def __init__(self, spark: SparkSession, root: str, name: str = "link_mapping"):
        self.spark = spark
        self.name = name
        self.snapshots = Versioned(spark, f"{root.rstrip('/')}/snapshots")

    def current_path(self) -> str | None:
        return self.snapshots.current()

    def read_current(self) -> DataFrame | None:
        """The last committed snapshot, or None when nothing was published yet."""
        path = self.current_path()
        if path is None:
            return None
        return self.read(path)

    def read(self, path: str) -> DataFrame:
        """The snapshot at ``path``."""
        return self.spark.read.schema(URL_MAPPING).option("basePath", path).parquet(path)

    def previous_or(self, fallback: DataFrame | None) -> DataFrame:
        """Last published snapshot, else ``fallback``, else an empty mapping."""
        current = self.read_current()
        if current is not None:
            return current
        if fallback is not None:
            return fallback
        return self.spark.createDataFrame([], URL_MAPPING)

    def publish(self, mapping: DataFrame) -> DataFrame:
        path = self.snapshots.new_path()
        write_partitioned(mapping.select(*URL_MAPPING.fieldNames()), path, PARTITIONS)
        self.snapshots.commit(path)
        return publish_table(self.spark, self.name, path, MAPPING_DDL, PARTITIONS)

    def attach(self) -> DataFrame | None:
        """Register the current snapshot under the table name in this session."""
        path = self.current_path()
        if path is None:
            return None
        return publish_table(self.spark, self.name, path, MAPPING_DDL, PARTITIONS)


def register_partitioned_folder(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Declare a mapping table over partition folders written outside the catalog and register them."""
    return publish_table(spark, name, path, MAPPING_DDL, PARTITIONS)


def publish_text_table(spark: SparkSession, name: str, path: str, mapping: DataFrame) -> DataFrame:
    """Write the mapping as quoted, comma-delimited text partitioned by the window and declare it.

    Quoting (a doubled quote inside a quoted field) keeps URLs with commas or quotes intact, which an
    unquoted delimited layout would split.
    """
    options = {"quote": '"', "escape": '"', "header": "false", "nullValue": "\\N",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    write_partitioned(mapping.select(*URL_MAPPING.fieldNames()), path, PARTITIONS, file_format="csv", **options)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({MAPPING_DDL}) USING csv "
        f"OPTIONS (quote '\"', escape '\"', header 'false', multiLine 'true', nullValue '\\\\N', "
        "ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false') "
        f"PARTITIONED BY (startdate, enddate) LOCATION '{path}'"
    )
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def read_plain_text_mapping(spark: SparkSession, path: str) -> DataFrame:
    """A mapping kept as unquoted ``id,url`` lines in ``startdate=.../enddate=...`` folders.

    The id ends at the first comma, and everything behind it is the URL. ``\\N`` stands for NULL.
    """
    lines = spark.read.schema("value string, startdate string, enddate string").option("lineSep", "\n").text(path)
    mapping_id = F.substring_index("value", ",", 1)
    url = F.substring("value", F.length(mapping_id) + 2, F.length("value"))
    return lines.select(mapping_id.alias("id"), F.nullif(url, F.lit("\\N")).alias("url"), "startdate", "enddate")


def replace_rows(spark: SparkSession, name: str, rows: DataFrame, path: str) -> None:
    """Replace all rows of the catalog table ``name``, whatever its format, by ``rows`` stored at ``path``.

    The new rows are complete before the table changes. A plain table is then pointed to them. A partitioned
    one, whose catalog entry lists its partitions, gives its name to the new table and stays as
    ``<name>__before_<version>``. Columns are matched by name, and those that ``rows`` lacks become NULL. A table that
    doesn't exist is created. ``rows`` may come from the table itself.
    """
    version = path.rsplit("-", 1)[-1]
    fresh = f"{name}__{version}"
    if not spark.catalog.tableExists(name):
        write_partitioned(rows, path, PARTITIONS)
        spark.sql(f"CREATE TABLE {name} ({rows._jdf.schema().toDDL()}) USING parquet PARTITIONED BY ({', '.join(PARTITIONS)}) LOCATION '{path}'")
        spark.catalog.recoverPartitions(name)
        return
    columns = spark.catalog.listColumns(name)
    partitions = [c.name for c in columns if c.isPartition]
    spark.sql(f"CREATE TABLE {fresh} LIKE {name} LOCATION '{path}'")
    known = {c.lower() for c in rows.columns}
    ordered = rows.select(*(
        (F.col(f"`{c.name}`") if c.name.lower() in known else F.lit(None)).cast(c.dataType).alias(c.name) for c in columns))
    (ordered.hint("rebalance", *partitions) if partitions else ordered).write.insertInto(fresh)
    if partitions:
        before = f"{name}__before_{version}"
        spark.sql(f"ALTER TABLE {name} RENAME TO {before}")
        try:
            spark.sql(f"ALTER TABLE {fresh} RENAME TO {name}")
        except Exception:
            spark.sql(f"ALTER TABLE {before} RENAME TO {name}")
            raise
    else:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.sql(f"DROP TABLE {fresh}")  # only the entry made above; its files now belong to the table
    spark.catalog.refreshTable(name)
