"""Streaming readers of the input tables and the event-time column they need."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkmend.schemas import TABLES
from linkmend.sources.storage import FileStore
from linkmend.sources.tables import table_path


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of one table; new files are picked up as they land.

    A table stored as a folder of part files is streamed from that folder; a table stored as a
    single file is streamed from the data folder, filtered to that file's name.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    if FileStore(spark).is_dir(path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def folder_stream(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet", **options: str) -> DataFrame:
    return spark.readStream.schema(schema).options(**options).format(fmt).load(path)


def utc_instant(wall_clock: str | Column) -> Column:
    """A ``TIMESTAMP`` for a UTC wall-clock ``TIMESTAMP_NTZ``, whatever the session time zone.

    Watermarks need ``TIMESTAMP``; going through text with an explicit ``Z`` avoids the session
    time zone that a plain cast would apply.
    """
    c = F.col(wall_clock) if isinstance(wall_clock, str) else wall_clock
    text = F.concat(F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit("Z"))
    return F.to_timestamp(text, "yyyy-MM-dd HH:mm:ss.SSSSSSX")
