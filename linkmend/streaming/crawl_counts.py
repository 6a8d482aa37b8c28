"""Daily crawl counts per shop, each day closed once after a lateness allowance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkmend.functions.columns import created_date

DAY_COUNTS = "domain string, created_date date, n_rows long"
OPEN_COUNTS = f"{DAY_COUNTS}, n_late long, last_seen timestamp_ntz"


def close_time(allowance_days: int = 3) -> Column:
    """End of the creation day (midnight after it) plus the allowance, as UTC wall time."""
    return F.date_add(F.col("created_date"), 1 + allowance_days).cast("timestamp_ntz")


def daily_count_stream(details: DataFrame, allowance_days: int = 3) -> DataFrame:
    """Running counts of each shop and creation day: rows in time, late rows, and the latest arrival.

    A row is late if it arrived after its day closed, which depends on the row alone. So the counts are
    plain sums, whatever the order of rows, batches and restarts, and are summed up before the shuffle.
    """
    late = F.col("ingested_at") > close_time(allowance_days)
    return (
        details.withColumn("created_date", created_date("createdat"))
        .where(F.col("created_date").isNotNull())
        .groupBy("domain", "created_date")
        .agg(F.count_if(~late).alias("n_rows"), F.count_if(late).alias("n_late"),
             F.max(F.col("ingested_at").cast("timestamp_ntz")).alias("last_seen"))
    )


def newly_closed(counts: DataFrame, written: DataFrame, allowance_days: int = 3) -> DataFrame:
    """Days that closed by the latest arrival of any row and aren't among the ``written`` ones."""
    clock = counts.agg(F.max("last_seen")).first()[0]
    closed = counts.where((F.col("n_rows") > 0) & (close_time(allowance_days) <= F.lit(clock))).alias("c")
    same = F.col("c.domain").eqNullSafe(F.col("w.domain")) & (F.col("c.created_date") == F.col("w.created_date"))
    return closed.join(written.alias("w"), same, "left_anti").select("domain", "created_date", "n_rows")
