"""Validation of the input tables: reasons for rejecting rows, quarantine, redelivery removal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkmend.functions.columns import created_date, product_key


def product_row_problem() -> F.Column:
    """First reason a stored product row cannot be sampled or matched, or NULL."""
    return (
        F.when(F.col("url").isNull(), F.lit("null_url"))
        .when(F.col("domain").isNull(), F.lit("null_domain"))
        .when(~F.col("id").startswith(F.concat(F.col("domain"), F.lit("_"))), F.lit("id_domain_mismatch"))
    )


def shop_products_validation(products: DataFrame) -> DataFrame:
    return (
        products.select("id", "domain", "url", product_row_problem().alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def detail_row_problem() -> F.Column:
    """First reason a crawl row is rejected by the ingest, or NULL for a valid row."""
    return (
        F.when(F.col("domain").isNull(), F.lit("null_domain"))
        .when(F.col("productid").isNull(), F.lit("null_productid"))
        .when(created_date("createdat").isNull(), F.lit("bad_createdat"))
    )


def split_details(details: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid observations, quarantined rows); together they are exactly the input rows."""
    tagged = details.withColumn("reason", detail_row_problem())
    valid = tagged.where(F.col("reason").isNull()).select(
        product_key().alias("id"),
        "domain",
        "productid",
        "producthandle",
        created_date("createdat").alias("created_date"),
        "ingested_at",
    )
    quarantined = tagged.where(F.col("reason").isNotNull()).select(
        "domain", "productid", "producthandle", "createdat", "ingested_at", "reason"
    )
    return valid, quarantined


def dedup_details(details: DataFrame) -> DataFrame:
    """Exact repeats of a whole observation row removed; rows differing only in ``ingested_at`` stay."""
    return details.distinct()
