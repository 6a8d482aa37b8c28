"""Product catalog: stored products joined to the handles they were crawled under."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkmend.functions.columns import created_date, product_key, sorted_join
from linkmend.operators.joins import checked_broadcast


def distinct_handles(details: DataFrame) -> DataFrame:
    """Distinct ``(id, producthandle)`` pairs over the whole crawl history."""
    return details.select(product_key().alias("id"), "producthandle").distinct()


def handles_by_id(details: DataFrame) -> DataFrame:
    """Each product key with the set of handles it was crawled under (NULL kept, wrapped in a struct).

    Deduplicated on the map side and shuffled once, by ``id``: the partitioning the catalog join
    needs, so the crawl is not shuffled a second time.
    """
    return (
        details.select(product_key().alias("id"), "producthandle")
        .where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.collect_set(F.struct("producthandle")).alias("handles"))
    )


def product_catalog(products: DataFrame, details: DataFrame) -> DataFrame:
    """Distinct ``(id, producthandle, domain)``: stored products joined to crawl handles on ``id``.

    The domain comes from the stored product. Both sides are partitioned by ``id`` for the join,
    which also serves the final distinct.
    """
    return (
        products.select("id", "domain")
        .join(handles_by_id(details), "id")
        .select("id", F.explode("handles").alias("_h"), "domain")
        .select("id", F.col("_h.producthandle").alias("producthandle"), "domain")
        .distinct()
    )


def distinct_domains(catalog: DataFrame) -> DataFrame:
    """Shops to check: every non-null domain with at least one catalog product."""
    return catalog.select("domain").where(F.col("domain").isNotNull()).distinct()


def eligible_urls(products: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every stored URL of a catalog shop, repeats kept (a semi join, not an IN list).

    The shop list is broadcast when its counted size allows, so a shop holding a large share of
    the stored rows is never gathered into one shuffle partition.
    """
    return (
        products.where(F.col("url").isNotNull())
        .join(checked_broadcast(distinct_domains(catalog)), "domain", "left_semi")
        .select("url", "domain")
    )


def with_created_date(details: DataFrame) -> DataFrame:
    return details.withColumn("created_date", created_date("createdat"))


def recent_details(details: DataFrame, as_of: str, days: int = 7) -> DataFrame:
    """Rows created on or after ``as_of - days``; no upper bound; unparsable dates are dropped."""
    start = F.date_sub(F.to_date(F.lit(as_of)), days)
    return (
        with_created_date(details)
        .where(F.col("created_date") >= start)
        .select("domain", "productid", "producthandle", "createdat", "created_date")
    )


def handle_counts(details: DataFrame) -> DataFrame:
    """Rows per ``(id, domain, producthandle)``; NULL handles are counted too, so every group shows."""
    return (
        details.select(product_key().alias("id"), "domain", "producthandle")
        .groupBy("id", "domain", "producthandle")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def lists_from_counts(counts: DataFrame) -> DataFrame:
    """Handle lists (repeats kept, sorted by code point, joined by ', ') from per-handle counts."""
    repeated = F.array_repeat(F.col("producthandle"), F.col("n_rows").cast("int"))
    return (
        counts.groupBy("id", "domain")
        .agg(sorted_join(F.flatten(F.collect_list(repeated))).alias("producthandles"))
        .select("id", "producthandles", "domain")
    )


def handle_lists(details: DataFrame) -> DataFrame:
    """Per ``(id, domain)``: non-null handles, repeats kept, sorted by code point, joined by ', '.

    Observations are first counted per handle (combined on the map side), so the shuffle carries one
    row per distinct handle of a product, however often the crawl saw it.
    """
    return lists_from_counts(handle_counts(details))


def affected_products(products: DataFrame, lists: DataFrame, candidates: DataFrame) -> DataFrame:
    """Handle lists of stored products whose shop has candidate links."""
    keys = products.select("id", "domain").where(F.col("domain").isNotNull()).distinct()
    shops = checked_broadcast(candidates.select("domain").distinct())
    return (
        lists.join(keys, ["id", "domain"], "left_semi")
        .join(shops, "domain", "left_semi")
        .select("id", "producthandles", "domain")
    )


def recent_handles_report(products: DataFrame, details: DataFrame, candidates: DataFrame, as_of: str) -> DataFrame:
    """Last week's handles per stored product of the shops with candidates, ordered by id."""
    recent = recent_details(details, as_of)
    return affected_products(products, handle_lists(recent), candidates).orderBy("id", "domain")


def join_gaps(products: DataFrame, details: DataFrame) -> DataFrame:
    """Ids found on one side of the catalog join only: ``id, missing_in, n_rows, misspelt``.

    ``misspelt`` tells that an id of the other side is equal but for case and white space.
    """
    sides = products.select("id", F.lit(1).alias("stored"), F.lit(0).alias("crawled")).union(
        details.select(product_key(), F.lit(0), F.lit(1)))
    ids = sides.where("id is not null").groupBy("id").agg(
        F.sum("stored").alias("stored"), F.sum("crawled").alias("crawled"),
    ).withColumn("_plain", F.regexp_replace(F.lower("id"), r"[ \t\r\n]", ""))
    known = ids.groupBy("_plain").agg(F.max(F.col("stored") > 0).alias("_stored"), F.max(F.col("crawled") > 0).alias("_crawled"))
    is_stored = F.col("stored") > 0
    return (
        ids.where((F.col("stored") == 0) | (F.col("crawled") == 0)).join(known, "_plain")
        .select("id", F.when(is_stored, "product_details").otherwise("shop_products").alias("missing_in"),
                (F.col("stored") + F.col("crawled")).alias("n_rows"),
                F.when(is_stored, F.col("_crawled")).otherwise(F.col("_stored")).alias("misspelt"))
    )
