"""Catalog-side streams over the crawl observations: catalog, handle lists, redelivery removal."""

from __future__ import annotations

from pyspark.sql import DataFrame

from linkmend.functions.columns import product_key
from linkmend.operators.catalog import handle_counts, lists_from_counts

DETAIL_COLUMNS = ["domain", "productid", "producthandle", "createdat", "ingested_at"]


def catalog_stream(details: DataFrame, products: DataFrame) -> DataFrame:
    """New distinct ``(id, producthandle, domain)`` rows as observations arrive.

    A stream-static join on ``id`` against the stored products, then a streaming distinct: the
    state holds the catalog rows already emitted, so each one is appended exactly once.
    """
    pairs = details.select(product_key().alias("id"), "producthandle")
    keys = products.select("id", "domain").distinct()
    return pairs.join(keys, "id").select("id", "producthandle", "domain").dropDuplicates(
        ["id", "producthandle", "domain"]
    )


def handle_count_stream(details: DataFrame) -> DataFrame:
    """Running row count of each ``(id, domain, producthandle)``; updated groups per micro-batch.

    Counts instead of lists keep the state one row per distinct handle, however many observations
    repeat it.
    """
    return handle_counts(details)


def dedup_stream(details: DataFrame) -> DataFrame:
    """Drop redeliveries: rows equal in all five columns to an earlier one, however late they come.

    There is no watermark, since it would also drop late rows that are no repeats. The state keeps a
    key for each distinct row on disk (RocksDB) and grows with the stream.
    """
    return details.select(*DETAIL_COLUMNS).dropDuplicates(DETAIL_COLUMNS)


__all__ = ["catalog_stream", "dedup_stream", "handle_count_stream", "lists_from_counts"]
