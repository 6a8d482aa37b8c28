"""Refresh and publish the mapping, and a replay of weekly runs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkmend.functions.columns import created_date, product_key
from linkmend.operators.matching import best_candidates, handle_match, merge_links
from linkmend.schemas import URL_MAPPING
from linkmend.sources.mapping_store import PARTITIONS, MappingStore
from linkmend.sources.storage import RunSteps, write_partitioned


def refresh_and_publish(
    steps: RunSteps,
    store: MappingStore,
    new_links: DataFrame,
    previous: DataFrame | None,
    as_of: str,
) -> DataFrame:
    """Merge new links ``(id, url)`` with the previous mapping and publish the result as a new snapshot.

    A missing previous mapping counts as empty.
    """
    previous = previous if previous is not None else store.previous_or(None)
    return publish_snapshot(steps, store, lambda: merge_links(new_links, previous, as_of))


def publish_snapshot(steps: RunSteps, store: MappingStore, build: Callable[[], DataFrame]) -> DataFrame:
    """Publish the mapping that ``build`` returns as a new snapshot and read it back.

    The snapshot goes to a new folder of the store, and the table is repointed only once it is complete, so
    readers never see a partial snapshot. A finished run started again returns its own snapshot and leaves
    the table at the newest one.
    """
    steps.step(
        "mapping_snapshot",
        build,
        writer=lambda df, path: write_partitioned(df.select(*URL_MAPPING.fieldNames()), path, PARTITIONS),
        reader=lambda s, p: s.read.parquet(p),
        store=store.snapshots,
    )
    store.snapshots.commit(steps.location("mapping_snapshot"))
    store.attach()
    return store.read(steps.location("mapping_snapshot"))


def dated_links(products: DataFrame, details: DataFrame, candidates: DataFrame) -> DataFrame:
    """Every new link of a product with the first day on which the crawl saw the handle behind it.

    One match serves every replayed week: the links of a run are those first seen before its date.
    """
    seen = (
        details.select(product_key().alias("id"), "producthandle", created_date("createdat").alias("_d"))
        .where(F.col("_d").isNotNull())
        .groupBy("id", "producthandle")
        .agg(F.min("_d").alias("first_seen"))
    )
    catalog = products.select("id", "domain").distinct().join(seen, "id")
    return handle_match(catalog, best_candidates(candidates), keep=("first_seen",))


def weekly_snapshots(
    workspace_steps: list[RunSteps],
    store: MappingStore,
    products: DataFrame,
    details: DataFrame,
    candidates: DataFrame,
    first_previous: DataFrame,
    run_dates: list[str],
) -> list[tuple[str, DataFrame]]:
    """Replay refreshes in date order; each run reads the snapshot the previous run published.

    Returns ``(run date, published snapshot)`` for every run, oldest first.
    """
    previous = first_previous
    published = []
    links = workspace_steps[0].step("dated_links", lambda: dated_links(products, details, candidates))
    for steps, as_of in zip(workspace_steps, run_dates, strict=True):
        known = links.where(F.col("first_seen") < F.to_date(F.lit(as_of)))
        previous = refresh_and_publish(steps, store, known, previous, as_of)
        published.append((as_of, previous))
    return published


def weekly_backfill(*args, **kwargs) -> DataFrame:
    """The snapshot left by the last replayed run (arguments as for ``weekly_snapshots``)."""
    return weekly_snapshots(*args, **kwargs)[-1][1]


def snapshot_changes(before: DataFrame, after: DataFrame, run_date: str) -> DataFrame:
    """One row: ids in ``after``, and ids added, removed and given another URL since ``before``."""
    b = before.select("id", F.col("url").alias("_before"), F.lit(True).alias("_in_before"))
    a = after.select("id", F.col("url").alias("_after"), F.lit(True).alias("_in_after"))
    both = F.col("_in_before") & F.col("_in_after")
    return (
        b.join(a, "id", "full")
        .agg(
            F.count_if(F.col("_in_after")).alias("n_ids"),
            F.count_if(F.col("_in_after") & F.col("_in_before").isNull()).alias("n_added"),
            F.count_if(F.col("_in_before") & F.col("_in_after").isNull()).alias("n_removed"),
            F.count_if(both & ~F.col("_before").eqNullSafe(F.col("_after"))).alias("n_changed"),
        )
        .select(F.lit(run_date).alias("run_date"), "n_ids", "n_added", "n_removed", "n_changed")
    )
