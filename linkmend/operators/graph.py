"""Connected components by alternating star contractions, as iterated joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkmend.operators.joins import cut_lineage


def id_url_edges(*tables: DataFrame) -> DataFrame:
    """Distinct ``(id, url)`` edges with a non-null URL from any number of ``id, url`` tables."""
    edges = None
    for t in tables:
        part = t.select("id", "url").where(F.col("url").isNotNull() & F.col("id").isNotNull())
        edges = part if edges is None else edges.unionByName(part)
    return edges.distinct()


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node among the node and its neighbours."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
    return (
        both.where("b > a").join(least, F.col("a") == F.col("node"))
        .select(F.col("b").alias("a"), F.least("node", "m").alias("b")).distinct()
    )


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    """Link every node, and its smaller neighbours, to the smallest of these neighbours."""
    least = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
    moved = links.join(least, F.col("a") == F.col("node")).where("b <> m")
    return moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least).distinct()


def star_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``; the component is its smallest node.

    Each round first links every node's larger neighbours to its smallest neighbour, then its smaller
    ones. The smallest neighbour is an aggregate that is joined back, so a node with very many neighbours
    is never gathered in one row. Both steps keep components whole, and the links become stars around the smallest nodes after
    a number of rounds that grows with the logarithm of the graph's size, whatever the order of ids
    along a chain. The rounds end when a round changes nothing; each is checkpointed, so a lost
    executor repeats one round at most.
    """
    links = cut_lineage(edges.where("a is not null and b is not null and a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        links = cut_lineage(_smaller_to_smallest(cut_lineage(_larger_to_smallest(links))))
        digest = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if digest == state:
            break
        state = digest
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every id with the smallest id (by code point) that shares URLs with it, directly or in chains.

    Ids of one URL are linked to the smallest of them, so a URL with many ids adds one link for each.
    """
    edges = cut_lineage(edges)
    first = edges.groupBy("url").agg(F.min("id").alias("b"))
    found = star_components(edges.join(first, "url").select(F.col("id").alias("a"), "b"))
    return (
        edges.select("id").distinct()
        .join(found, F.col("id") == F.col("node"), "left")
        .select("id", F.coalesce("component", "id").alias("label"))
    )


def clusters_by_handle(catalog: DataFrame, candidates: DataFrame, mapping: DataFrame) -> DataFrame:
    """Identity clusters of the ids and links that share a shop's handle, or a row of ``mapping (id, url)``.

    All ids and all links of a ``(domain, producthandle)`` belong together. Each of them is linked to one node for
    the handle instead of to each other, so the links grow with the rows, not with their pairs. Returns the
    columns of ``identity_clusters``.
    """
    handle = ["domain", "producthandle"]
    # The first letter tells the kinds of nodes apart and keeps ids the smallest of their component.
    hub = F.concat(F.lit("h"), "domain", F.lit("\n"), "producthandle")
    url, own = F.concat(F.lit("u"), "url"), F.concat(F.lit("a"), "id")
    listed = candidates.where("url is not null").select(*handle, "url").distinct()
    known = catalog.where("id is not null").select(*handle, "id").distinct()
    links = (
        known.join(listed, handle, "left_semi").select(hub.alias("a"), own.alias("b"))
        .unionByName(listed.join(known, handle, "left_semi").select(hub.alias("a"), url.alias("b")))
        .unionByName(mapping.where("id is not null and url is not null").select(url.alias("a"), own.alias("b")))
    )
    nodes = cut_lineage(star_components(links))
    kind = F.substring("node", 1, 1)
    sizes = nodes.groupBy("component").agg(F.count_if(kind == "a").alias("n_ids"), F.count_if(kind == "u").alias("n_urls"))
    return nodes.where(kind == "a").join(sizes, "component").select(
        F.substring("node", 2, 2**31 - 1).alias("id"), F.substring("component", 2, 2**31 - 1).alias("cluster"), "n_ids", "n_urls")


def identity_clusters(edges: DataFrame) -> DataFrame:
    """Per id: its component's smallest id, and the numbers of ids and URLs in the component."""
    edges = cut_lineage(edges)
    labels = cut_lineage(connected_components(edges))
    sizes_ids = labels.groupBy(F.col("label").alias("cluster")).agg(F.count(F.lit(1)).alias("n_ids"))
    sizes_urls = (
        edges.join(labels, "id")
        .select(F.col("label").alias("cluster"), "url")
        .distinct()
        .groupBy("cluster")
        .agg(F.count(F.lit(1)).alias("n_urls"))
    )
    return (
        labels.select("id", F.col("label").alias("cluster"))
        .join(sizes_ids, "cluster")
        .join(sizes_urls, "cluster")
        .select("id", "cluster", "n_ids", "n_urls")
    )
