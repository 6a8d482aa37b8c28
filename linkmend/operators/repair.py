"""Repairs and their diagnosis product by product: which ids need a link, why some stay without one, and how
good the inexact ways to find links are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkmend.functions.columns import locale_rank, shop_of
from linkmend.operators.health import judge, probe_answers
from linkmend.operators.joins import cut_lineage
from linkmend.operators.matching import best_candidates, handle_match, matched_ids, merge_links

HANDLE = ["domain", "producthandle"]


def ids_without_working_url(products: DataFrame, responses: DataFrame) -> DataFrame:
    """The stored ids of which every non-null URL is broken, or that have none."""
    stored = products.select("url", F.col("id").alias("domain")).where("url is not null").distinct()
    working = judge(stored, probe_answers(responses)).where(~F.col("is_broken")).select(F.col("domain").alias("id"))
    return products.select("id").distinct().join(working, "id", "left_anti")


def product_level_refresh(products: DataFrame, responses: DataFrame, catalog: DataFrame, candidates: DataFrame,
                          previous: DataFrame, as_of: str) -> DataFrame:
    """The mapping refreshed with new links for exactly the products whose own URLs no longer work."""
    needing = cut_lineage(ids_without_working_url(products, responses))
    links = handle_match(catalog.join(needing, "id", "left_semi"), best_candidates(candidates))
    return merge_links(links, previous, as_of)


def match_precision(found: DataFrame, catalog: DataFrame, candidates: DataFrame) -> DataFrame:
    """Per shop: how many links ``found (id, matched_url)`` of products with a known exact link are right.

    A link is right if one of the id's catalog rows has its shop and handle. Each pair is looked up that way, so
    the exact matches are never listed.
    """
    compared = cut_lineage(
        found.where("matched_url is not null").select("id", F.col("matched_url").alias("url")).distinct()
        .join(matched_ids(catalog, candidates), "id", "left_semi"))
    right = (
        compared.join(catalog.select("id", *HANDLE), "id")
        .join(candidates.select(*HANDLE, "url").distinct(), [*HANDLE, "url"], "left_semi")
        .select("id", "url").distinct().withColumn("_right", F.lit(True))
    )
    return (
        compared.join(right, ["id", "url"], "left").groupBy(shop_of("id").alias("domain"))
        .agg(F.count("*").alias("n_compared"), F.count_if("_right").alias("n_right"))
        .withColumn("right_share", F.col("n_right").cast("double") / F.col("n_compared"))
    )


def fully_read_shops(links: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Shops of which all sitemaps were read and list some links."""
    ok = outcomes.groupBy("domain").agg(F.bool_and(F.col("outcome") == "ok").alias("_ok")).where("_ok")
    return ok.join(links.select("domain"), "domain", "left_semi").select("domain")


def reasons_without_link(ids: DataFrame, catalog: DataFrame, candidates: DataFrame, fully_read: DataFrame) -> DataFrame:
    """``(id, reason)``: where the repair lost each product of ``ids``.

    ``not_in_catalog``, ``shop_not_flagged`` (its shop lists it, but the links weren't harvested),
    ``sitemap_not_read`` or ``not_listed``, the first that applies.
    """
    listed = candidates.select(*HANDLE).distinct().withColumn("_listed", F.lit(True))
    facts = (
        catalog.where("domain is not null and producthandle is not null").join(ids, "id", "left_semi")
        .join(listed, HANDLE, "left").join(fully_read.withColumn("_read", F.lit(True)), "domain", "left")
        .groupBy("id").agg(F.bool_or(F.coalesce("_listed", F.lit(False))).alias("_listed"),
                           F.bool_and(F.coalesce("_read", F.lit(False))).alias("_read"))
    )
    reason = (
        F.when(F.col("_listed").isNull(), "not_in_catalog").when(F.col("_listed"), "shop_not_flagged")
        .when(~F.col("_read"), "sitemap_not_read").otherwise("not_listed")
    )
    return ids.join(facts, "id", "left").select("id", reason.alias("reason"))


def handle_words(handle: str = "producthandle") -> F.Column:
    """The sorted distinct words of a handle, in lower case."""
    words = F.filter(F.split(F.lower(handle), r"[- \t\r\n]"), lambda w: w != "")
    return F.array_sort(F.array_distinct(words))


def _similar_word_sets(left: DataFrame, right: DataFrame, least: float) -> DataFrame:
    """``(domain, words, link_words, similarity)`` of all pairs of word sets of one shop from ``least`` on.

    Two such sets share one of their rarest words: of ``n`` words, the first ``n - ceil(least * n) + 1`` in order of
    rarity are enough. Only sets that meet in one of these are compared.
    """
    both = left.select("domain", "words").unionByName(right.select("domain", "words"))
    counts = both.select("domain", F.explode("words").alias("word")).groupBy("domain", "word").agg(F.count("*").alias("n"))

    def rarest(sets: DataFrame, name: str) -> DataFrame:
        words = sets.select("domain", "words", F.explode("words").alias("word")).join(counts, ["domain", "word"])
        ranked = words.groupBy("domain", "words").agg(F.array_sort(F.collect_list(F.struct("n", "word"))).alias("ranked"))
        size = F.size("words")
        telling = F.slice("ranked", 1, (size - F.ceil(F.lit(least) * size) + 1).cast("int"))
        return ranked.select("domain", F.col("words").alias(name), F.explode(telling).alias("rare")).select("domain", name, "rare.word")

    pairs = rarest(left, "words").join(rarest(right, "link_words"), ["domain", "word"]).select("domain", "words", "link_words").distinct()
    shared = F.size(F.array_intersect("words", "link_words"))
    similarity = shared.cast("double") / (F.size("words") + F.size("link_words") - shared)
    return pairs.withColumn("similarity", similarity).where(F.col("similarity") >= least)


def similar_links(products: DataFrame, links: DataFrame, least: float = 0.75) -> DataFrame:
    """The most similar link for each ``(id, domain)``: ``id, domain, producthandle, url, similarity``.

    ``products`` has ``(id, domain, producthandle)``, ``links`` has ``(domain, url, producthandle)``. Handles are compared
    as sets of words. Ties go to the preferred locale, the smallest URL, then the smallest handle.
    """
    products = cut_lineage(products.select("id", *HANDLE, handle_words().alias("words")).where(F.size("words") > 0))
    best = F.min(F.struct(locale_rank("url").alias("rank"), "url"))
    links = cut_lineage(links.select("domain", "url", handle_words().alias("words")).where(F.size("words") > 0)
                        .groupBy("domain", "words").agg(best.alias("link")))
    pairs = _similar_word_sets(products.select("domain", "words").distinct(), links, least)
    order = F.struct((-F.col("similarity")).alias("unlike"), "link.rank", "link.url")
    nearest = pairs.join(links.withColumnRenamed("words", "link_words"), ["domain", "link_words"]).groupBy("domain", "words").agg(F.min(order).alias("near"))
    first = F.min(F.struct("near.unlike", "near.rank", "near.url", "producthandle")).alias("first")
    return products.join(nearest, ["domain", "words"]).groupBy("id", "domain").agg(first).select(
        "id", "domain", "first.producthandle", "first.url", (-F.col("first.unlike")).alias("similarity"))
