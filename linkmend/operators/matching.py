"""Matching sitemap links back to products, and merging them into the product -> URL mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkmend.functions.columns import last_segment, locale_rank, shop_of, sorted_join, window_end, window_start
from linkmend.operators.joins import checked_broadcast, cut_lineage

MAPPING_COLUMNS = ["id", "url", "startdate", "enddate"]


def handle_match(catalog: DataFrame, candidates: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Equi-join on ``(domain, producthandle)``, many-to-many, repeats kept; NULLs match nothing.

    The result is ``id, url`` and the catalog columns named by ``keep``.

    The catalog is first cut to the shops that have candidates (a broadcast of the checked-size
    shop set), so only the flagged shops' products are shuffled for the join.
    """
    shops = checked_broadcast(candidates.select("domain").distinct())
    return (
        catalog.join(shops, "domain", "left_semi")
        .join(candidates.select("domain", "producthandle", "url"), ["domain", "producthandle"])
        .select("id", "url", *keep)
    )


def matched_ids(catalog: DataFrame, candidates: DataFrame) -> DataFrame:
    """The ids that ``handle_match`` gives a link, found without making its pairs."""
    handles = checked_broadcast(candidates.select("domain", "producthandle").distinct())
    return catalog.join(handles, ["domain", "producthandle"], "left_semi").select("id").distinct()


def stamp_window(matches: DataFrame, as_of: str, days: int = 7) -> DataFrame:
    """Stamp new matches with the run window ``[as_of - days, as_of]`` as ``yyyy-MM-dd`` text."""
    return matches.select("id", "url", window_start(as_of, days).alias("startdate"), window_end(as_of).alias("enddate"))


def carry_forward(previous: DataFrame, matches: DataFrame) -> DataFrame:
    """Previous rows (repeats and NULL URLs kept) of ids that are not in ``matches (id)``, dates unchanged.

    The matched ids (flagged shops only) are broadcast when their counted size allows, so the
    previous mapping is filtered where it is read.
    """
    matched = checked_broadcast(matches.select("id").distinct())
    return previous.join(matched, "id", "left_anti").select(*MAPPING_COLUMNS)


def stage_upsert(matches: DataFrame, previous: DataFrame, as_of: str, days: int = 7) -> DataFrame:
    """All new matches stamped with the run window, then the carried rows; a new match displaces its id."""
    return stamp_window(matches, as_of, days).unionByName(carry_forward(previous, matches))


def best_link_order() -> list:
    """Newest window, preferred locale, smallest URL (NULLs last), then latest end date."""
    return [
        F.col("startdate").desc_nulls_last(),
        locale_rank("url").asc(),
        F.col("url").asc_nulls_last(),
        F.col("enddate").desc_nulls_last(),
    ]


def best_link(staged: DataFrame) -> DataFrame:
    """One row per id: the first staged row in ``best_link_order``."""
    return _first_per_id(staged, best_link_order())


def _first_per_id(rows: DataFrame, order: list) -> DataFrame:
    """``row_number() == 1`` is planned as a group limit on both sides of the shuffle."""
    w = Window.partitionBy("id").orderBy(*order)
    return rows.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).select(*MAPPING_COLUMNS)


def best_candidates(candidates: DataFrame) -> DataFrame:
    """The best link of each ``(domain, producthandle)``.

    New links share one window, so only locale and URL order them.
    """
    order = F.struct(locale_rank("url").alias("rank"), F.col("url").isNull().alias("missing"), "url")
    return (
        candidates.where(F.col("domain").isNotNull() & F.col("producthandle").isNotNull())
        .groupBy("domain", "producthandle")
        .agg(F.min(order)["url"].alias("url"))
    )


def merge_links(new_links: DataFrame, previous: DataFrame, as_of: str, days: int = 7) -> DataFrame:
    """One row per id: its best new link if it has one, otherwise its best previous row.

    Equal to ``best_link(stage_upsert(...))``, but new and previous rows meet in a single shuffle.
    """
    both = stamp_window(new_links, as_of, days).withColumn("_new", F.lit(True)).unionByName(
        previous.select(*MAPPING_COLUMNS).withColumn("_new", F.lit(False))
    )
    return _first_per_id(both, [F.col("_new").desc(), *best_link_order()])


def refresh_mapping(catalog: DataFrame, candidates: DataFrame, previous: DataFrame, as_of: str) -> DataFrame:
    """Merge new handle matches and the previous mapping into one best row per product id.

    Links are reduced to one per handle before they meet the products, so the matches never outgrow
    the catalog, however many links and products of a shop share a handle.
    """
    return merge_links(handle_match(catalog, best_candidates(candidates)), previous, as_of)


def unseen_matches(matches: DataFrame, previous: DataFrame) -> DataFrame:
    """Matches whose id and whose URL are both absent from the existing mapping; repeats kept."""
    known_urls = previous.select("url").where(F.col("url").isNotNull())
    return (
        matches.join(previous.select("id"), "id", "left_anti")
        .join(known_urls, "url", "left_anti")
        .select("id", "url")
    )


def append_new_mappings(catalog: DataFrame, candidates: DataFrame, previous: DataFrame, as_of: str) -> DataFrame:
    """Insert-only alternative to the refresh: unseen matches stamped with the run window."""
    return stamp_window(unseen_matches(handle_match(catalog, candidates), previous), as_of)


def links_known_at(rows: DataFrame, mapping: DataFrame) -> DataFrame:
    """Add to each row (``id``, ``created_date``) the link that the mapping held for its id on that day.

    A mapping row is known from its end date on and never expires; of the known rows the first in
    ``best_link_order`` counts. Each id's rows become intervals in which one link holds, so a row meets
    at most one of them and keeps its place; rows without a known link get NULLs.
    """
    place = F.row_number().over(Window.partitionBy("id").orderBy(*best_link_order()))
    daily = (
        mapping.where(F.col("enddate").isNotNull()).select(*MAPPING_COLUMNS, place.alias("_place"))
        .groupBy("id", F.col("enddate").alias("_from"))
        .agg(F.min(F.struct("_place", "url", "startdate", "enddate")).alias("_best"))
    )
    days = Window.partitionBy("id").orderBy("_from")
    held = daily.select(
        F.col("id").alias("_id"), "_from", F.lead("_from").over(days).alias("_until"),
        F.min("_best").over(days.rowsBetween(Window.unboundedPreceding, 0)).alias("_held"),
    )
    day = F.col("created_date").cast("string")
    known = (F.col("id") == F.col("_id")) & (day >= F.col("_from")) & (F.col("_until").isNull() | (day < F.col("_until")))
    return rows.join(held, known, "left").select(*rows.columns, "_held.url", "_held.startdate", "_held.enddate")


def audit_links(mapping: DataFrame, links: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Whether each mapped link still stands in its shop's sitemaps: listed, delisted or unknown.

    A link is delisted only if all of the shop's sitemaps were read and list some links.
    """
    listed = links.select("domain", "url").distinct().withColumn("_listed", F.lit(True))
    read_in_full = outcomes.groupBy("domain").agg(F.bool_and(F.col("outcome") == "ok").alias("_ok")).where("_ok")
    complete = read_in_full.join(listed.select("domain"), "domain", "left_semi").select("domain", F.lit(True).alias("_complete"))
    state = F.when(F.col("_listed"), F.lit("listed")).when(F.col("_complete"), F.lit("delisted")).otherwise(F.lit("unknown"))
    return (
        mapping.where(F.col("url").isNotNull()).select(*MAPPING_COLUMNS, shop_of("id").alias("domain"))
        .join(listed, ["domain", "url"], "left")
        .join(complete, "domain", "left")
        .select(*MAPPING_COLUMNS, "domain", state.alias("state"))
    )


def ambiguous_matches(matches: DataFrame) -> DataFrame:
    """Ids matched to several distinct URLs (side 'id') and URLs matched to several ids (side 'url')."""
    pairs = matches.select("id", "url").distinct()
    by_id = (
        pairs.groupBy("id").agg(F.count("url").alias("n_other")).where(F.col("n_other") >= 2)
        .select(F.lit("id").alias("side"), F.col("id").alias("value"), "n_other")
    )
    by_url = (
        pairs.groupBy("url").agg(F.count("id").alias("n_other")).where(F.col("n_other") >= 2)
        .select(F.lit("url").alias("side"), F.col("url").alias("value"), "n_other")
    )
    return by_id.unionByName(by_url)


def unmatched_products(catalog: DataFrame, flagged: DataFrame, matches: DataFrame) -> DataFrame:
    """Catalog products of flagged shops whose id is not in ``matches (id)``, with their sorted distinct handles."""
    return (
        catalog.join(checked_broadcast(flagged.select("domain").distinct()), "domain", "left_semi")
        .join(matches.select("id"), "id", "left_anti")
        .groupBy("id", "domain")
        .agg(sorted_join(F.collect_set("producthandle")).alias("handles"))
    )


def orphan_links(candidates: DataFrame, catalog: DataFrame) -> DataFrame:
    """Candidate links whose ``(domain, producthandle)`` names no catalog product of that shop."""
    return (
        candidates.join(catalog.select("domain", "producthandle"), ["domain", "producthandle"], "left_anti")
        .groupBy("domain", "url")
        .agg(F.min("producthandle").alias("producthandle"))
    )


def url_conflicts(mapping: DataFrame) -> DataFrame:
    """Non-null URLs the mapping assigns to two or more ids."""
    return (
        mapping.where(F.col("url").isNotNull())
        .groupBy("url")
        .agg(F.count_distinct("id").alias("n_ids"), sorted_join(F.collect_set("id")).alias("ids"))
        .where(F.col("n_ids") >= 2)
    )


def coverage_by_domain(catalog: DataFrame, mapping: DataFrame, as_of: str) -> DataFrame:
    """Per shop: catalog products, those with a mapped URL, those newly mapped this run, and the share."""
    products = catalog.where(F.col("domain").isNotNull()).select("domain", "id").distinct()
    mapped = mapping.select(
        "id",
        F.col("url").isNotNull().alias("_mapped"),
        (F.col("startdate") == window_start(as_of)).alias("_new"),
    )
    return (
        products.join(mapped, "id", "left")
        .groupBy("domain")
        .agg(
            F.count(F.lit(1)).alias("n_products"),
            F.count_if(F.coalesce("_mapped", F.lit(False))).alias("n_mapped"),
            F.count_if(F.coalesce("_new", F.lit(False))).alias("n_new"),
        )
        .withColumn("coverage", F.col("n_mapped").cast("double") / F.col("n_products"))
    )


def mapping_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Classify each id's move from its best previous link to its refreshed link."""
    o = old.select("id", F.col("url").alias("old_url"), F.lit(True).alias("_old"))
    n = new.select("id", F.col("url").alias("new_url"), F.lit(True).alias("_new"))
    change = (
        F.when(F.col("_old").isNull(), F.lit("added"))
        .when(F.col("_new").isNull(), F.lit("removed"))
        .when(F.col("old_url").eqNullSafe(F.col("new_url")), F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return o.join(n, "id", "full").select("id", "old_url", "new_url", change.alias("change"))


def mapping_history(mapping: DataFrame) -> DataFrame:
    """Per ``(id, url)``: first window start, last window end, and number of distinct windows."""
    return mapping.groupBy("id", "url").agg(
        F.min("startdate").alias("first_start"),
        F.max("enddate").alias("last_end"),
        F.count_distinct("startdate", "enddate").alias("n_windows"),
    )


def fuzzy_inputs(catalog: DataFrame, products: DataFrame) -> DataFrame:
    """Each catalog row paired with each stored row of its id, and the three match tokens."""
    return catalog.join(products.select("id", F.col("url").alias("stored_url")), "id").select(
        "id",
        "domain",
        F.col("producthandle").alias("token_handle"),
        last_segment("id", "_").alias("token_id"),
        last_segment("stored_url").alias("token_old"),
    )


def qgrams(text: F.Column, q: int) -> F.Column:
    """Distinct substrings of ``q`` characters; empty for shorter text."""
    grams = F.transform(F.sequence(F.lit(1), F.length(text) - q + 1), lambda i: F.substring(text, i, q))
    return F.when(F.length(text) >= q, F.array_distinct(grams)).otherwise(F.array().cast("array<string>"))


def chosen_grams(text: F.Column, q: int, window: int) -> F.Column:
    """The last ``q``-gram in text order of each run of ``window`` neighbouring ones; empty for text without such a run.

    A text that contains another one has all its chosen grams, since it has the same runs.
    """
    runs = F.length(text) - (q + window - 2)
    grams = F.transform(F.sequence(F.lit(1), runs), lambda i: F.greatest(*(F.substring(text, i + k, q) for k in range(window))))
    return F.when(runs >= 1, F.array_distinct(grams)).otherwise(F.array().cast("array<string>"))


def first_links_of_pieces(links: DataFrame, wanted: DataFrame, longest: int) -> DataFrame:
    """``(domain, token, _first)``: the first link of each shop that holds a wanted text of up to ``longest`` characters.

    Every link is broken into its short pieces, the empty one included, which meet the wanted
    ``(domain, token)`` by equality. So the rows grow with the links, however many tokens are short.
    """
    pieces = F.flatten(F.array(F.array(F.lit("")), *(qgrams(F.col("url"), size) for size in range(1, longest + 1))))
    return (
        links.select("domain", "child_pos", "loc_pos", "url", F.explode(pieces).alias("token"))
        .join(checked_broadcast(wanted.select("domain", "token").distinct()), ["domain", "token"], "left_semi")
        .groupBy("domain", "token")
        .agg(F.min(F.struct("child_pos", "loc_pos", "url")).alias("_first"))
    )


def first_links_for_tokens(tokens: DataFrame, links: DataFrame, q: int = 3, window: int = 4) -> DataFrame:
    """For each ``(domain, token)``: the first link, by ``(child_pos, loc_pos)``, containing the token.

    Exact, without comparing every token with every link of its shop. A link contains a token only
    if it contains each of the token's chosen ``q``-grams, in particular the rarest one in that shop, so
    a token is compared only with the links holding that gram. Tokens too short for a run of ``window``
    grams are pieces of a link themselves and are looked up by equality.
    """
    shortest = q + window - 1
    link_grams = links.select("domain", "child_pos", "loc_pos", "url", F.explode(chosen_grams(F.col("url"), q, window)).alias("gram"))
    freq = link_grams.groupBy("domain", "gram").agg(F.count(F.lit(1)).alias("_freq"))
    long_tokens = tokens.where(F.length("token") >= shortest)
    token_grams = long_tokens.select("domain", "token", F.explode(chosen_grams(F.col("token"), q, window)).alias("gram")).join(
        freq, ["domain", "gram"], "left"
    )
    rarest = (
        token_grams.groupBy("domain", "token")
        .agg(
            F.min(F.coalesce("_freq", F.lit(0))).alias("_freq"),
            F.min_by("gram", F.struct(F.coalesce("_freq", F.lit(0)), F.col("gram"))).alias("gram"),
        )
        .where(F.col("_freq") > 0)  # a gram no link holds: the token matches nothing
        .select("domain", "token", "gram")
    )
    wanted_grams = rarest.select("domain", "gram").distinct()
    candidates = (
        link_grams.join(wanted_grams, ["domain", "gram"], "left_semi")
        .join(rarest, ["domain", "gram"])
        .where(F.col("url").contains(F.col("token")))
    )
    long_firsts = candidates.groupBy("domain", "token").agg(F.min(F.struct("child_pos", "loc_pos", "url")).alias("_first"))
    short_tokens = cut_lineage(tokens.where(F.length("token") < shortest))
    longest = short_tokens.agg(F.max(F.length("token"))).first()[0] or 0
    return long_firsts.unionByName(first_links_of_pieces(links, short_tokens, longest))


def fuzzy_first_match(inputs: DataFrame, links: DataFrame, q: int = 3) -> DataFrame:
    """First link in ``(child_pos, loc_pos)`` order that contains any non-null token of the row.

    One output row per input row of a shop that has links; NULL match when no link contains a
    token. Link order outranks which token matched, so a row's match is the earliest of its tokens'
    first links. Equal input rows are matched once and fanned back out by their multiplicity.
    """
    keys = ["domain", "id", "token_handle", "token_id", "token_old"]
    keyed = cut_lineage(
        inputs.groupBy(*keys).agg(F.count(F.lit(1)).alias("_mult")).withColumn("_row", F.xxhash64(*keys))
    )
    links = cut_lineage(links.select("domain", "child_pos", "loc_pos", "url"))
    row_tokens = keyed.select(
        "_row", *keys, F.explode(F.array("token_handle", "token_id", "token_old")).alias("token")
    ).where(F.col("token").isNotNull())
    firsts = first_links_for_tokens(row_tokens.select("domain", "token").distinct(), links, q)
    per_row = (
        row_tokens.join(firsts, ["domain", "token"])
        .groupBy("_row", *keys)
        .agg(F.min("_first").alias("_first"))
    )
    shops = checked_broadcast(links.select("domain").distinct())
    rows = keyed.join(shops, "domain", "left_semi")
    r, f = rows.alias("r"), per_row.alias("f")
    cond = [F.col("r._row") == F.col("f._row")] + [F.col(f"r.{k}").eqNullSafe(F.col(f"f.{k}")) for k in keys]
    return (
        r.join(f, cond, "left")
        .select(
            F.col("r.id").alias("id"),
            F.col("_first.url").alias("matched_url"),
            F.col("_first.child_pos").alias("match_child_pos"),
            F.col("_first.loc_pos").alias("match_loc_pos"),
            F.explode(F.array_repeat(F.lit(1), F.col("_mult").cast("int"))).alias("_copy"),
        )
        .drop("_copy")
    )
