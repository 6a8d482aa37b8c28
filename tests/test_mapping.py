"""Matching, staging, best link, insert-only merge and the fuzzy first match."""

from pyspark.sql import functions as F

from linkmend.functions.columns import locale_rank, product_key
from linkmend.operators import catalog as cat
from linkmend.operators import matching
from linkmend.schemas import PRODUCT_DETAILS, URL_MAPPING

MAPPING = "id string, url string, startdate string, enddate string"


def test_locale_rank(spark):
    urls = ["/en-us/p", "/us-en/p", "/us/en/p", "/en/us/p", "/EN-US/p", "/products/golden-usb", None]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    assert [r.r for r in df.select(locale_rank("url").alias("r")).collect()] == [1, 2, 3, 4, 5, 1, 5]


def test_product_key_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("s", "1"), ("s", None), (None, "1")], "domain string, productid string")
    assert [r.k for r in df.select(product_key().alias("k")).collect()] == ["s_1", None, None]


def test_best_link_order(spark):
    rows = [
        ("a", "https://s/en-us/products/a", "2026-11-10", "2026-11-17"),
        ("a", "https://s/products/a", "2026-11-17", "2026-11-24"),
        ("b", "https://s/products/b", "2026-11-17", "2026-11-24"),
        ("b", "https://s/collections/b", "2026-11-17", "2026-11-24"),
        ("c", None, "2026-11-17", "2026-11-24"),
        ("c", "https://s/products/c", "2026-11-17", "2026-11-24"),
    ]
    got = {r.id: r.url for r in matching.best_link(spark.createDataFrame(rows, MAPPING)).collect()}
    assert got == {"a": "https://s/products/a", "b": "https://s/collections/b", "c": "https://s/products/c"}


def test_handle_match_stays_within_the_shop(spark):
    catalog = spark.createDataFrame([("s1_1", "mug", "s1"), ("s2_2", "mug", "s2"), ("s1_3", None, "s1")],
                                    "id string, producthandle string, domain string")
    cands = spark.createDataFrame([("s1", "https://s1/products/mug", "mug"), ("s1", "https://s1/x", None)],
                                  "domain string, url string, producthandle string")
    assert [tuple(r) for r in matching.handle_match(catalog, cands).collect()] == [("s1_1", "https://s1/products/mug")]


def test_stage_displaces_every_old_row_of_a_matched_id(spark):
    matches = spark.createDataFrame([("a", "https://s/new-a")], "id string, url string")
    previous = spark.createDataFrame([
        ("a", "https://s/old-a", "2026-11-17", "2026-11-24"),
        ("a", "https://s/older-a", "2026-11-10", "2026-11-17"),
        ("b", "https://s/old-b", "2026-11-03", "2026-11-10"),
    ], MAPPING)
    staged = sorted(tuple(r) for r in matching.stage_upsert(matches, previous, "2026-12-01").collect())
    assert staged == [("a", "https://s/new-a", "2026-11-24", "2026-12-01"), ("b", "https://s/old-b", "2026-11-03", "2026-11-10")]


def test_refresh_with_no_previous_rows_and_idempotence(spark):
    catalog = spark.createDataFrame([("s_1", "a", "s"), ("s_2", "b", "s")], "id string, producthandle string, domain string")
    cands = spark.createDataFrame([("s", "https://s/products/a", "a")], "domain string, url string, producthandle string")
    empty = spark.createDataFrame([], URL_MAPPING)
    first = matching.refresh_mapping(catalog, cands, empty, "2026-12-01")
    assert [tuple(r) for r in first.collect()] == [("s_1", "https://s/products/a", "2026-11-24", "2026-12-01")]
    again = matching.refresh_mapping(catalog, cands, first, "2026-12-01")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.collect()))


def test_unseen_matches(spark):
    matches = spark.createDataFrame(
        [("known", "https://s/1"), ("new1", "https://s/taken"), ("new2", "https://s/2"), ("new2", "https://s/3")],
        "id string, url string",
    )
    previous = spark.createDataFrame([("known", "https://s/0", "d", "e"), ("other", "https://s/taken", "d", "e"),
                                      ("nullurl", None, "d", "e")], MAPPING)
    got = sorted(tuple(r) for r in matching.unseen_matches(matches, previous).collect())
    assert got == [("new2", "https://s/2"), ("new2", "https://s/3")]
    appended = previous.unionByName(matching.stamp_window(matching.unseen_matches(matches, previous), "2026-12-01"))
    assert matching.unseen_matches(matches, appended).count() == 0


def test_handle_lists_sort_and_keep_repeats(spark):
    details = spark.createDataFrame(
        [("s", "1", h, "2026-11-30", None) for h in ("b", None, "a", "a")] + [("s", "2", None, "2026-11-30", None)],
        PRODUCT_DETAILS,
    )
    got = {r.id: r.producthandles for r in cat.handle_lists(details).collect()}
    assert got == {"s_1": "a, a, b", "s_2": ""}


def test_recent_details_window(spark):
    rows = [("s", "1", "h", d, None) for d in ("2026-11-23", "2026-11-24", "2026-12-02", "not a date", "2026-11-24T01:02:03.000Z", None)]
    got = sorted(r.createdat for r in cat.recent_details(spark.createDataFrame(rows, PRODUCT_DETAILS), "2026-12-01").collect())
    assert got == ["2026-11-24", "2026-11-24T01:02:03.000Z", "2026-12-02"]


def fuzzy(spark, inputs, links):
    i = spark.createDataFrame(inputs, "id string, domain string, token_handle string, token_id string, token_old string")
    link_df = spark.createDataFrame(links, "domain string, child_pos int, loc_pos int, url string")
    return [tuple(r) for r in matching.fuzzy_first_match(i, link_df).orderBy("id").collect()]


def test_fuzzy_first_match_cases(spark):
    links = [("s", 1, 1, "https://s/products/x-1234"), ("s", 1, 2, "https://s/products/mug"), ("s", 2, 1, "https://s/p/z")]
    inputs = [
        ("s_1234", "s", "mug", "1234", "old"),    # link 1 holds the id digits, link 2 the handle: link 1
        ("s_9", "s", "none", "9999", "gone"),      # no link matches
        ("s_e", "s", "", "e-id", None),            # an empty token matches the first link
        ("t_1", "t", "mug", "1", "mug"),           # a shop without links gives no row
        ("s_n", "s", None, None, None),            # NULL tokens match nothing
    ]
    got = fuzzy(spark, inputs, links)
    assert got == [
        ("s_1234", "https://s/products/x-1234", 1, 1),
        ("s_9", None, None, None),
        ("s_e", "https://s/products/x-1234", 1, 1),
        ("s_n", None, None, None),
    ]


def test_fuzzy_first_match_keeps_repeated_rows(spark):
    links = [("s", 1, 1, "https://s/products/mug")]
    got = fuzzy(spark, [("s_1", "s", "mug", "1", "mug")] * 2, links)
    assert got == [("s_1", "https://s/products/mug", 1, 1)] * 2


def test_first_links_for_tokens_matches_brute_force(spark):
    import random

    rnd = random.Random(7)
    alphabet = "abc-/"
    links = [("s", c, l, "".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 12))))
             for c in (1, 2) for l in range(1, 30)]
    links += [("t", 1, 1, "aaaa")]
    tokens = sorted({("s", "".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 6)))) for _ in range(80)})
    tokens += [("t", "zzzz"), ("u", "a")]
    link_df = spark.createDataFrame(links, "domain string, child_pos int, loc_pos int, url string")
    tok_df = spark.createDataFrame(tokens, "domain string, token string")
    got = {(r.domain, r.token): tuple(r._first) for r in matching.first_links_for_tokens(tok_df, link_df).collect()}
    expected = {}
    for d, t in tokens:
        hits = sorted((c, l, u) for dd, c, l, u in links if dd == d and t in u)
        if hits:
            expected[(d, t)] = hits[0]
    assert got == expected


def test_chosen_grams_of_a_piece_stand_in_the_text_and_are_few(spark):
    text = "shop.example/products/brisk-mustard-jacket-33"
    pieces = [text[a:b] for a in range(len(text)) for b in range(a, len(text) + 1)]
    rows = spark.createDataFrame([(p,) for p in pieces], "text string").select("text", matching.chosen_grams(F.col("text"), 3, 4).alias("grams"))
    got = {r.text: set(r.grams) for r in rows.collect()}
    assert all(grams <= got[text] and bool(grams) == (len(piece) >= 6) for piece, grams in got.items())
    assert len(got[text]) <= 0.6 * (len(text) - 2)
