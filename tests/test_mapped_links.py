"""Links as the mapping held them on a day, links gone from the sitemaps, and merges against plain rules."""

import datetime as dt

from linkmend.operators import matching
from linkmend.plans import jobs

MAPPING = "id string, url string, startdate string, enddate string"


def test_crawl_rows_get_the_link_known_on_their_day(spark):
    mapping = [
        ("s_1", "https://s/old", "2026-11-03", "2026-11-10"), ("s_1", "https://s/new", "2026-11-17", "2026-11-24"),
        ("s_1", "https://s/en-us/new", "2026-11-17", "2026-11-26"), ("s_1", "https://s/late", "2026-11-01", "2026-11-28"),
        ("s_1", None, "2026-11-30", "2026-12-01"), ("s_1", "https://s/never", "2026-12-30", None), (None, "https://s/x", "a", "b"),
    ]
    days = ["2026-11-09", "2026-11-10", "2026-11-23", "2026-11-24", "2026-11-26", "2026-11-29", "2026-12-05", "2026-12-05"]
    rows = [("s_1", dt.date.fromisoformat(d)) for d in days] + [("s_2", dt.date(2026, 12, 5)), (None, dt.date(2026, 12, 5))]
    got = matching.links_known_at(spark.createDataFrame(rows, "id string, created_date date"), spark.createDataFrame(mapping, MAPPING))
    assert sorted(((r.id or "", str(r.created_date), r.url or "") for r in got.collect())) == sorted([
        ("s_1", "2026-11-09", ""), ("s_1", "2026-11-10", "https://s/old"), ("s_1", "2026-11-23", "https://s/old"),
        ("s_1", "2026-11-24", "https://s/new"), ("s_1", "2026-11-26", "https://s/en-us/new"),
        ("s_1", "2026-11-29", "https://s/en-us/new"), ("s_1", "2026-12-05", ""), ("s_1", "2026-12-05", ""),
        ("s_2", "2026-12-05", ""), ("", "2026-12-05", "")])


def test_audit_tells_listed_delisted_and_unknown_links(spark):
    mapping = spark.createDataFrame(
        [(i, u, "a", "b") for i, u in [("s_x_1", "u1"), ("s_x_2", "gone"), ("t_1", "u1"), ("e_1", "u1"), ("plain", "u1"), ("s_x_3", None)]], MAPPING)
    links = spark.createDataFrame([("s_x", "u1"), ("s_x", "u1"), ("t", "u2")], "domain string, url string")
    outcomes = spark.createDataFrame([("s_x", "ok"), ("s_x", "ok"), ("t", "ok"), ("t", "missing"), ("e", "ok")], "domain string, outcome string")
    got = {r.id: (r.domain, r.state) for r in matching.audit_links(mapping, links, outcomes).collect()}
    assert got == {"s_x_1": ("s_x", "listed"), "s_x_2": ("s_x", "delisted"), "t_1": ("t", "unknown"), "e_1": ("e", "unknown"),
                   "plain": (None, "unknown")}


def test_refresh_equals_staging_all_pairs_but_joins_one_link_per_handle(spark):
    handles = ["", "mug", "cup", None]
    catalog = spark.createDataFrame([(f"s_{i}", handles[i % 4], "s") for i in range(200)], "id string, producthandle string, domain string")
    links = [("s", f"https://s/{'en-us/' if i % 7 == 3 else ''}{i}/{h or ''}", h) for i in range(100) for h in handles]
    candidates = spark.createDataFrame(links, "domain string, url string, producthandle string")
    previous = spark.createDataFrame(
        [(f"s_{i}", f"https://s/old{k}", f"2026-12-{10 + k}", "2026-12-30") for i in range(190, 210) for k in range(3)], MAPPING)
    matches = matching.handle_match(catalog, candidates)
    plain = matching.best_link(matching.stage_upsert(matches, previous, "2026-12-01"))
    merged = matching.refresh_mapping(catalog, candidates, previous, "2026-12-01")
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, plain.collect()))
    assert matches.count() == 15_000 and matching.handle_match(catalog, matching.best_candidates(candidates)).count() == 150


def test_appending_again_adds_nothing_and_later_runs_see_the_rows(spark, sf_dir):
    first = jobs.append_new_mappings(spark, sf_dir, table="weekly").count()
    held = spark.table("appended_mapping").count()
    assert first > 0 and jobs.append_new_mappings(spark, sf_dir, table="weekly").count() == first
    assert spark.table("appended_mapping").count() == held
    assert jobs.append_new_mappings(spark, sf_dir, as_of="2026-12-08", table="weekly").count() == 0
