"""Reference SQL (DuckDB dialect) that states what a query returns, one ``<query>.sql`` file each.

The tables are registered as views under their own names. These statements are the test oracle
of the jobs; the jobs themselves never run them. Each may read the steps in ``shared/steps.sql``.
"""

from __future__ import annotations

from importlib import resources

# Queries that return the rows of another query's statement.
SAME_ROWS = {
    "candidates_csv_roundtrip": "detect_and_discover",
    "link_repair_run": "refresh_mapping",
    "publish_mapping_snapshot": "refresh_mapping",
    "partitioned_text_table": "recover_mapping_partitions",
    "resume_link_repair_run": "refresh_mapping",
    "stream_deduplicated_details": "dedup_product_details",
    "stream_domain_vote": "domain_vote",
    "stream_handle_lists": "handle_lists",
    "stream_mapping_upsert": "refresh_mapping",
    "stream_product_catalog": "product_catalog",
}


def reference_sql() -> dict[str, str]:
    folder = resources.files(__name__)
    steps = (folder / "shared" / "steps.sql").read_text(encoding="utf-8")
    found = {
        f.name[: -len(".sql")]: f"WITH\n{steps}SELECT * FROM (\n{f.read_text(encoding='utf-8')})"
        for f in sorted(folder.iterdir(), key=lambda f: f.name)
        if f.name.endswith(".sql")
    }
    return found | {name: found[other] for name, other in SAME_ROWS.items()}
