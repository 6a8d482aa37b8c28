"""Sitemap XML parsing as JVM-side column expressions (``from_xml``), never a Python UDF.

``from_xml`` decodes entities and CDATA, trims padded text (tabs and newlines included) and
returns the corrupt-record column for malformed bodies, so truncated XML yields no rows and no
failure. It ignores the root element's name, so the root is read separately.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkmend.functions.columns import col

# The two standard location positions: <sitemapindex><sitemap><loc> and <urlset><url><loc>.
LOCS_SCHEMA = (
    "sitemap array<struct<loc:array<string>>>, url array<struct<loc:array<string>>>, _corrupt_record string"
)
XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record", "ignoreNamespace": "true"}

# Comments and processing instructions, which may stand before and after the root element. Each match
# is found on its own, so neither their number nor their length deepens the matcher's stack.
ASIDE_PATTERN = r"(?s)<!--.*?-->|<\?.*?\?>"
# A document type, with or without an internal part in brackets.
DOCTYPE_PATTERN = r"^<!DOCTYPE[^\[>]*(?:\[[^\]]*\][^>]*)?>\s*"
# The end of a root element; a body with several may hold several documents in a row.
ROOT_END = r"</(?:[A-Za-z_][\w.\-]*:)?(?:sitemapindex|urlset)\s*>"
ROOTS_SCHEMA = "sitemapindex array<string>, urlset array<string>, _corrupt_record string"
NAME = r"(?:[A-Za-z_][\w.\-]*:)?([A-Za-z_][\w.\-]*)"


def parse_body(body: str | Column = "body") -> Column:
    return F.from_xml(col(body), LOCS_SCHEMA, XML_OPTIONS)


def _single_root(bare: Column) -> Column:
    """Whether a body without prolog and comments has one element at its top.

    Bodies with one end tag of a root, nearly all, are settled by that; the others are parsed inside an
    element of their own, where a second root or a stray end tag shows.
    """
    inside = F.from_xml(F.concat(F.lit("<documents>"), bare, F.lit("</documents>")), ROOTS_SCHEMA, XML_OPTIONS)
    several = sum((F.coalesce(F.size(inside[name]), F.lit(0)) for name in ("sitemapindex", "urlset")), F.lit(0))
    plain = (F.regexp_count(bare, F.lit(ROOT_END)) == 1) & ~bare.rlike(r"^<[^<>]*/>\s*<")
    return F.when(plain | bare.rlike(r"^<[^<>]*/>\s*$"), F.lit(True)).otherwise(
        inside.isNotNull() & inside["_corrupt_record"].isNull() & (several == 1))


def root_kind(body: str | Column, parsed: str | Column) -> Column:
    """'sitemapindex' or 'urlset' for a well-formed document with that root, else NULL.

    A byte order mark, comments, instructions and a document type may stand around the root; anything
    else after its end makes the document malformed.
    """
    p = col(parsed)
    bare = F.regexp_replace(F.ltrim(col(body), F.lit("\ufeff")), ASIDE_PATTERN, "")
    bare = F.regexp_replace(F.regexp_replace(bare, r"^\s+", ""), DOCTYPE_PATTERN, "")
    root = F.regexp_extract(bare, f"^<{NAME}", 1)
    last = F.regexp_extract(F.substring_index(bare, "</", -1), rf"^{NAME}\s*>\s*$", 1)
    ends_well = (last == root) | bare.rlike(r"^<[^<>]*/>\s*$")
    well_formed = p.isNotNull() & p["_corrupt_record"].isNull() & ends_well & _single_root(bare)
    return F.when(well_formed & root.isin("sitemapindex", "urlset"), root)


def _loc_texts(entries: Column) -> Column:
    texts = F.flatten(F.transform(entries, lambda e: F.coalesce(e["loc"], F.array().cast("array<string>"))))
    return F.coalesce(F.filter(texts, lambda t: t.isNotNull()), F.array().cast("array<string>"))


def locations(kind: str | Column, parsed: str | Column) -> Column:
    """Ordered ``<loc>`` texts at the standard position for the document's root; empty otherwise."""
    k, p = col(kind), col(parsed)
    return (
        F.when(k == "sitemapindex", _loc_texts(p["sitemap"]))
        .when(k == "urlset", _loc_texts(p["url"]))
        .otherwise(F.array().cast("array<string>"))
    )
