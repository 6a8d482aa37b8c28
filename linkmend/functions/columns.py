"""Scalar column expressions: keys, handles, probe verdicts, dates and locale ranks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Locale path markers, in rank order 1..4; a URL containing none of them ranks 5.
LOCALE_PATTERNS = ("en-us", "us-en", "us/en", "en/us")

# Root sitemap entries whose URL contains one of these markers are followed by the crawl.
CHILD_MARKERS = ("sitemap_products", "sitemap_collections")

# Prefixes the probe puts in front of a stored URL: HTTPS first, then HTTP.
HTTPS_PREFIX = "https://www."
HTTP_PREFIX = "http://www."


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def product_key(domain: str | Column = "domain", productid: str | Column = "productid") -> Column:
    """``<domain>_<productid>``; NULL when either part is NULL (``concat``, not ``concat_ws``)."""
    return F.concat(col(domain), F.lit("_"), col(productid))


def shop_of(key: str | Column = "id") -> Column:
    """The shop in a product key: the text before its last ``_``, NULL without one."""
    return F.when(F.contains(col(key), F.lit("_")), F.regexp_replace(col(key), "_[^_]*$", ""))


def last_segment(c: str | Column, sep: str = "/") -> Column:
    """Text after the last ``sep``; the whole text when ``sep`` is absent, empty after a trailing one."""
    return F.substring_index(col(c), sep, -1)


def https_failed(https_status: str | Column) -> Column:
    s = col(https_status)
    return s.isNull() | s.between(400, 599)


def is_broken(https_status: str | Column, http_status: str | Column) -> Column:
    """Broken when HTTPS failed and the HTTP retry got no answer or a 404."""
    h = col(http_status)
    return https_failed(https_status) & (h.isNull() | (h == 404))


def locale_rank(url: str | Column, patterns: tuple[str, ...] = LOCALE_PATTERNS) -> Column:
    """1-based index of the first pattern the URL contains (case-sensitive); len+1 otherwise or NULL."""
    expr = F.lit(len(patterns) + 1)
    for rank in range(len(patterns), 0, -1):
        expr = F.when(col(url).contains(patterns[rank - 1]), F.lit(rank)).otherwise(expr)
    return expr


def contains_any(c: str | Column, markers: tuple[str, ...]) -> Column:
    cond = F.lit(False)
    for m in markers:
        cond = cond | col(c).contains(m)
    return cond


def created_date(createdat: str | Column = "createdat") -> Column:
    """The calendar date at the start of ``createdat``, or NULL.

    Valid text starts with a real ``yyyy-MM-dd`` date followed by nothing, a space or ``T``.
    """
    c = col(createdat)
    shape = c.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}") & (
        (F.length(c) == 10) | F.substring(c, 11, 1).isin(" ", "T")
    )
    return F.when(shape, F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))


def observed_at(createdat: str | Column = "createdat") -> Column:
    """Observation instant as UTC wall time (``TIMESTAMP_NTZ``).

    ``yyyy-MM-ddTHH:mm:ss.SSSZ`` and ``yyyy-MM-dd HH:mm:ss`` give their instant; any other text after
    a valid date gives midnight of that date.
    """
    c = col(createdat)
    day = created_date(c)
    iso = F.when(
        c.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}Z$") & (F.length(c) == 24),
        F.concat(F.substring(c, 1, 10), F.lit(" "), F.substring(c, 12, 12)).try_cast("timestamp_ntz"),
    )
    plain = F.when(
        c.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$") & (F.length(c) == 19),
        c.try_cast("timestamp_ntz"),
    )
    return F.when(day.isNotNull(), F.coalesce(iso, plain, day.cast("timestamp_ntz")))


def window_start(as_of: str, days: int = 7) -> Column:
    """Run window start, ``as_of`` minus ``days``, as ``yyyy-MM-dd`` text."""
    return F.date_format(F.date_sub(F.to_date(F.lit(as_of)), days), "yyyy-MM-dd")


def window_end(as_of: str) -> Column:
    return F.date_format(F.to_date(F.lit(as_of)), "yyyy-MM-dd")


def sorted_join(values: Column, sep: str = ", ") -> Column:
    """Sort an array of strings by code point and join it; NULL elements are dropped."""
    return F.array_join(F.array_sort(F.filter(values, lambda x: x.isNotNull())), sep)
