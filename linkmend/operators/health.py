"""Link health: sampling stored URLs, judging them from probe answers, voting per shop."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkmend.functions.columns import HTTP_PREFIX, HTTPS_PREFIX, https_failed, is_broken
from linkmend.operators.joins import checked_broadcast


def sample_key(seed: int | str) -> F.Column:
    """Seeded sort key: lowercase hex MD5 of ``'<seed>:' || url``; the same under any partitioning."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col("url")))


def sample_per_domain(eligible: DataFrame, k: int = 10, seed: int | str = 42) -> DataFrame:
    """Up to ``k`` rows per domain, in seeded hash order then URL order; repeats are separate rows.

    ``row_number() <= k`` becomes a per-partition group limit before the shuffle, so even a shop
    holding a large share of all rows sends only ``k`` rows per map task.
    """
    w = Window.partitionBy("domain").orderBy(sample_key(seed), F.col("url"))
    return (
        eligible.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= k)
        .select("url", "domain")
    )


def probe_answers(responses: DataFrame) -> DataFrame:
    """One row per stored URL with its HTTPS and HTTP answers.

    Repeated answer rows are copies and count once. ``has_https``/``has_http`` tell an answer row
    with a NULL status (request made, no response) from no row at all. One aggregation over the
    responses replaces two joins against them.
    """
    url = F.col("request_url")
    scheme = (
        F.when(url.startswith(HTTPS_PREFIX), F.lit("https")).when(url.startswith(HTTP_PREFIX), F.lit("http"))
    )
    stored = (
        F.when(scheme == "https", F.substring(url, len(HTTPS_PREFIX) + 1, 1 << 30))
        .when(scheme == "http", F.substring(url, len(HTTP_PREFIX) + 1, 1 << 30))
    )
    return (
        responses.select(stored.alias("url"), scheme.alias("scheme"), "status")
        .where(F.col("scheme").isNotNull())
        .groupBy("url")
        .agg(
            F.max(F.when(F.col("scheme") == "https", F.col("status"))).alias("https_answer"),
            F.max(F.when(F.col("scheme") == "http", F.col("status"))).alias("http_answer"),
            F.count_if(F.col("scheme") == "https").alias("n_https"),
            F.count_if(F.col("scheme") == "http").alias("n_http"),
        )
        .select(
            "url",
            "https_answer",
            "http_answer",
            (F.col("n_https") > 0).alias("has_https"),
            (F.col("n_http") > 0).alias("has_http"),
        )
    )


def judge(urls: DataFrame, answers: DataFrame, keep_rows: bool = False) -> DataFrame:
    """Attach probe statuses and the verdict to each ``(url, domain)`` row, one output row per input row.

    The HTTP answer counts only when HTTPS failed (no answer or 4xx/5xx); otherwise the retry was
    never made and ``http_status`` is NULL.
    """
    joined = urls.join(answers, "url", "left")
    https = F.col("https_answer")
    http = F.when(https_failed(https), F.col("http_answer"))
    cols = [
        "url",
        "domain",
        https.alias("https_status"),
        http.alias("http_status"),
        is_broken(https, http).alias("is_broken"),
    ]
    if keep_rows:
        cols.append(F.coalesce(F.col("has_https") | F.col("has_http"), F.lit(False)).alias("answered_row"))
    return joined.select(*cols)


def probe_requests(urls: DataFrame) -> DataFrame:
    """Both request URLs (HTTPS and HTTP, with ``www.``) of each distinct stored URL."""
    return urls.select(
        F.explode(F.array(F.concat(F.lit(HTTPS_PREFIX), "url"), F.concat(F.lit(HTTP_PREFIX), "url"))).alias(
            "request_url"
        )
    ).distinct()


def probe_urls(sample: DataFrame, responses: DataFrame) -> DataFrame:
    """Recorded HTTPS/HTTP answers and the broken verdict for each sampled URL.

    Only the answers to the sample's own requests are aggregated: the request set (two per sampled
    URL) is broadcast after a size check and filters the responses where they are read, so the
    full answer table is never shuffled for a ten-URL-per-shop sample.
    """
    wanted = checked_broadcast(probe_requests(sample))
    return judge(sample, probe_answers(responses.join(wanted, "request_url", "left_semi")))


def domain_vote(verdicts: DataFrame, ratio: float = 0.5) -> DataFrame:
    """A shop needs fixing when its broken count reaches ``ceil(n_sampled * ratio)``; ties are broken."""
    return (
        verdicts.groupBy("domain")
        .agg(F.count(F.lit(1)).alias("n_sampled"), F.count_if(F.col("is_broken")).alias("n_broken"))
        .withColumn("needs_fix", F.col("n_broken") >= F.ceil(F.col("n_sampled") * F.lit(ratio)))
    )


def stored_urls(products: DataFrame) -> DataFrame:
    """Distinct non-null ``(url, domain)`` pairs of the stored products."""
    return (
        products.select("url", "domain")
        .where(F.col("url").isNotNull() & F.col("domain").isNotNull())
        .distinct()
    )


def url_verdicts(products: DataFrame, responses: DataFrame, keep_rows: bool = False) -> DataFrame:
    """Verdict of every distinct stored URL of every shop, not only the sample.

    The stored rows are joined first and deduplicated after: every output column depends only on
    ``(url, domain)``, and the join's partitioning by ``url`` already groups equal rows, so each
    side is shuffled once instead of the stored URLs twice.
    """
    urls = products.select("url", "domain").where(F.col("url").isNotNull() & F.col("domain").isNotNull())
    return judge(urls, probe_answers(responses), keep_rows=keep_rows).distinct()


def full_domain_broken_rate(verdicts: DataFrame) -> DataFrame:
    return (
        verdicts.groupBy("domain")
        .agg(F.count(F.lit(1)).alias("n_urls"), F.count_if(F.col("is_broken")).alias("n_broken"))
        .withColumn("broken_share", F.col("n_broken").cast("double") / F.col("n_urls"))
    )


def sample_vote_agreement(vote: DataFrame, rate: DataFrame, ratio: float = 0.5) -> DataFrame:
    """Does the sampled vote agree with the vote over all stored URLs?"""
    full_flag = F.col("n_broken") >= F.ceil(F.col("n_urls") * F.lit(ratio))
    return (
        vote.select("domain", F.col("needs_fix").alias("sample_flag"))
        .join(rate.select("domain", full_flag.alias("full_flag"), "broken_share"), "domain")
        .select(
            "domain",
            "sample_flag",
            "full_flag",
            (F.col("sample_flag") == F.col("full_flag")).alias("agree"),
            "broken_share",
        )
    )


def probe_status_breakdown(verdicts: DataFrame) -> DataFrame:
    """Stored URLs per shop and (HTTPS, HTTP) answer pair; NULLs form their own groups."""
    return (
        verdicts.groupBy("domain", "https_status", "http_status")
        .agg(F.max("is_broken").alias("is_broken"), F.count(F.lit(1)).alias("n_urls"))
        .select("domain", "https_status", "http_status", "is_broken", "n_urls")
    )


def unanswered_probe_urls(verdicts_with_rows: DataFrame) -> DataFrame:
    """Stored URLs where neither probe got a response; ``answered_row`` tells if any row was recorded."""
    return verdicts_with_rows.where(F.col("https_status").isNull() & F.col("http_status").isNull()).select(
        "url", "domain", "answered_row"
    )


def working_urls(products: DataFrame, responses: DataFrame, mapping: DataFrame) -> DataFrame:
    """``id, link, source`` for each stored product: a stored URL that works, else its mapped link, else none."""
    stored = products.select("url", F.col("id").alias("domain")).where("url is not null").distinct()
    link = F.concat(F.when(https_failed(F.col("https_status")), HTTP_PREFIX).otherwise(HTTPS_PREFIX), "url")
    working = (
        judge(stored, probe_answers(responses)).where(~F.col("is_broken"))
        .groupBy(F.col("domain").alias("id")).agg(F.min(F.struct("url", link.alias("link")))["link"].alias("stored_link"))
    )
    mapped = mapping.select("id", F.col("url").alias("mapped_link"))
    source = F.when(F.col("stored_link").isNotNull(), "stored").when(F.col("mapped_link").isNotNull(), "mapped")
    return (
        products.select("id").distinct().join(working, "id", "left").join(mapped, "id", "left")
        .select("id", F.coalesce("stored_link", "mapped_link").alias("link"), source.otherwise("none").alias("source"))
    )
