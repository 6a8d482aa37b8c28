"""Live fetch stages: the only Python stages. Everything downstream is DataFrame logic.

A fetcher is any picklable callable ``url -> (status, body, error)``: ``status`` is None when no
response arrived, ``error`` describes a failed request. Rows are partitioned by shop so requests
to one host stay in one task, which caps concurrent requests per host at ``per_task``.
"""

from __future__ import annotations

import functools
import ssl
import urllib.error
import urllib.request
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkmend.functions.columns import HTTP_PREFIX, HTTPS_PREFIX

Fetcher = Callable[[str], tuple]
# Tasks that share the requests; a fixed number, since few bytes of URLs can mean hours of waiting.
TASKS = 200
# Answers are handed to Spark in portions of so many rows or characters, whichever comes first.
PORTION_ROWS, PORTION_TEXT = 1_000, 4 << 20


@functools.cache
def _opener(verify_tls: bool) -> urllib.request.OpenerDirector:
    """One opener for all requests of a Python worker: reading the trusted certificates takes longer than many requests."""
    context = ssl.create_default_context() if verify_tls else ssl._create_unverified_context()
    return urllib.request.build_opener(urllib.request.HTTPSHandler(context=context))


def url_fetcher(timeout: float = 5.0, verify_tls: bool = True, with_body: bool = True,
                user_agent: str = "linkmend/1.0") -> Fetcher:
    """GET with a timeout and TLS verification; redirects are followed and the final status kept.

    The fetcher is a closure so it travels to the Python workers by value.
    """

    def fetch(url: str) -> tuple:
        request = urllib.request.Request(url, headers={"User-Agent": user_agent})
        try:
            with _opener(verify_tls).open(request, timeout=timeout) as r:
                body = r.read().decode("utf-8", "replace") if with_body else None
                return r.status, body, None
        except urllib.error.HTTPError as e:
            return e.code, None, None
        except Exception as e:  # any failed request counts as no response
            return None, None, f"{type(e).__name__}: {e}"

    return fetch


def probe_live(sample: DataFrame, fetcher: Fetcher | None = None, per_task: int = 4,
               tasks: int = TASKS) -> DataFrame:
    """GET ``https://www.<url>``; on no response or a 4xx/5xx, GET ``http://www.<url>``."""
    fetch = fetcher or url_fetcher(with_body=False)
    https_prefix, http_prefix = HTTPS_PREFIX, HTTP_PREFIX

    def probe_one(url: str) -> tuple:
        https = fetch(https_prefix + url)[0]
        failed = https is None or 400 <= https <= 599
        http = fetch(http_prefix + url)[0] if failed else None
        return https, http

    def run(batches):
        rows = ((url, domain) for pdf in batches for url, domain in zip(pdf["url"], pdf["domain"]))
        for part in portions((*row, *answer) for row, answer in answered(rows, probe_one, per_task)):
            url, domain, https, http = zip(*part)
            yield pd.DataFrame({"url": url, "domain": domain, "https_status": pd.array(https, dtype="Int32"),
                                "http_status": pd.array(http, dtype="Int32")})

    schema = "url string, domain string, https_status int, http_status int"
    return sample.select("url", "domain").repartition(tasks, "domain").mapInPandas(run, schema)


def answered(rows: Iterable[tuple], ask: Callable[[str], tuple], at_once: int) -> Iterator[tuple[tuple, tuple]]:
    """Each row with the answer for its first value, in order, with ``at_once`` requests under way.

    The next request starts only when an answer was taken, so no more than ``at_once`` answers are held.
    """
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        waiting: deque = deque()
        for row in rows:
            if len(waiting) == at_once:
                first, answer = waiting.popleft()
                yield first, answer.result()
                del answer
            waiting.append((row, pool.submit(ask, row[0])))
        while waiting:
            first, answer = waiting.popleft()
            yield first, answer.result()
            del answer


def portions(rows: Iterable[tuple], most_rows: int = PORTION_ROWS, most_text: int = PORTION_TEXT) -> Iterator[list[tuple]]:
    """Rows in lists that end as soon as they hold so many rows or characters."""
    part, size = [], 0
    for row in rows:
        part.append(row)
        size += sum(len(x) for x in row if isinstance(x, str))
        if len(part) >= most_rows or size >= most_text:
            yield part
            part, size = [], 0
    if part:
        yield part


def probe_links(links: DataFrame, fetcher: Fetcher | None = None, per_task: int = 4, tasks: int = TASKS) -> DataFrame:
    """``(url, status)`` for each distinct full ``url`` of ``links (domain, url)``; NULL if nothing answered."""
    fetch = fetcher or url_fetcher(with_body=False)

    def run(batches):
        rows = ((url,) for pdf in batches for url in pdf["request_url"])
        for part in portions((url, answer[0]) for (url,), answer in answered(rows, fetch, per_task)):
            url, status = zip(*part)
            yield pd.DataFrame({"url": url, "status": pd.array(status, dtype="Int32")})

    distinct = one_per_url(links.where("url is not null").select("domain", F.col("url").alias("request_url")))
    return distinct.repartition(tasks, "domain").mapInPandas(run, "url string, status int")


def one_per_url(wanted: DataFrame) -> DataFrame:
    """``(domain, request_url)`` with each URL once, under the smallest shop that wants it."""
    return wanted.groupBy("request_url").agg(F.min("domain").alias("domain")).select("domain", "request_url")


def fetch_documents(urls: DataFrame, fetcher: Fetcher | None = None, per_task: int = 4,
                    tasks: int = TASKS) -> DataFrame:
    """Download each distinct ``request_url`` once: adds ``status``, ``body``, ``error``.

    A URL that several shops want is fetched under the smallest ``domain``. Bodies are handed on as they
    arrive, so a task holds a few of them at a time, however many it fetches.
    """
    fetch = fetcher or url_fetcher()

    def run(batches):
        rows = ((url, domain) for pdf in batches for url, domain in zip(pdf["request_url"], pdf["domain"]))
        for part in portions((*row, *answer) for row, answer in answered(rows, fetch, per_task)):
            url, domain, status, body, error = zip(*part)
            yield pd.DataFrame({"domain": domain, "request_url": url, "status": pd.array(status, dtype="Int32"),
                                "body": body, "error": error})

    schema = "domain string, request_url string, status int, body string, error string"
    return one_per_url(urls).repartition(tasks, "domain").mapInPandas(run, schema)
