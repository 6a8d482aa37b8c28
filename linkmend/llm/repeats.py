"""Find content that already stands in a document with a smaller id, over any number of documents.

Content is given as lists of 64-bit codes for each document. Codes are dealt into shares by value, and every
share is read by rising document id. So the first document with a code is the smallest, and a task
needs to remember each distinct code of one share once, however many documents have it. Codes that several
documents of one piece of input share are settled there, and only the first of them is looked up among all others.
The number of shares follows the corpus, the number of tasks only up to a limit: then a task works through several
shares, one after the other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkmend.llm.textcode import mix

CODES_PER_SHARE = 4_000_000
CODES_PER_BLOCK = 2_000_000
# Small corpora are spread over this many shares as well.
LEAST_SHARES = 32
MOST_TASKS = 20_000
_LEAST_ID = -(2**63)


def with_ids(docs: DataFrame) -> DataFrame:
    """``(doc_id long, text)`` with a null id as the smallest possible one."""
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_LEAST_ID)).alias("doc_id"), "text")


def without_ids(result: DataFrame) -> DataFrame:
    """Undo what ``with_ids`` did to null ids."""
    return result.withColumn("doc_id", F.nullif(F.col("doc_id"), F.lit(_LEAST_ID)))


def shares_for(docs: DataFrame, bytes_per_code: float) -> int:
    """Into how many shares the codes of all texts are dealt, if there is one for so many bytes of text."""
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    return max(LEAST_SHARES, int(size / bytes_per_code / CODES_PER_SHARE))


def code_lists(rows: np.ndarray, deal: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[pa.Array]]:
    """Group parallel code columns by ``(deal, row)``: the groups' rows, their deals and their lists of codes."""
    order = np.lexsort((rows, deal))
    rows, deal = rows[order], deal[order]
    first = np.flatnonzero(np.concatenate([np.ones(min(len(rows), 1), bool),
                                           (rows[1:] != rows[:-1]) | (deal[1:] != deal[:-1])]))
    offsets = pa.array(np.append(first, len(rows)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(offsets, pa.array(c[order].view(f"i{c.itemsize}"))) for c in columns]
    return rows[first], deal[first], lists


def in_smaller(codes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Which codes also belong to a smaller owner among the given ones."""
    order = np.lexsort((owners, codes))
    new = np.ones(len(codes), bool)
    new[1:] = codes[order[1:]] != codes[order[:-1]]
    least = owners[order[new]][np.cumsum(new) - 1]
    found = np.zeros(len(codes), bool)
    found[order] = least < owners[order]
    return found


def lookups(ids: pa.Array, rows: np.ndarray, deal: np.ndarray, shares: int, **columns: np.ndarray) -> pa.RecordBatch:
    """``(doc_id, deal, known, *columns)``: a chunk's codes by document and by the share that ``deal`` gives them.

    The last column holds the codes to look up. Those that a smaller id of the same chunk has are
    ``known`` and dealt by document, so a passage of very many documents doesn't gather in one share.
    """
    owners = np.asarray(ids)[rows]
    known = in_smaller(list(columns.values())[-1], owners)
    share = np.where(known, mix(owners.view(np.uint64)), deal) % np.uint64(shares)
    rows, group, lists = code_lists(rows, share.astype(np.int64) * 2 + known, *columns.values())
    return pa.record_batch([ids.take(pa.array(rows)), pa.array((group // 2).astype(np.int32)), pa.array(group % 2 == 1), *lists],
                           names=["doc_id", "deal", "known", *columns])


def split_known(block: pa.RecordBatch) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """The rows with settled codes and those with codes to look up."""
    return block.filter(block.column("known")), block.filter(pc.invert(block.column("known")))


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All codes of a column of lists, and the row of each."""
    sizes = np.asarray(column.value_lengths().fill_null(0))
    codes = np.asarray(column.flatten())
    return codes.view(f"u{codes.itemsize}"), np.repeat(np.arange(len(column)), sizes)


def ordered_blocks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Consecutive batches joined until they hold enough codes to be worth one sort."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += len(batch.column(column).flatten())
        if size >= CODES_PER_BLOCK:
            yield pa.concat_batches(held)
            held, size = [], 0
    if held:
        yield pa.concat_batches(held)


def _cut_at_shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        deal = np.asarray(batch.column("deal"))
        bounds = [0, *(np.flatnonzero(deal[1:] != deal[:-1]) + 1), len(deal)]
        for a, b in zip(bounds, bounds[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def by_share(
    coded: DataFrame, shares: int, settle: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str,
) -> DataFrame:
    """Apply ``settle`` to the rows of each share (column ``deal``) by itself, in the order of ``doc_id``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, share in groupby(_cut_at_shares(batches), lambda batch: batch.column("deal")[0].as_py()):
            yield from settle(share)

    tasks = coded.repartitionById(min(shares, MOST_TASKS), F.col("deal"))
    return tasks.sortWithinPartitions("deal", "doc_id").mapInArrow(run, schema)


def _seen_before(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known, owner = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for block in ordered_blocks(batches, "codes"):
        settled, block = split_known(block)
        yield settled.select(["doc_id", "codes"])
        codes, row = flat(block.column("codes"))
        ids = np.asarray(block.column("doc_id"))
        own = ids[row]
        distinct, first, back = np.unique(codes, return_index=True, return_inverse=True)
        least = own[first]
        if len(known):
            at = np.minimum(np.searchsorted(known, distinct), len(known) - 1)
            old = known[at] == distinct
            least = np.where(old, np.minimum(owner[at], least), least)
            distinct_new, owner_new = distinct[~old], least[~old]
            place = np.searchsorted(known, distinct_new)
            known, owner = np.insert(known, place, distinct_new), np.insert(owner, place, owner_new)
        else:
            known, owner = distinct, least
        again = least[back] < own
        rows, _, (lists,) = code_lists(row[again], np.zeros(int(again.sum()), int), codes[again])
        yield pa.record_batch([pa.array(ids[rows]), lists], names=["doc_id", "codes"])


def seen_before(coded: DataFrame, shares: int) -> DataFrame:
    """``(doc_id, codes)``: each document's codes that also occur in a document with a smaller id.

    ``coded`` has the rows of ``lookups``. A document can have several rows, before and after.
    """
    return by_share(coded, shares, _seen_before, "doc_id long, codes array<long>")


def covered(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``n`` places lie in any of the given ranges."""
    change = np.bincount(starts, minlength=n + 1).astype(np.int64) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(change[:n]) > 0


def by_document(docs: DataFrame, found: DataFrame, columns: list[str]) -> DataFrame:
    """``(doc_id, text)`` with each document's lists of codes in ``columns`` joined into one, empty if none."""
    lists = found.groupBy(F.col("doc_id").alias("found_id")).agg(*(F.flatten(F.collect_list(c)).alias(c) for c in columns))
    joined = docs.select("doc_id", "text").join(lists, F.col("doc_id") == F.col("found_id"), "left")
    return joined.select("doc_id", "text", *(F.coalesce(c, F.array().cast("array<long>")).alias(c) for c in columns))
