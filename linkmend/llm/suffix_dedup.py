"""Remove long byte strings that already stand in a document with a smaller id.

Sorting every suffix of a corpus by its first bytes would show all repeats as neighbours, but it moves
many times the corpus. As in difference-cover suffix sorting, a sample of positions comes first and the
other suffixes are ordered through it. The sample is chosen by content: of all short strings in a window,
the one with the smallest hash. So equal windows hold the same sample at the same distance.

1. Each sample is named by the text that its windows span. A name that an earlier document has settles all
   these windows at once. This covers nearly all of the text that copies share.
2. A sample whose short string also occurs inside other names leaves its windows open. Only those
   windows are named one by one and compared across documents.
3. All other windows are unique, because an equal one would share their sample.

Texts are UTF-8 bytes, a null text is empty, and matches never cross documents. Texts shorter than a
window lose nothing. Rows with equal ids don't count as earlier than each
other, and a null id counts as the smallest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkmend.llm.repeats import (
    by_document, by_share, code_lists, covered, flat, lookups, ordered_blocks, seen_before, shares_for, split_known,
    with_ids, without_ids,
)
from linkmend.llm.textcode import BYTE_CODES, Chunk, Spans, text_chunks
from linkmend.operators.joins import cut_lineage

# Names remembered for one short string; with more, its windows are compared one by one.
NAMES_PER_SAMPLE = 16


class Samples(NamedTuple):
    """For each sample of a chunk: hash of its short string, name, row, and first and last window."""

    short: np.ndarray
    name: np.ndarray
    row: np.ndarray
    first: np.ndarray
    last: np.ndarray
    spans: Spans


def _least_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def samples(chunk: Chunk, window: int, short: int) -> Samples:
    """Group a chunk's windows by the sampled short string that they hold."""
    spans, n, none = Spans(BYTE_CODES[chunk.data]), len(chunk.data), np.zeros(0, np.int64)
    if n < window:
        return Samples(none.view(np.uint64), none.view(np.uint64), none, none, none, spans)
    at = np.arange(n - short + 1)
    least = _least_ahead(spans.hashes(at, at + short), window - short + 1)
    row = np.repeat(np.arange(chunk.rows), np.diff(chunk.bounds))[:len(least)]
    start = np.flatnonzero(np.arange(len(least)) + window <= chunk.bounds[1:][row])
    least, row = least[start], row[start]
    new = np.ones(len(start), bool)
    new[1:] = (least[1:] != least[:-1]) | (start[1:] != start[:-1] + 1)
    head = np.flatnonzero(new)
    first, last = start[head], start[np.append(head[1:], len(start)) - 1] if len(head) else none
    return Samples(least[head], spans.hashes(first, last + window), row[head], first, last, spans)


def _emit_names(window: int, short: int, shares: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column("text")):
                s = samples(chunk, window, short)
                # Half a hash is enough to group samples: samples that share it by chance are only looked into.
                group = s.short.astype(np.uint32)
                ids = batch.column("doc_id").slice(chunk.first, chunk.rows)
                yield lookups(ids, s.row, s.short >> np.uint64(32), shares, short=group, name=s.name)

    return run


def _told(column: str, ids: pa.Array, lists: pa.Array) -> pa.RecordBatch:
    """Lists of names for one of the columns ``settled`` and ``open``, with nothing in the other."""
    empty = pa.ListArray.from_arrays(pa.array(np.zeros(len(ids) + 1, np.int32)), pa.array([], pa.int64()))
    return pa.record_batch([ids, *((lists, empty) if column == "settled" else (empty, lists))],
                           names=["doc_id", "settled", "open"])


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each document, names that an earlier one has (``settled``) and names to look into (``open``)."""
    short, name = np.zeros(0, np.uint32), np.zeros(0, np.uint64)
    owner, told = np.zeros(0, np.int64), np.zeros(0, bool)
    for block in ordered_blocks(batches, "short"):
        known, block = split_known(block)
        yield _told("settled", known.column("doc_id"), known.column("name"))
        new_short, row = flat(block.column("short"))
        ids, old = np.asarray(block.column("doc_id")), len(short)
        short, name = np.concatenate([short, new_short]), np.concatenate([name, flat(block.column("name"))[0]])
        owner, told = np.concatenate([owner, ids[row]]), np.concatenate([told, np.zeros(len(row), bool)])
        order = np.lexsort((name, short))  # stable: earlier documents stay first
        s, m = short[order], name[order]
        head = np.concatenate([np.ones(min(len(s), 1), bool), (s[1:] != s[:-1]) | (m[1:] != m[:-1])])
        least = owner[order][np.flatnonzero(head)][np.cumsum(head) - 1]
        settled = order[least < owner[order]]
        kept = order[head]
        group = np.cumsum(np.concatenate([np.ones(min(len(kept), 1), bool), short[kept][1:] != short[kept][:-1]])) - 1
        many = np.bincount(group)[group] > 1 if len(kept) else np.zeros(0, bool)
        opened = kept[many & ~told[kept]]
        told[opened] = True
        for column, which in (("settled", settled[settled >= old]), ("open", opened)):
            who, inverse = np.unique(owner[which], return_inverse=True)
            rows, _, (lists,) = code_lists(inverse, np.zeros(len(which), int), name[which])
            yield _told(column, pa.array(who[rows]), lists)
        place = np.arange(len(kept)) - np.searchsorted(group, group)
        kept = np.sort(kept[place < NAMES_PER_SAMPLE])
        short, name, owner, told = short[kept], name[kept], owner[kept], told[kept]


def _own(codes: np.ndarray, row: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Which codes stand in the list of their own row."""
    listed, of = flat(lists)
    return np.isin(codes ^ row.astype(np.uint64) << np.uint64(44), listed ^ of.astype(np.uint64) << np.uint64(44))


def _open_windows(s: Samples, chosen: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and row of every window of the chosen samples."""
    n = (s.last - s.first + 1)[chosen]
    start = np.repeat(s.first[chosen], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    return s.spans.hashes(start, start + window), start, np.repeat(s.row[chosen], n)


def _emit_windows(window: int, short: int, shares: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column("text")):
                s = samples(chunk, window, short)
                chosen = _own(s.name, s.row, batch.column("open").slice(chunk.first, chunk.rows))
                codes, _, row = _open_windows(s, chosen, window)
                ids = batch.column("doc_id").slice(chunk.first, chunk.rows)
                yield lookups(ids, row, codes >> np.uint64(32), shares, codes=codes)

    return run


def _remove(window: int, short: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, texts = [], [], []
            for chunk in text_chunks(batch.column("text")):
                lists = {c: batch.column(c).slice(chunk.first, chunk.rows) for c in ("settled", "open", "codes")}
                s = samples(chunk, window, short)
                whole = _own(s.name, s.row, lists["settled"])
                codes, start, row = _open_windows(s, _own(s.name, s.row, lists["open"]), window)
                start = start[_own(codes, row, lists["codes"])]
                gone = covered(len(chunk.data), np.concatenate([s.first[whole], start]),
                               np.concatenate([s.last[whole], start]) + window)
                for a, b in zip(chunk.bounds, chunk.bounds[1:]):
                    lost = gone[a:b]
                    kept = chunk.data[a:b][~lost].tobytes()
                    counts.append((b - a, int(lost.sum()), int((lost[1:] & ~lost[:-1]).sum() + lost[:1].sum())))
                    digests.append(hashlib.sha256(kept).hexdigest()), texts.append(kept)
            columns = np.array(counts, np.int64).reshape(-1, 3).T
            yield pa.record_batch([batch.column("doc_id"), *map(pa.array, columns), pa.array(digests, pa.string()),
                                   pa.array(texts, pa.binary())],
                                  names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return run


def remove_repeated_strings(docs: DataFrame, window: int = 50, short: int = 20) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept)`` for every row of ``(doc_id long, text)``.

    A byte goes if any string of ``window`` bytes around it also starts in a document with a smaller id.
    ``kept`` holds the remaining bytes, which need not be valid UTF-8.
    """
    docs = with_ids(docs)
    shares = shares_for(docs, (window - short + 2) / 2)
    names = docs.mapInArrow(_emit_names(window, short, shares), "doc_id long, deal int, known boolean, short array<int>, name array<long>")
    settled = cut_lineage(by_share(names, shares, _settle, "doc_id long, settled array<long>, open array<long>"))
    marked = by_document(docs, settled, ["settled", "open"])
    coded = marked.where(F.size("open") > 0).select("doc_id", "text", "open").mapInArrow(
        _emit_windows(window, short, shares), "doc_id long, deal int, known boolean, codes array<long>")
    found = settled.withColumn("codes", F.array().cast("array<long>")).unionByName(
        seen_before(coded, shares), allowMissingColumns=True)
    return without_ids(by_document(docs, found, ["settled", "open", "codes"]).mapInArrow(
        _remove(window, short),
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"))
