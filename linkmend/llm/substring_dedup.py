"""Remove long word passages that already stand in a document with a smaller id.

Every window of a fixed number of consecutive words gets a rolling hash. Windows that also occur in an
earlier document are found for the whole corpus at once, and overlapping ones merge into maximal removed
intervals. Windows are judged on the texts as given, so the result doesn't depend on the order of work.

Words are runs of anything but ASCII white space. Documents shorter than a window, empty and null texts
lose nothing. Rows with equal ids don't count as earlier than each
other, and a null id counts as the smallest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linkmend.llm.repeats import by_document, covered, flat, lookups, seen_before, shares_for, with_ids, without_ids
from linkmend.llm.textcode import Chunk, Spans, find_words, text_chunks, word_hashes


def _windows(chunk: Chunk, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, object]:
    """Hash, first word and row of every window of a chunk, and the chunk's words."""
    words = find_words(chunk.data, chunk.bounds)
    n = np.diff(words.rows)
    row = np.repeat(np.arange(chunk.rows), n)
    first = np.flatnonzero(np.arange(len(row)) + size <= words.rows[1:][row])
    return Spans(word_hashes(chunk.data, words)).hashes(first, first + size), first, row[first], words


def _emit(size: int, shares: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column("text")):
                codes, _, row, _ = _windows(chunk, size)
                ids = batch.column("doc_id").slice(chunk.first, chunk.rows)
                yield lookups(ids, row, codes >> np.uint64(32), shares, codes=codes)

    return run


def _remove(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, digests, kept_texts = [], [], [], []
            for chunk in text_chunks(batch.column("text")):
                repeated, of = flat(batch.column("codes").slice(chunk.first, chunk.rows))
                codes, first, row, words = _windows(chunk, size)
                # A code counts for its own document only, so codes are compared together with their rows.
                own = np.isin(codes ^ row.astype(np.uint64) << np.uint64(44), repeated ^ of.astype(np.uint64) << np.uint64(44))
                gone = covered(len(words.starts), first[own], first[own] + size)
                data = chunk.data.tobytes()
                for i in range(chunk.rows):
                    a, b = words.rows[i], words.rows[i + 1]
                    keep = np.flatnonzero(~gone[a:b]) + a
                    text = b" ".join([data[s:e] for s, e in zip(words.starts[keep].tolist(), words.ends[keep].tolist())])
                    n_words.append(b - a), n_removed.append(b - a - len(keep))
                    digests.append(hashlib.sha256(text).hexdigest()), kept_texts.append(text.decode())
            yield pa.record_batch([batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                                   pa.array(digests, pa.string()), pa.array(kept_texts, pa.string())],
                                  names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])

    return run


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept_sha256, kept_text)`` for every row of ``(doc_id long, text)``.

    ``kept_text`` has the remaining words with one space between them.
    """
    docs = with_ids(docs)
    shares = shares_for(docs, 6)
    coded = docs.mapInArrow(_emit(window, shares), "doc_id long, deal int, known boolean, codes array<long>")
    joined = by_document(docs, seen_before(coded, shares), ["codes"])
    return without_ids(joined.mapInArrow(
        _remove(window), "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"))
