"""Vectorised views of a batch of texts: bytes, words and rolling hashes, without per-word Python.

An Arrow string column already holds all its texts in one UTF-8 buffer. ``text_chunks`` hands that
buffer out in bounded pieces, and the functions here find words and hash them for a whole piece at
once. A piece never splits a text, so only a single very long text can exceed the bound.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
SPACES = b" \t\n\x0b\x0c\r"
IS_SPACE = np.isin(np.arange(256), np.frombuffer(SPACES, np.uint8))
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256).astype(np.uint64)


class Chunk(NamedTuple):
    """Consecutive rows of a batch: ``data`` holds their bytes, row i is ``data[bounds[i]:bounds[i + 1]]``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1


def text_chunks(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Pieces of a string column of about ``max_bytes``; a null text counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    ends = ends.astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(ends, ends[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Chunk(first, raw[ends[first]:ends[last]], ends[first:last + 1] - ends[first])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class Spans:
    """Hashes of any spans of a sequence of 64-bit codes, from one pass of prefix sums (Rabin-Karp)."""

    def __init__(self, codes: np.ndarray):
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * _powers(_BASE, len(codes)), out=self._sums[1:])
        self._shift = _powers(_INVERSE, len(codes) + 1)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._shift[starts])


class Words(NamedTuple):
    """All words of a chunk in order; row i owns words ``rows[i]`` to ``rows[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def find_words(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Maximal runs of bytes other than ASCII white space; words never cross rows."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(IS_SPACE[data], out=inside[1:-1])
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    opens[edges] |= inside[1:-1][edges]
    closes[edges - 1] |= inside[1:-1][edges - 1]
    starts = np.flatnonzero(opens)
    return Words(starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, bounds))


def word_hashes(data: np.ndarray, words: Words, block: int = CHUNK_BYTES) -> np.ndarray:
    """A 64-bit hash of each word's bytes, equal to that of ``Spans`` over the bytes' codes.

    The bytes are summed in blocks of which only the sums at word ends are kept, so a very long text needs
    memory for its words, not for several numbers a byte. A word may cross any number of blocks.
    """
    power, inverse = _powers(_BASE, min(block, len(data)) + 1), _powers(_INVERSE, min(block, len(data)) + 1)
    before, after, shift = (np.zeros(len(words.starts), np.uint64) for _ in range(3))
    total, scale, unscale = np.uint64(0), np.ones(1, np.uint64), np.ones(1, np.uint64)
    for at in range(0, len(data), block):
        codes = BYTE_CODES[data[at:at + block]]
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * power[:len(codes)], out=sums[1:])
        sums = sums * scale + total
        first = slice(*np.searchsorted(words.starts, [at, at + len(codes)]))
        last = slice(*np.searchsorted(words.ends, [at + 1, at + len(codes) + 1]))
        before[first] = sums[words.starts[first] - at]
        shift[first] = inverse[words.starts[first] - at] * unscale
        after[last] = sums[words.ends[last] - at]
        total, scale, unscale = sums[-1], scale * power[len(codes)], unscale * inverse[len(codes)]
    return mix((after - before) * shift)


def per_row_sums(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum of ``values`` for each row, where row i owns items ``rows[i]`` to ``rows[i + 1]``."""
    sums = np.zeros(len(values) + 1, np.int64 if values.dtype.kind in "biu" else np.float64)
    np.cumsum(values, out=sums[1:])
    return sums[rows[1:]] - sums[rows[:-1]]


def texts(docs, key: str = "doc_id"):
    """The two columns that operators work on, whatever else the table holds."""
    return docs.select(key, "text")
