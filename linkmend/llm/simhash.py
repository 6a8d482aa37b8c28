"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint holds, for each of 64 bits, the majority over the hashes of the text's word shingles. Two
documents are linked if their fingerprints differ in at most a few bits, and components of links are
groups of near-duplicates.

Links are found on distinct fingerprints only. The 64 bits are cut into one block more than bits may
differ, so linked fingerprints agree on a whole block; those that share a block meet in one task. There
a binary trie is joined with itself: pairs of nodes are followed downwards together while the bits on
which their paths differ stay within the budget. Pairs of subtrees that are already connected are not
followed, and each group returns only enough links to connect its members, so a large family of copies
costs neither all its pairs nor their output.

A null text and a text without words have the fingerprint zero and are linked like any other. Rows with
equal ids are kept and share a component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkmend.llm.textcode import IS_SPACE, LOWER, Chunk, find_words, text_chunks, texts
from linkmend.operators.graph import star_components
from linkmend.operators.joins import cut_lineage

SEED = 42
VALUES_PER_TASK = 50_000
SHINGLES_AT_ONCE = 1 << 16


def _joined_words(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased words with one space between them: bytes, word starts, word ends, rows' bounds in words."""
    data = LOWER[chunk.data]
    words = find_words(data, chunk.bounds)
    keep = ~IS_SPACE[data]
    inner = np.ones(len(words.starts), bool)
    inner[words.rows[:-1][np.diff(words.rows) > 0]] = False
    gaps = words.starts[inner] - 1
    data[gaps] = 32
    keep[gaps] = True
    sizes = words.ends - words.starts
    starts = np.cumsum(sizes + inner) - sizes
    return data[keep], starts, starts + sizes, words.rows


def fingerprints_of(chunk: Chunk, shingle: int) -> np.ndarray:
    """The 64-bit fingerprint of each text: bit set if it is in over half of the shingles' hashes.

    Shingles are hashed in portions, so a very long text needs little more memory than its words.
    """
    data, starts, ends, rows = _joined_words(chunk)
    view, digest = memoryview(data), xxhash.xxh64_intdigest
    n = np.diff(rows)
    count = np.where(n > 0, np.maximum(n - shingle + 1, 1), 0)
    bounds = np.concatenate([[0], np.cumsum(count)])
    ones = np.zeros((chunk.rows, 64), np.int32)
    for at in range(0, bounds[-1], SHINGLES_AT_ONCE):
        number = np.arange(at, min(at + SHINGLES_AT_ONCE, bounds[-1]))
        row = np.searchsorted(bounds, number, "right") - 1
        first = rows[row] + number - bounds[row]
        last = np.minimum(first + shingle, rows[row + 1]) - 1
        hashes = np.fromiter((digest(view[a:b], SEED) for a, b in zip(starts[first].tolist(), ends[last].tolist())), np.uint64, len(row))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        heads = np.flatnonzero(np.diff(row, prepend=-1))
        ones[row[heads]] += np.add.reduceat(bits, heads, axis=0, dtype=np.int32)
    return np.packbits(2 * ones > count[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``(doc_id, bits)`` for every row of ``(doc_id, text)``; ``bits`` is the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprints_of(c, shingle) for c in text_chunks(batch.column("text"), 1 << 19)]
            bits = np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64)
            yield pa.record_batch([batch.column("doc_id"), pa.array(bits)], names=["doc_id", "bits"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return texts(docs).mapInArrow(run, f"doc_id {key}, bits long")


def _components(n: int, a: np.ndarray, b: np.ndarray, label: np.ndarray | None = None) -> np.ndarray:
    """The smallest connected index for each of ``n`` items, continuing from earlier labels."""
    label = np.arange(n) if label is None else label
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


class _Trie:
    """A binary trie over sorted values: a node at depth d is a run of values that agree on the top d bits."""

    def __init__(self, values: np.ndarray, budget: int):
        self.values, self.budget = values, budget
        self.label = np.arange(len(values))

    def connect(self, a: np.ndarray, b: np.ndarray) -> None:
        self.label = _components(len(self.values), a, b, self.label)

    def link_neighbours(self) -> None:
        """Connect values that are next to each other under any rotation, which settles most of a dense family."""
        for turn in range(0, 64, 8):
            turned = self.values << np.uint64(turn) | self.values >> np.uint64((64 - turn) % 64)
            order = np.argsort(turned)
            close = np.bitwise_count(self.values[order[1:]] ^ self.values[order[:-1]]) <= self.budget
            self.connect(order[1:][close], order[:-1][close])

    def join_itself(self, depth: int = 0, most_pairs: int = 1 << 20) -> None:
        """Join every node at ``depth`` with itself, following pairs of nodes down to values within the budget."""
        n = len(self.values)
        top = self.values >> np.uint64(64 - depth) if depth else np.zeros(n, np.uint64)
        cuts = np.flatnonzero(np.diff(top)) + 1
        lo, hi = np.concatenate([[0], cuts]), np.concatenate([cuts, [n]])
        stack = [(depth, np.column_stack([lo, hi, lo, hi, np.zeros_like(lo)])[hi - lo > 1])]
        while stack:
            depth, pairs = stack.pop()
            changes = np.flatnonzero(np.diff(self.label, prepend=-1)) if n else np.zeros(0, int)
            run = np.searchsorted(changes, np.arange(n), "right")
            lo, hi, lo2, hi2, _ = pairs.T
            one = (run[lo] == run[hi - 1]) & (run[lo2] == run[hi2 - 1]) & (self.label[lo] == self.label[lo2])
            pairs = pairs[~one]
            small = (pairs[:, 1] - pairs[:, 0] == 1) & (pairs[:, 3] - pairs[:, 2] == 1)
            self._link_values(pairs[small])
            pairs = pairs[~small]
            if not len(pairs) or depth == 64:
                continue
            if len(pairs) > most_pairs:
                stack += [(depth, half) for half in np.array_split(pairs, 2)]
                continue
            stack.append((depth + 1, self._children(pairs, depth)))

    def _link_values(self, pairs: np.ndarray) -> None:
        a, b = pairs[:, 0], pairs[:, 2]
        close = np.bitwise_count(self.values[a] ^ self.values[b]) <= self.budget
        self.connect(a[close], b[close])

    def _children(self, pairs: np.ndarray, depth: int) -> np.ndarray:
        ones = np.concatenate([[0], np.cumsum(self.values >> np.uint64(63 - depth) & np.uint64(1))]).astype(np.int64)
        lo, hi, lo2, hi2, differ = pairs.T
        cut, cut2 = hi - (ones[hi] - ones[lo]), hi2 - (ones[hi2] - ones[lo2])
        same = lo == lo2
        found = []
        for a, b, c, d, more in ((lo, cut, lo2, cut2, 0), (cut, hi, cut2, hi2, 0), (lo, cut, cut2, hi2, 1), (cut, hi, lo2, cut2, 1)):
            keep = (a < b) & (c < d) & (differ + more <= self.budget)
            if more and a is cut:
                keep &= ~same
            found.append(np.column_stack([a, b, c, d, differ + more])[keep])
        return np.concatenate(found)


def near_links(bits: np.ndarray, budget: int, turn: int = 0, agree: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all values within ``budget`` bits of each other, directly or in chains.

    Of these pairs, only those that agree on ``agree`` bits, the top ones after turning left by ``turn``,
    are sure to be connected.
    """
    left, right = np.uint64(turn % 64), np.uint64((64 - turn) % 64)
    values = bits.view(np.uint64)
    trie = _Trie(np.unique(values << left | values >> right), budget)
    trie.link_neighbours()
    trie.join_itself(agree)
    moved = np.flatnonzero(trie.label != np.arange(len(trie.label)))
    back = (trie.values >> left | trie.values << right).view(np.int64)
    return back[moved], back[trie.label[moved]]


def near_duplicates(docs: DataFrame, shingle: int = 4, most_bits: int = 4) -> DataFrame:
    """``(doc_id, bits, component_id)`` for every row of ``(doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most ``most_bits`` differing bits.
    """
    marked = cut_lineage(fingerprints(docs, shingle))
    distinct = cut_lineage(marked.groupBy("bits").agg(F.min("doc_id").alias("first")))
    edges = [64 * i // (most_bits + 1) for i in range(most_bits + 2)]
    deal = max(1, distinct.count() // VALUES_PER_TASK)
    blocks = F.array(*(
        F.struct(F.lit(i).alias("block"), F.pmod(F.hash(
            F.shiftrightunsigned("bits", a).bitwiseAND(F.lit((1 << (b - a)) - 1))), F.lit(deal)).alias("part"))
        for i, (a, b) in enumerate(zip(edges, edges[1:]))))

    def link(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        low, high = edges[key[0]], edges[key[0] + 1]
        a, b = near_links(group["bits"].to_numpy(np.int64), most_bits, 64 - high, high - low)
        return pd.DataFrame({"a": a, "b": b})

    links = distinct.select("bits", F.inline(blocks)).groupBy("block", "part").applyInPandas(link, "a long, b long")
    found = star_components(links)
    joined = distinct.join(found, F.col("bits") == F.col("node"), "left").select(
        "bits", "first", F.coalesce("component", "bits").alias("component"))
    least = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    named = joined.join(least, "component").select(F.col("bits").alias("known"), "component_id")
    return marked.join(named, F.col("bits") == F.col("known")).select("doc_id", "bits", "component_id")
