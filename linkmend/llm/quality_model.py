"""A quality score from histogram gradient-boosted trees over statistics of each text.

The statistics are shares and averages over the whole text: kinds of characters, word lengths, how many
words are distinct or repeat the word before. Training happens on a bounded sample of labelled texts.
All trees have the same depth and are stored as flat arrays, so that scoring is a few array lookups per
level for all texts and trees at once.

An empty or null text has all statistics at zero and is scored like any other. Without any labelled
text every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkmend.llm.textcode import Chunk, find_words, per_row_sums, text_chunks, texts, word_hashes

_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?", b".,;:", b"|/\\_=~^", b"#*$%&<>@", b"\n", b"()[]{}\"'`-+"]
_IS = [np.isin(np.arange(256), np.frombuffer(c, np.uint8)) for c in _CLASSES]


def statistics(chunk: Chunk) -> np.ndarray:
    """One row of statistics for each text of a chunk."""
    data, bounds = chunk.data, chunk.bounds
    size = np.maximum(np.diff(bounds), 1)
    words = find_words(data, bounds)
    hashes, n = word_hashes(data, words), np.diff(words.rows)
    of = np.repeat(np.arange(chunk.rows), n)
    some = np.maximum(n, 1)
    distinct = np.unique(of.astype(np.uint64) << np.uint64(40) | hashes >> np.uint64(24)) >> np.uint64(40)
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1])
    length = words.ends - words.starts
    columns = [per_row_sums(kind[data], bounds) / size for kind in _IS]
    columns += [
        np.log1p(n), per_row_sums(length, words.rows) / some, per_row_sums(length <= 3, words.rows) / some,
        np.bincount(distinct.astype(np.int64), minlength=chunk.rows) / some, per_row_sums(again, words.rows) / some,
    ]
    return np.column_stack(columns)


@dataclass(frozen=True)
class Trees:
    """Complete binary trees of one depth: node i of a tree has the children 2i + 1 and 2i + 2."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        tree, rows = np.arange(len(self.feature)), np.arange(len(x))[:, None]
        node = np.zeros((len(x), len(tree)), np.int64)
        inner = self.feature.shape[1]
        while len(tree) and node.size and node[0, 0] < inner:
            node = 2 * node + 1 + (x[rows, self.feature[tree, node]] > self.threshold[tree, node])
        total = self.start + self.leaf[tree, node - inner].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, bins: int = 64, rate: float = 0.15,
        damping: float = 5.0) -> Trees:
    """Boost ``trees`` trees on the logistic loss; each split is the best over all histogram bins."""
    inner, share = 2**depth - 1, (y.sum() + 1) / (len(y) + 2)
    start = float(np.log(share / (1 - share)))
    if not len(y):
        return Trees(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)), 0.0)
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.column_stack([np.searchsorted(edges[:, f], x[:, f]) for f in range(x.shape[1])])
    n_features = x.shape[1]
    flat = binned + np.arange(n_features) * bins
    feature, threshold = np.zeros((trees, inner), int), np.full((trees, inner), np.inf)
    leaf, margin = np.zeros((trees, inner + 1)), np.full(len(y), start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), int)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            at = ((node - first)[:, None] * (n_features * bins) + flat).ravel()
            shape = (width, n_features, bins)
            g = np.bincount(at, np.repeat(gradient, n_features), width * n_features * bins).reshape(shape).cumsum(2)
            h = np.bincount(at, np.repeat(weight, n_features), width * n_features * bins).reshape(shape).cumsum(2)
            g_all, h_all = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + damping) + (g_all - g) ** 2 / (h_all - h + damping) - g_all**2 / (h_all + damping)
            best = gain[:, :, :-1].reshape(width, -1).argmax(1)
            f, b = best // (bins - 1), best % (bins - 1)
            feature[t, first:first + width], threshold[t, first:first + width] = f, edges[b, f]
            node = 2 * node + 1 + (binned[np.arange(len(y)), f[node - first]] > b[node - first])
        node -= inner
        leaf[t] = rate * np.bincount(node, gradient, inner + 1) / (np.bincount(node, weight, inner + 1) + damping)
        margin += leaf[t][node]
    return Trees(feature, threshold, leaf, start)


def _statistics_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_chunks(batch.column("text")):
            label = batch.column("label").slice(chunk.first, chunk.rows)
            yield pa.record_batch({"label": label, "x": pa.array(list(statistics(chunk)), pa.list_(pa.float64()))})


def learn(docs: DataFrame, labels: DataFrame, max_texts: int = 20_000) -> Trees:
    """Fit on at most ``max_texts`` rows of ``labels (doc_id, label)``, chosen by a hash of ``doc_id``.

    Null labels are ignored. The chosen ids are few enough to broadcast, and only their statistics
    reach the Spark driver.
    """
    known = labels.select("doc_id", F.col("label").cast("double").alias("label")).where("label is not null")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts)
    sample = texts(docs).join(F.broadcast(chosen), "doc_id").select("text", "label")
    rows = sample.mapInArrow(_statistics_rows, "label double, x array<double>").toPandas()
    x = np.array(rows["x"].tolist(), float).reshape(len(rows), len(_CLASSES) + 5)
    return fit(x, rows["label"].to_numpy(float))


def predict(docs: DataFrame, model: Trees) -> DataFrame:
    """``(doc_id, score)`` for every row of ``(doc_id, text)``; higher means label 1 is likelier."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(statistics(chunk)) for chunk in text_chunks(batch.column("text"))]
            yield pa.record_batch([batch.column("doc_id"), pa.array(np.concatenate([np.zeros(0), *scores]))],
                                  names=["doc_id", "score"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return texts(docs).mapInArrow(run, f"doc_id {key}, score double")
