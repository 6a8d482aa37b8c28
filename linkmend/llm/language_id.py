"""Language identification with a bit-sliced Bloom filter of character n-grams.

Every slot of the filter holds one bit for each language. Looking up an n-gram reads a few slots and
ANDs them, which gives all languages that know the n-gram in one step. The share of a text's n-grams
known to a language, less the share that the filter's fill would produce by chance, is that
language's evidence.

Texts are compared as lower-cased UTF-8 with digits, punctuation and white space folded to one
space. A null text, or one without any letter, is ``und`` with score 0. A text whose n-grams no
language knows gets the language with the most training texts, with score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkmend.llm.textcode import LOWER, Chunk, mix, per_row_sums, text_chunks, texts
from linkmend.operators.joins import cut_lineage

UNKNOWN = "und"
# More than people write in.
MOST_LANGUAGES = 1000
_ASCII_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
_FOLD = np.where(_ASCII_LETTER | (np.arange(256) >= 128), LOWER, 32).astype(np.uint8)


@dataclass(frozen=True)
class NgramFilter:
    """Bit i of row ``slots[j]`` is set if an n-gram of ``languages[i]`` falls on slot j.

    A row is one word of 8 to 64 bits, or several words of 64 bits if there are more languages.
    """

    languages: tuple[str, ...]
    slots: np.ndarray
    probes: int
    chance: np.ndarray
    default: int


def _bit(masks: np.ndarray, i: int) -> np.ndarray:
    """Bit i of every row of masks."""
    word, place = divmod(i, 8 * masks.itemsize)
    return masks[:, word] >> masks.dtype.type(place) & masks.dtype.type(1)


def _grams(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all 4-byte n-grams of a chunk's folded texts, and the rows' bounds in them."""
    folded = _FOLD[chunk.data]
    keep = np.ones(len(folded), bool)
    keep[1:] = (folded[1:] != 32) | (folded[:-1] != 32)
    keep[chunk.bounds[:-1][chunk.bounds[:-1] < len(folded)]] = True
    kept = np.concatenate([[0], np.cumsum(keep)])[chunk.bounds]
    b = folded[keep].astype(np.uint32)
    if len(b) < 4:
        return np.zeros(0, np.uint32), np.zeros(len(kept), np.int64)
    codes = b[:-3] | b[1:-2] << 8 | b[2:-1] << 16 | b[3:] << 24
    inside = np.ones(len(codes), bool)
    for back in (1, 2, 3):
        at = kept[1:-1] - back
        inside[at[(at >= 0) & (at < len(codes))]] = False
    return codes[inside], np.concatenate([[0], np.cumsum(inside)])[np.minimum(kept, len(codes))]


def _slots(codes: np.ndarray, size: int, probes: int) -> Iterator[np.ndarray]:
    h = mix(codes.astype(np.uint64) + np.uint64(1))
    for k in range(probes):
        yield (h >> np.uint64(20 * k)) & np.uint64(size - 1)


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), dtype=object)
        found: dict[str, list[np.ndarray]] = {}
        for chunk in text_chunks(batch.column("text")):
            codes, rows = _grams(chunk)
            of = np.repeat(np.arange(chunk.rows), np.diff(rows))
            own = langs[chunk.first:chunk.first + chunk.rows]
            for lang in set(own):
                found.setdefault(lang, []).append(codes[(own == lang)[of]])
        for lang, parts in found.items():
            gram, n = np.unique(np.concatenate(parts), return_counts=True)
            yield pa.record_batch({"lang": pa.array([lang] * len(gram)), "gram": gram.astype(np.int64), "n": n})


def learn(labelled: DataFrame, grams_per_language: int = 20_000, least_rate: float = 0.25, log2_slots: int = 20,
          probes: int = 2) -> NgramFilter:
    """Fit the filter on rows ``(text, lang)``; rows with a null text or language are ignored.

    Each language learns from all its texts and keeps its ``grams_per_language`` most frequent n-grams. An n-gram
    counts for a language only if it is at least ``least_rate`` times as frequent there as in the language that uses it
    most. What reaches the Spark driver is bounded by these parameters and by the number of languages. More than ``MOST_LANGUAGES`` are an error: the column then
    holds something else. Repeated rows count as often as they occur.
    """
    known = labelled.select("text", "lang").where("text is not null and lang is not null")
    totals = {r["lang"]: r["count"] for r in known.groupBy("lang").count().limit(MOST_LANGUAGES + 1).collect()}
    if not totals:
        return NgramFilter((), np.zeros((1 << log2_slots, 1), np.uint8), probes, np.zeros(0), 0)
    if len(totals) > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} languages")
    languages = tuple(sorted(totals))
    counts = known.mapInArrow(_gram_counts, "lang string, gram long, n long")
    summed = cut_lineage(counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    sizes = {r["lang"]: r["n"] for r in summed.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    size = F.create_map(*(F.lit(x) for lang in languages for x in (lang, sizes.get(lang, 1))))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    best = (
        summed.withColumn("rate", F.col("n") / size[F.col("lang")])
        .withColumn("top_rate", F.max("rate").over(Window.partitionBy("gram")))
        .where(F.col("rate") >= least_rate * F.col("top_rate"))
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= grams_per_language)
        .select("lang", "gram")
        .toPandas()
    )
    width = next((w for w in (8, 16, 32) if len(languages) <= w), 64)
    slots = np.zeros((1 << log2_slots, -(-len(languages) // width)), f"uint{width}")
    chance = np.zeros(len(languages))
    for i, lang in enumerate(languages):
        codes = best.loc[best["lang"] == lang, "gram"].to_numpy(np.uint32)
        for at in _slots(codes, len(slots), probes):
            slots[at, i // width] |= slots.dtype.type(1 << i % width)
        chance[i] = np.mean(_bit(slots, i)) ** probes
    return NgramFilter(languages, slots, probes, chance, max(range(len(languages)), key=lambda i: totals[languages[i]]))


def _predict_chunk(model: NgramFilter, chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index of each row's language (-1: no letter), its share of all languages' evidence, and its own evidence."""
    codes, rows = _grams(chunk)
    masks = None
    for at in _slots(codes, len(model.slots), model.probes):
        masks = model.slots[at] if masks is None else masks & model.slots[at]
    n = np.maximum(np.diff(rows), 1)
    evidence = np.zeros((len(model.languages), chunk.rows))
    for i, chance in enumerate(model.chance):
        known = per_row_sums(_bit(masks, i), rows)
        evidence[i] = np.maximum(0, (known / n - chance) / (1 - chance))
    total = evidence.sum(axis=0)
    best = np.where(total > 0, evidence.argmax(axis=0), model.default)
    score = np.where(total > 0, evidence.max(axis=0) / np.where(total > 0, total, 1), 0.0)
    known = np.where(np.diff(rows) > 0, evidence.max(axis=0), np.nan)
    letters = per_row_sums(_ASCII_LETTER[chunk.data], chunk.bounds)
    for row in np.flatnonzero(letters == 0):
        text = bytes(chunk.data[chunk.bounds[row]:chunk.bounds[row + 1]]).decode("utf-8", "replace")
        if not any(c.isalpha() for c in text):
            best[row], score[row], known[row] = -1, 0.0, 0.0
    return best, score, known


def predict(docs: DataFrame, model: NgramFilter) -> DataFrame:
    """``(doc_id, lang_pred, score, known)`` for every row of ``(doc_id, text)``.

    ``score`` compares the languages with each other. ``known`` is the share of the text's n-grams that its
    language knows, less what chance would give, and null if the text is too short for any. Both are from 0 to 1.
    """
    names = np.array([*model.languages, UNKNOWN], dtype=object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score, known = np.full(batch.num_rows, -1), np.zeros(batch.num_rows), np.zeros(batch.num_rows)
            for chunk in text_chunks(batch.column("text")) if model.languages else ():
                at = slice(chunk.first, chunk.first + chunk.rows)
                best[at], score[at], known[at] = _predict_chunk(model, chunk)
            yield pa.record_batch([batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score),
                                   pa.array(known, from_pandas=True)], names=["doc_id", "lang_pred", "score", "known"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return texts(docs).mapInArrow(run, f"doc_id {key}, lang_pred string, score double, known double")


def usual_share(predicted: DataFrame) -> float:
    """The median of ``known`` over all predicted texts that have a letter."""
    return predicted.where(F.col("lang_pred") != UNKNOWN).agg(F.percentile_approx("known", 0.5)).first()[0] or 0.0
