"""Phrases whose words stand together more often than their parts would suggest, for each language.

Phrases are mined in shards (partition by partition, as in the SON algorithm). A phrase that occurs often enough in
the whole corpus reaches its share of the support in at least one shard. So every shard is mined completely, in
memory, at the support divided by the number of shards; what the shards report is united; and one more pass
counts all candidates exactly, by their text. Longer phrases are mined only from frequent shorter ones. Beyond as
many shards as the support, the local support is one: shards then report all their phrases with their counts,
and the sum of the reports sorts out the rare ones before the exact count.

Letters A to Z are lower-cased. A text is cut into pieces at ``.,;:!?`` and at line ends, pieces into words at spaces
and tabs; phrases never leave a piece. A null text has no words; a null language is ``und``. Repeated rows count
as often as they occur. Texts need no id, and other columns are not read. An empty table has no phrases.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkmend.llm.bit_filter import BitFilter
from linkmend.llm.textcode import LOWER, find_words, mix, text_chunks, word_hashes
from linkmend.operators.joins import cut_lineage

BREAKS = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))
_FOLD = np.where(BREAKS, 32, LOWER).astype(np.uint8)
_STEP = np.uint64(0x9E3779B97F4A7C15)
WORDS_PER_SHARD = 750_000
# Shards report phrases by so many low bytes of their codes, in ranges that each serve so many bytes of text.
CODE_BYTES, TEXT_PER_RANGE = 5, 1 << 24
# Phrases handed to Spark at once.
ROWS_PER_BATCH = 1 << 16
UNKNOWN = "und"


class Shard(NamedTuple):
    """The words of many texts: their bytes, places, pieces, languages and codes (which differ by language)."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray
    langs: np.ndarray
    codes: np.ndarray


def _shards(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[Shard]:
    """Texts in portions of ``WORDS_PER_SHARD`` words or a little more; new languages are added to ``names``."""
    seeds: list[int] = []
    held: list[Shard] = []
    size = offset = piece = 0
    for batch in batches:
        coded = batch.column("lang").dictionary_encode()
        for name in coded.dictionary.to_pylist():
            if name not in names:
                names.append(name)
                seeds.append(int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little"))
        place = np.array([names.index(name) for name in coded.dictionary.to_pylist()], np.int32)
        lang_of_row = place[np.asarray(coded.indices)]
        for chunk in text_chunks(batch.column("text")):
            data = _FOLD[chunk.data]
            words = find_words(data, chunk.bounds)
            row = np.repeat(np.arange(chunk.rows), np.diff(words.rows))
            lang = lang_of_row[chunk.first + row]
            pieces = np.cumsum(BREAKS[chunk.data])[words.starts] + row + piece
            codes = mix(word_hashes(data, words) ^ np.array(seeds, np.uint64)[lang])
            places = (words.starts + offset, words.ends + offset, pieces)
            held.append(Shard(data, *(x.astype(np.int32) for x in places), lang, codes))
            size, offset = size + len(row), offset + len(data)
            piece = pieces[-1] + 1 if len(row) else piece
            if size >= WORDS_PER_SHARD:
                whole = Shard(*map(np.concatenate, zip(*held)))
                held, size, offset, piece = [], 0, 0, 0
                yield whole
                del whole
    if size:
        yield Shard(*map(np.concatenate, zip(*held)))


def _phrases(shard: Shard, longest: int, known: BitFilter) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For 1 to ``longest`` words: first words and codes of all phrases whose shorter parts are known."""
    codes, usable = shard.codes, np.ones(len(shard.codes), bool)
    for length in range(1, longest + 1):
        if length > 1:
            part = usable & known.known(codes)
            usable = part[:-1] & part[1:] & (shard.pieces[:len(part) - 1] == shard.pieces[length - 1:])
            codes = mix(codes[:-1] * _STEP + shard.codes[length - 1:])
        at = np.flatnonzero(usable)
        yield length, at, codes[at]


def _packed(codes: np.ndarray) -> bytes:
    """Ascending codes as the gaps between them, all lowest bytes first: the highest are nearly all zero and compress well."""
    return np.diff(codes, prepend=np.uint64(0)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :CODE_BYTES].T.tobytes()


def _unpacked(gaps: bytes) -> np.ndarray:
    found = np.frombuffer(gaps, np.uint8).reshape(CODE_BYTES, -1)
    wide = np.zeros((found.shape[1], 8), np.uint8)
    wide[:, :CODE_BYTES] = found.T
    return np.cumsum(wide.view("<u8")[:, 0], dtype=np.uint64)


def _mined(docs: DataFrame, length: int, known: BitFilter, support: int, local: int, ranges: int) -> DataFrame:
    """``(code, shards)``: the low bytes of the codes of all phrases of ``length`` words that can have ``support``.

    Each shard reports the phrases that it holds ``local`` times, as one packed list for each of ``ranges`` equal ranges
    of codes, so a range gets one list from every shard. Phrases whose low bytes agree count as one here, which can only
    let some rare ones through.
    """
    bounds = np.array([(i << 8 * CODE_BYTES) // ranges for i in range(ranges + 1)], np.uint64)
    low = np.uint64((1 << 8 * CODE_BYTES) - 1)
    kind = np.min_scalar_type(support)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches, []):
            codes = shard.codes[:0]
            for _, _, codes in _phrases(shard, length, known):  # only the longest are counted
                pass
            codes, n = np.unique(codes & low, return_counts=True)
            codes, n = codes[n >= local], np.minimum(n[n >= local], support).astype(kind)
            at = np.searchsorted(codes, bounds)
            parts = [slice(*ends) for ends in zip(at[:-1], at[1:])]
            yield pa.record_batch([pa.array(np.arange(ranges)), pa.array([_packed(codes[part]) for part in parts], pa.binary()),
                                   pa.array([n[part].tobytes() for part in parts], pa.binary())], names=["range", "codes", "n"])

    def frequent(lists: pa.Table) -> pa.Table:
        codes = np.concatenate([_unpacked(x.as_py()) for x in lists["codes"]])
        n = np.concatenate([np.frombuffer(x.as_py(), kind) for x in lists["n"]])
        order = np.argsort(codes)
        codes, n = codes[order], n[order]
        first = np.flatnonzero(np.diff(codes, prepend=~codes[:1]))
        reports = np.diff(first, append=len(codes))
        total = np.add.reduceat(n, first, dtype=np.int64) if len(first) else reports
        # A shard that doesn't report a phrase can still hold it, short of the local support.
        codes = codes[first][total + (len(lists) - reports) * (local - 1) >= support]
        return pa.table({"code": codes.astype(np.int64), "shards": np.full(len(codes), len(lists))})

    return docs.mapInArrow(run, "range long, codes binary, n binary").groupBy("range").applyInArrow(frequent, "code long, shards long")


def _texts(shard: Shard, words: np.ndarray) -> pa.Array:
    """The given words as strings."""
    starts, sizes = shard.starts[words].astype(np.int64), shard.ends[words] - shard.starts[words]
    offsets = np.append(0, np.cumsum(sizes))
    places = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
    return pa.Array.from_buffers(pa.large_string(), len(words), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(shard.data[places])])


def _counted(docs: DataFrame, longest: int, known: BitFilter) -> DataFrame:
    """``(lang, phrase, words, n)`` of each shard's candidates; a null phrase counts all words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: list[str] = []
        columns = ["lang", "phrase", "words", "n"]
        for shard in _shards(batches, names):
            langs = pa.array(names)
            total = np.bincount(shard.langs, minlength=len(names))
            yield pa.record_batch([langs, pa.nulls(len(names), pa.string()), pa.array(np.zeros(len(names), np.int32)), pa.array(total)], names=columns)
            for length, at, codes in _phrases(shard, longest, known):
                found = known.known(codes)
                _, first, n = np.unique(codes[found], return_index=True, return_counts=True)
                at = at[found][first]
                for k in range(0, len(at), ROWS_PER_BATCH):
                    part, count = at[k:k + ROWS_PER_BATCH], n[k:k + ROWS_PER_BATCH]
                    text = pc.binary_join_element_wise(*(_texts(shard, part + i) for i in range(length)), pa.scalar(" ", pa.large_string()))
                    yield pa.record_batch([langs.take(pa.array(shard.langs[part])), text.cast(pa.string()),
                                           pa.array(np.full(len(part), length, np.int32)), pa.array(count)], names=columns)

    return docs.mapInArrow(run, "lang string, phrase string, words int, n long")


def count_phrases(docs: DataFrame, longest: int, support: int) -> tuple[DataFrame, DataFrame]:
    """Exact counts ``(lang, phrase, words, n)`` of all phrases with ``support``, and ``(lang, n)`` of all words."""
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    known, local = BitFilter(), 1
    for length in range(1, longest + 1):
        found = cut_lineage(_mined(texts, length, known, support, local, 1 + size // TEXT_PER_RANGE))
        known.add(found, "code")
        if length == 1:
            local = -(-support // (found.agg(F.max("shards")).first()[0] or 1))
    counts = cut_lineage(_counted(texts, longest, known).groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
                         .where((F.col("n") >= support) | F.col("phrase").isNull()))
    return counts.where("phrase is not null"), counts.where("phrase is null and n > 0").select("lang", "n")


def _part(words: F.Column, first: F.Column, n: F.Column) -> F.Column:
    return F.array_join(F.slice(words, first, n), " ")


def collocations(docs: DataFrame, longest: int = 3, support: int = 10, covered_percent: int = 50, most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of 2 to ``longest`` words of each language in ``docs (text, lang)``.

    A phrase that occurs ``a`` times is cut where its parts, with ``l`` and ``r`` occurrences, explain it best:
    ``score`` is the smallest ``1000000 * a * a / (l * r)``, rounded down; among equal ones the first cut counts. A
    phrase goes if a longer one that contains it is at least ``covered_percent`` as frequent. Ranks follow score and
    frequency, then the phrase's bytes. ``n`` is the number of words in the language.
    """
    counts, totals = count_phrases(docs, longest, support)
    several = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), F.split("phrase", " ").alias("parts"))
    cuts = several.select("lang", "phrase", "a", "words", "parts", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _part(F.col("parts"), F.lit(1), F.col("k")).alias("left"),
        _part(F.col("parts"), F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    exact = {c: f"cast({c} as decimal(19, 0))" for c in "alr"}
    score = F.expr(f"(1000000 * {exact['a']} * {exact['a']}) div ({exact['l']} * {exact['r']})")
    scored = (
        cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"])
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    )
    # Every shorter phrase of at least two words inside a longer one, by its first word and length.
    inner = several.where("words > 2").select("lang", "a", "parts", "words", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size"))
    inner = inner.select("lang", "a", "parts", "size", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("first"))
    longer = inner.groupBy("lang", _part(F.col("parts"), F.col("first"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer"))
    place = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        scored.join(longer, ["lang", "phrase"], "left")
        .where(F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a")))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
        .withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= most)
        .join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )
