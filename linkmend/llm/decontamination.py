"""Find benchmark items in training texts, also where some of their words were changed.

A spaced seed is a mask over consecutive words of which only some count. Hashing the counted words lets
a changed word pass unnoticed wherever it falls on an ignored place, and several masks ignore different
places. Equal hashes of an item and a text give an alignment of the two. The words of the whole item are then
compared with the text one by one, and the item counts as found only if most of them stand in their places. A
word added or left out moves the rest to another alignment; the alignments around the best one are taken
together. The masks together meet every item of 12 to 25 words of which up to a fifth was changed, at whatever
places. Items with fewer words than the shortest mask are found if the text has all their words in a row.

Many items can share an opening or a question's wording. A text that has a seed of such a common part is compared
with an item only if it also has one of the item's rarest words. Those are one more than the words that may be
changed, so no text that holds the item lacks them all, and a shared opening alone makes no pairs.

Words are compared without case, punctuation and white space. A null text or item has no words; an item without
words is never found. Repeated items are each reported. Ids may be null or shared: rows are told apart by id and
text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkmend.llm.bit_filter import BitFilter
from linkmend.llm.textcode import LOWER, Chunk, find_words, mix, text_chunks, word_hashes
from linkmend.operators.joins import checked_broadcast, cut_lineage

MASKS = ("11111111", "1110110111", "11010111011", "101101101101", "110110001111", "111001101011", "1111101011",
         "111001010111", "111100100111", "10111101101", "110111100011", "11000100110111", "11101010000111", "10010111111")
SHORTEST = min(map(len, MASKS))
FILTER_BITS = 1 << 24
# A seed that at most so many items have leads to all of them at once.
FEW_ITEMS = 10
_FOLD = np.where(np.isin(np.arange(256), [b for b in range(128) if not chr(b).isalnum()]), 32, LOWER).astype(np.uint8)


def _words(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a chunk's words, ignoring case and punctuation, and the rows' bounds in them."""
    data = _FOLD[chunk.data]
    words = find_words(data, chunk.bounds)
    return word_hashes(data, words), words.rows


def _seeds(words: np.ndarray, rows: np.ndarray, masks: tuple[str, ...]) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """For each mask, the seed hash at every place where the mask fits into a row, and these places."""
    end = np.repeat(rows[1:], np.diff(rows))
    for mask in masks:
        n = len(words) - len(mask) + 1
        if n <= 0:
            continue
        total = np.full(n, int(mask, 2), np.uint64)
        for i, counts in enumerate(mask):
            if counts == "1":
                total = total * np.uint64(0x9E3779B97F4A7C15) + words[i:i + n]
        at = np.flatnonzero(np.arange(n) + len(mask) <= end[:n])
        yield mask, mix(total[at]), at


def _item_seeds(words: np.ndarray, rows: np.ndarray, short: list[int]) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray]]:
    """As ``_seeds`` for items, with the row of each place; a mask of ``short`` length counts only for items of that length."""
    for mask, seed, at in _seeds(words, rows, (*MASKS, *("1" * n for n in short))):
        row = np.searchsorted(rows, at, "right") - 1
        own = rows[row + 1] - rows[row] == len(mask) if len(mask) < SHORTEST else np.ones(len(at), bool)
        yield mask, seed[own], at[own], row[own]


def _seed_table(items: DataFrame, short: list[int]) -> DataFrame:
    """``(item, code)`` for every seed of every item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column("text")):
                for _, seed, _, row in _item_seeds(*_words(chunk), short):
                    yield pa.record_batch([batch.column("item").take(pa.array(row + chunk.first)), pa.array(seed.view(np.int64))],
                                          names=["item", "code"])

    return items.select("item", F.lower("text").alias("text")).mapInArrow(run, "item long, code long")


def _hits(docs: DataFrame, short: list[int], leading: BitFilter, common: BitFilter) -> DataFrame:
    """``(doc_id, code)`` for the seeds of each text that lead to items, and for such words if it has a common seed."""
    masks, known = (*MASKS, *("1" * n for n in short)), leading | common

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column("text")):
                words, bounds = _words(chunk)
                shares = np.zeros(chunk.rows, bool)
                codes, rows = [], []
                for _, seed, at in _seeds(words, bounds, masks):
                    hit = known.known(seed)
                    seed, row = seed[hit], np.searchsorted(bounds, at[hit], "right") - 1
                    shares[row[common.known(seed)]] = True
                    leads = leading.known(seed)
                    codes.append(seed[leads])
                    rows.append(row[leads])
                leads = np.flatnonzero(np.repeat(shares, np.diff(bounds)) & leading.known(words))
                codes = np.concatenate([*codes, words[leads]])
                rows = np.concatenate([*rows, np.searchsorted(bounds, leads, "right") - 1])
                yield pa.record_batch([batch.column("doc_id").take(pa.array(rows + chunk.first, pa.int64())), pa.array(codes.view(np.int64))],
                                      names=["doc_id", "code"])

    return docs.select("doc_id", F.lower("text").alias("text")).mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, code long")


def _item_words(items: DataFrame) -> DataFrame:
    """``(item, words)`` with the hashes of each item's words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column("text")):
                words, rows = _words(chunk)
                lists = pa.ListArray.from_arrays(pa.array(rows.astype(np.int32)), pa.array(words.view(np.int64)))
                yield pa.record_batch([batch.column("item").slice(chunk.first, chunk.rows), lists], names=["item", "words"])

    return items.select("item", F.lower("text").alias("text")).mapInArrow(run, "item long, words array<long>")


def _ways_to_items(items: DataFrame, words: DataFrame, short: list[int], least_share: float) -> tuple[DataFrame, DataFrame]:
    """``(item, code)``, the seeds and words that lead to each item, and ``(code)``, the seeds that too many items have.

    A text that holds an item has one of its seeds. If that is a common one, the text still has one of the item's rarest words.
    """
    seeds = cut_lineage(_seed_table(items, short).distinct())
    owners = seeds.groupBy("code").agg(F.count(F.lit(1)).alias("owners"))
    common = cut_lineage(owners.where(F.col("owners") > FEW_ITEMS).select("code"))
    few = seeds.join(common, "code", "left_anti")
    size = F.size("words")
    changed = size - F.ceil(F.when(size >= SHORTEST, F.lit(least_share)).otherwise(F.lit(1.0)) * size)
    single = words.select("item", changed.alias("changed"), F.posexplode("words").alias("at", "code"))
    spread = single.groupBy("code").agg(F.count_distinct("item").alias("owners"))
    place = F.row_number().over(Window.partitionBy("item").orderBy("owners", "code", "at"))
    rare = single.join(seeds.join(common, "code", "left_semi").select("item").distinct(), "item", "left_semi").join(spread, "code")
    rarest = rare.withColumn("place", place).where(F.col("place") <= F.col("changed") + 1).select("item", "code")
    return cut_lineage(few.unionByName(rarest).distinct()), common


def _alignments(words: np.ndarray, rows: np.ndarray, items: list[np.ndarray], row_of: np.ndarray) -> list[list[int]]:
    """For each item, where its first word stands in its text (row ``row_of`` of ``words``) when a seed of both falls together."""
    if not items:
        return []
    bounds = np.concatenate([[0], np.cumsum([len(item) for item in items])])
    short = sorted({len(item) for item in items if len(item) < SHORTEST})
    text_seeds = _seeds(words, rows, (*MASKS, *("1" * n for n in short)))
    wanted = {mask: found for mask, *found in _item_seeds(np.concatenate(items), bounds, short)}
    shifts: list[list[np.ndarray]] = [[] for _ in items]
    for mask, seed, at in text_seeds:
        if mask not in wanted:
            continue
        item_seed, item_at, item = wanted[mask]
        both = np.isin(seed, item_seed)
        seed, at = seed[both], at[both]
        row = np.searchsorted(rows, at, "right") - 1
        # Seeds are told apart by row, so that an item meets only its own text.
        key, item_key = (mix(s + mix(r.astype(np.uint64))) for s, r in ((seed, row), (item_seed, row_of[item])))
        order = np.argsort(key)
        first, last = (np.searchsorted(key[order], item_key, side) for side in ("left", "right"))
        for i in np.flatnonzero(last > first):
            k = item[i]
            shifts[k].append(at[order[first[i]:last[i]]] - rows[row_of[k]] - (item_at[i] - bounds[k]))
    return [np.unique(np.concatenate(found)).tolist() if found else [] for found in shifts]


def compare(text: np.ndarray, item: np.ndarray, shifts: list[int]) -> tuple[int, int, int]:
    """``(start, length, same)``: the stretch of ``text`` that holds ``item``, and how many of its words are in place.

    Item word 0 stands at each of ``shifts``. Those within an item's length of the best one count together.
    """
    agree = {}
    for shift in shifts:
        first = max(0, -shift)
        there = text[shift + first:max(shift + len(item), 0)]
        agree[shift] = first + np.flatnonzero(there == item[first:first + len(there)])
    best = max(shifts, key=lambda shift: (len(agree[shift]), -shift))
    near = [shift for shift in shifts if abs(shift - best) < len(item) and len(agree[shift])]
    if not near:
        return 0, 0, 0
    start = min(shift + int(agree[shift][0]) for shift in near)
    end = max(shift + int(agree[shift][-1]) + 1 for shift in near)
    return start, end - start, len(np.unique(np.concatenate([agree[shift] for shift in near])))


def _verify(least_share: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for chunk in text_chunks(batch.column("text")):
                words, rows = _words(chunk)
                hits = [(row, hit["item"].as_py(), hit["words"].values.to_numpy().view(np.uint64))
                        for row in range(chunk.rows) for hit in batch.column("hits")[chunk.first + row]]
                shifts = _alignments(words, rows, [item for *_, item in hits], np.array([row for row, *_ in hits], np.int64))
                for (row, name, item), at in zip(hits, shifts):
                    if at:
                        start, length, same = compare(words[rows[row]:rows[row + 1]], item, at)
                        if same >= (least_share if len(item) >= SHORTEST else 1) * len(item):
                            found.append((chunk.first + row, name, start, length, same))
            row, item, *places = zip(*found) if found else ((),) * 5
            yield pa.record_batch([batch.column("doc_id").field("id").take(pa.array(row, pa.int64())), pa.array(item, pa.int64()),
                                   *(pa.array(x, pa.int32()) for x in places)],
                                  names=["doc_id", "item", "start_word", "n_words", "n_same"])

    return run


def find_items(docs: DataFrame, items: DataFrame, least_share: float = 0.8) -> DataFrame:
    """``(doc_id, item_id, start_word, n_words, n_same)`` for each item found in each text.

    ``docs`` has ``(doc_id, text)`` and ``items`` has ``(item_id, text)``. At least ``least_share`` of the item's words
    stand in their places in the stretch of ``n_words`` words from ``start_word`` on; ``n_same`` counts them.
    """
    docs_type = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select(F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash")).alias("doc_id"), "text")
    owners = cut_lineage(items.select("item_id", F.xxhash64("text").alias("item"), "text"))
    distinct = owners.select("item", "text").dropDuplicates(["item"])
    words = cut_lineage(_item_words(distinct))
    short = [row["n"] for row in words.select(F.size("words").alias("n")).where(f"n > 0 and n < {SHORTEST}").distinct().collect()]

    ways, common = _ways_to_items(distinct, words, short, least_share)
    leading, shared = BitFilter(FILTER_BITS), BitFilter(FILTER_BITS)
    leading.add(ways, "code")
    shared.add(common, "code")
    pairs = _hits(docs, short, leading, shared).join(ways, "code").select("doc_id", "item").distinct()
    by_doc = pairs.join(words, "item").groupBy(F.col("doc_id").alias("hit_id")).agg(F.collect_list(F.struct("item", "words")).alias("hits"))
    candidates = docs.join(checked_broadcast(by_doc), F.col("doc_id") == F.col("hit_id"))
    found = candidates.select("doc_id", F.lower("text").alias("text"), "hits").mapInArrow(
        _verify(least_share), f"doc_id {docs_type}, item long, start_word int, n_words int, n_same int")
    return found.join(owners.select("item", "item_id"), "item").select("doc_id", "item_id", "start_word", "n_words", "n_same")
