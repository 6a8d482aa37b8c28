"""Pack tokenised documents into sequences of a fixed length with as little padding as possible.

Only the number of pieces of each length matters for packing, and lengths are bounded by the sequence
length. So the plan is made on a small histogram, whatever the size of the corpus: combinations of a
long piece with one, two or three others that fill a sequence exactly are found through an index of
length sums and used as often as the available pieces allow; what is left is placed best-fit. Each plan
row covers a run of equal pieces and a run of sequences, and Spark numbers the pieces of each length to
look up their places.

A null text counts as empty. Every document ends with the separator id, so an empty one has length 1.
"""

from __future__ import annotations

import json
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkmend.llm.ranking import number_within
from linkmend.operators.joins import cut_lineage

SEPARATOR = 0
# The split pattern that belongs to the byte-level BPE vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_tokenizer(json_text: str) -> Callable[[str], list[int]]:
    """A fast function that gives a text's ids, for a byte-level BPE vocabulary in the ``tokenizers`` JSON format.

    The fast encoder gives up on very long runs of white space; ``tokenizers`` itself encodes such texts.
    """
    import tiktoken
    from tokenizers import Tokenizer

    spec = json.loads(json_text)
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    hidden = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", ())}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    fast = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> list[int]:
        try:
            return fast.encode(text, allowed_special="all", disallowed_special=())
        except ValueError:
            return Tokenizer.from_str(json_text).encode(text, add_special_tokens=False).ids

    return encode


class _Plan:
    def __init__(self, counts: np.ndarray):
        self.left = counts.astype(np.int64)
        self.capacity = len(counts) - 1
        self.taken = np.zeros_like(self.left)
        self.rows: list[tuple[int, int, int, int, int]] = []
        self.sequences = 0
        self.pairs: dict[int, tuple[int, int]] = {}

    def place(self, length: int, n: int, sequence: int, offset: int) -> None:
        self.rows.append((length, int(self.taken[length]), n, sequence, offset))
        self.taken[length] += n
        self.left[length] -= n

    def available(self, *lengths: int) -> int:
        """How many sequences these lengths can fill together."""
        return min(int(self.left[x]) // lengths.count(x) for x in set(lengths))

    def pair(self, total: int, *others: int) -> tuple[int, int] | None:
        """Two available lengths of the given sum, besides ``others``."""
        known = self.pairs.get(total)
        if known and self.available(*known, *others):
            return known
        small = np.arange(1, total // 2 + 1)
        for a in small[(self.left[small] > 0) & (self.left[total - small] > 0)][::-1]:
            if self.available(int(a), total - int(a), *others):
                self.pairs[total] = (int(a), total - int(a))
                return self.pairs[total]
        return None

    def complement(self, length: int) -> tuple[int, ...] | None:
        """Up to three available lengths that fill a sequence exactly, besides one piece of ``length``."""
        gap = self.capacity - length
        if not gap:
            return ()
        if self.available(length, gap):
            return (gap,)
        if found := self.pair(gap, length):
            return found
        for a in np.flatnonzero(self.left[:gap])[::-1]:
            if self.available(length, int(a)) and (found := self.pair(gap - int(a), length, int(a))):
                return (int(a), *found)
        return None

    def fill_exactly(self) -> None:
        for length in range(self.capacity, 0, -1):
            while self.left[length] and (others := self.complement(length)) is not None:
                n, offset = self.available(length, *others), 0
                for x in (length, *others):
                    self.place(x, n, self.sequences, offset)
                    offset += x
                self.sequences += n

    def fit_rest(self) -> None:
        room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: runs of (sequences, first)
        for length in range(self.capacity, 0, -1):
            while n := int(self.left[length]):
                free = min((f for f, runs in room.items() if f >= length and runs), default=None)
                if free is None:
                    room[self.capacity].append((-(-n // (self.capacity // length)), self.sequences))
                    self.sequences += room[self.capacity][-1][0]
                    continue
                many, first = room[free].pop()
                used = min(n, many)
                self.place(length, used, first, self.capacity - free)
                room[free - length].append((used, first))
                if used < many:
                    room[free].append((many - used, first + used))


def plan_packing(counts: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[n]`` pieces of each length n, into sequences of ``len(counts) - 1`` tokens.

    A row ``(length, first, n, sequence, offset)`` puts pieces ``first`` to ``first + n - 1`` of that
    length at ``offset`` of the sequences ``sequence`` to ``sequence + n - 1``.
    """
    plan = _Plan(counts)
    plan.fill_exactly()
    plan.fit_rest()
    return plan.rows


def cut_into_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, keep_ids: bool = False) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)`` of every document's pieces, with ``ids`` if asked.

    Only documents longer than ``capacity`` are cut; then every piece but the first is full.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_tokenizer(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                own, piece, start, length, crc, ids = [], [], [], [], [], []
                for row, text in enumerate(part.column("text")):
                    found = encode(text.as_py() or "")
                    found = np.array([*found, SEPARATOR], "<u4")
                    first = len(found) % capacity or capacity
                    cuts = [0, *range(first, len(found) + 1, capacity)]
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        own.append(row), piece.append(k), start.append(a), length.append(b - a)
                        crc.append(zlib.crc32(found[a:b].tobytes()))
                        ids.append(found[a:b].astype(np.int32) if keep_ids else None)
                columns = [part.column("doc_id").take(pa.array(own)), pa.array(piece, pa.int32()),
                           *(pa.array(x, pa.int64()) for x in (start, length, crc))]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if keep_ids:
                    columns, names = [*columns, pa.array(ids, pa.list_(pa.int32()))], [*names, "ids"]
                yield pa.record_batch(columns, names=names)

    key = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a table of pieces with a ``length`` up to ``capacity``."""
    pieces = cut_lineage(pieces)
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    places = pieces.sparkSession.createDataFrame(
        plan_packing(counts) or [(0, 0, 0, 0, 0)], "_length long, _first long, _n long, _sequence long, _offset long")
    parts = max(1, int(counts.sum()) // 1_000_000) * 16
    ranked = number_within(pieces, "length", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)),
                           [F.col("doc_id"), F.col("piece"), F.col("ids_crc32")], "_rank")
    inside = (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_first") + F.col("_n"))
    return (
        ranked.join(F.broadcast(places), (F.col("length") == F.col("_length")) & inside)
        .withColumn("sequence_id", F.col("_sequence") + F.col("_rank") - F.col("_first"))
        .withColumn("offset", F.col("_offset"))
        .drop("_length", "_first", "_n", "_sequence", "_offset", "_rank")
    )


def sequences(packed: DataFrame) -> DataFrame:
    """The packed token ids, ``(sequence_id, ids)``, from pieces that kept their ``ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda x: x["ids"])).alias("ids"))
