"""Store a corpus as binary files of token ids, each id in as few bits as its vocabulary needs.

Documents are written by rising id. A file is a row of blocks, each followed by one line feed. A block holds

- a head (``HEAD``): the written part it belongs to, how many ids of that part come before it, how many
  documents and ids it holds and how many bits an id takes;
- one entry for each document (``ENTRY``): its id, whether it has one, and its number of tokens;
- all ids without gaps, lowest bit first, padded to a whole byte.

Since ids have a fixed width, id ``n`` of a block starts at bit ``n * bits``: any stretch is unpacked on its own
and with whole-array operations. A table beside the files tells where each block lies and how many ids of the
corpus come before it. Spark's text writer copies the blocks as they are, so they reach every store that Spark
writes to, and a file counts only once its task has committed.

A null text counts as empty; every document ends with the end id. Documents without an id come first. Repeated
rows are written as often as they occur. Other columns are not read. An empty table gives no blocks.
"""

from __future__ import annotations

import functools
import string
import struct
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import islice
from typing import NamedTuple
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkmend.llm.textcode import CHUNK_BYTES, text_chunks
from linkmend.operators.joins import cut_lineage

HEAD = np.dtype([("part", "<u4"), ("before", "<u8"), ("documents", "<u4"), ("ids", "<u8"), ("bits", "u1")])
ENTRY = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("tokens", "<u8")])
IDS_PER_BLOCK = 1 << 20
BLOCKS_PER_FILE = 16
# Ids packed or unpacked at once; a multiple of 8, so that each step ends on a whole byte.
STEP = 1 << 16
# Words whose ids are remembered, and their greatest length.
MOST_WORDS, LONGEST_WORD = 500_000, 60
# How byte-level vocabularies write bytes that are no printable characters: with the characters from 256 on.
BYTE_NAMES = {b: 256 + i for i, b in enumerate(b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b))}
# Shows whether words have the same ids everywhere and whether marks behind them stand alone.
SAMPLE = " The quick\n\nBROWN fox,  jumps; ÜBER... it's lazy\tdog?! " + " ".join("fox" + mark for mark in string.punctuation)


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each, lowest bit first."""
    places, parts = np.arange(bits, dtype=np.uint32), []
    for at in range(0, len(ids), STEP):
        single = (ids[at:at + STEP, None] >> places & 1).astype(np.uint8)
        parts.append(np.packbits(single, bitorder="little").tobytes())
    return b"".join(parts)


def unpack_ids(packed: np.ndarray, bits: int, first: int, n: int) -> np.ndarray:
    """Ids ``first`` to ``first + n - 1`` of a packed byte array, without touching the others."""
    out = np.empty(n, "<u4")
    for at in range(0, n, STEP):
        bit = (np.arange(at, min(at + STEP, n), dtype=np.int64) + first) * bits
        byte, value = bit >> 3, np.zeros(len(bit), np.uint64)
        for k in range((bits + 14) // 8):
            value |= packed[np.minimum(byte + k, len(packed) - 1)].astype(np.uint64) << np.uint64(8 * k)
        out[at:at + STEP] = value >> (bit & 7).astype(np.uint64) & np.uint64((1 << bits) - 1)
    return out


class Block(NamedTuple):
    """One block of a file: its place, its head, its documents and its packed ids."""

    offset: int
    head: np.void
    entries: np.ndarray
    packed: np.ndarray


def read_block(data: np.ndarray, offset: int) -> Block:
    """The block that starts at byte ``offset`` of a file's bytes (in memory or mapped)."""
    head = data[offset:offset + HEAD.itemsize].view(HEAD)[0]
    entries = offset + HEAD.itemsize
    packed = entries + int(head["documents"]) * ENTRY.itemsize
    end = packed + (int(head["ids"]) * int(head["bits"]) + 7) // 8
    return Block(offset, head, data[entries:packed].view(ENTRY), data[packed:end])


def read_blocks(data: np.ndarray) -> Iterator[Block]:
    """All blocks of a file's bytes."""
    at = 0
    while at < len(data):
        block = read_block(data, at)
        yield block
        at += HEAD.itemsize + block.entries.nbytes + block.packed.nbytes + 1


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _byte_names(letters: str) -> str:
    return letters if letters.isascii() else letters.encode().decode("latin-1").translate(BYTE_NAMES)


class _Words(dict):
    """The ids of words that were seen before; a new word goes through the vocabulary once."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.merges = type(tokenizer)(tokenizer.model)

    def whole(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self.whole(word)
        return ids

    def _add_letters(self, words: list[str]) -> None:
        """Words of small letters only: the merges of the vocabulary apply as they are, to all words in one call."""
        found = self.merges.encode(list(map(_byte_names, words)), is_pretokenized=True, add_special_tokens=False)
        ids = _packed(found.ids)
        ends = np.cumsum(np.bincount(np.array(found.word_ids, np.int64), minlength=len(words)) * 4).tolist()
        self.update(zip(words, map(ids.__getitem__, map(slice, [0, *ends], ends))))

    def look_up(self, words: list[str]) -> list[bytes]:
        """The ids of each word. Case is dropped, and marks behind letters stand alone, so both parts are remembered."""
        before, ids, new = len(self), list(map(self.get, words)), []
        for i, word in enumerate(words):
            if ids[i] is None:
                core = word.rstrip(string.punctuation)
                letters = core.lower()
                # A capital sigma is left out since Python's lower case of it depends on its place.
                if not letters.isalpha() or "Σ" in core or not is_normalized("NFC", core):
                    ids[i] = self[word]
                elif known := self.get(letters):
                    ids[i] = known + self[word[len(core):]]
                else:
                    new.append((i, letters, word[len(core):]))
        if new:
            # Words with the same beginning share merges, which are then still at hand.
            self._add_letters(sorted({letters for _, letters, _ in new}))
        for i, letters, marks in new:
            ids[i] = self[letters] + self[marks]
        for word in list(islice(reversed(self), len(self) - before)):
            if len(self) > MOST_WORDS or len(word) > LONGEST_WORD:
                del self[word]
        return ids

    def by_words(self, texts: pa.Array) -> Iterator[memoryview]:
        for chunk in text_chunks(texts, CHUNK_BYTES):
            rows = texts.slice(chunk.first, chunk.rows).fill_null("")
            words = pc.split_pattern(pc.replace_substring(rows, "\n", " "), " ")
            each = words.flatten().dictionary_encode()
            known = self.look_up(each.dictionary.to_numpy(zero_copy_only=False).tolist())
            _, ends, data = pa.array(known, pa.large_binary()).take(each.indices).buffers()
            ends = np.frombuffer(ends, np.int64)[words.offsets.to_numpy()].tolist()
            yield from map(memoryview(data or b"").__getitem__, map(slice, ends, ends[1:]))

    def by_texts(self, texts: pa.Array) -> Iterator[bytes]:
        return (self.whole(text.as_py() or "") for text in texts)


@functools.lru_cache(maxsize=1)
def load_encoder(json_text: str) -> tuple[Callable[[pa.Array], Iterator[bytes | memoryview]], int]:
    """A function that gives the ids of each text as little-endian 32-bit integers, and the bits an id needs.

    A vocabulary that drops white space and case gives every word the same ids wherever it stands, which a
    sample text shows. Then each word is encoded once; otherwise every text is encoded as a whole. A worker keeps
    the vocabulary and the words for its next tasks.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(json_text)
    words = _Words(tokenizer)
    bits = max(1, (tokenizer.get_vocab_size() - 1).bit_length())
    sample = pa.array([SAMPLE])
    return words.by_words if b"".join(words.by_words(sample)) == words.whole(SAMPLE) else words.by_texts, bits


def _block(part: int, before: int, bits: int, entries: list[tuple], ids: list[bytes]) -> tuple[pa.RecordBatch, int]:
    found = np.frombuffer(b"".join(ids), "<u4")
    head = np.array([(part, before, len(entries), len(found), bits)], HEAD)
    data = head.tobytes() + np.array(entries, ENTRY).tobytes() + pack_ids(found, bits)
    return pa.record_batch([pa.array([data], pa.binary())], names=["block"]), len(found)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> None:
    """Write the token ids of all texts to ``folder``, and the table of its blocks.

    ``docs`` has ``(doc_id, text)`` with integer ids. The session's number of shuffle partitions says how many
    tasks write; each sorts its range of ids on disk and holds one block at a time.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, bits = load_encoder(vocabulary)
        bits = max(bits, int(end_id).bit_length())
        end = np.array([end_id], "<u4").tobytes()
        part, before, held, entries, ids = TaskContext.get().partitionId(), 0, 0, [], []
        for batch in batches:
            for doc_id, found in zip(batch.column("doc_id").to_pylist(), encode(batch.column("text"))):
                ids += [found, end]
                n = len(ids[-2]) // 4 + 1
                entries.append((doc_id or 0, doc_id is not None, n))
                held += n
                if held >= IDS_PER_BLOCK:
                    block, n = _block(part, before, bits, entries, ids)
                    before, held, entries, ids = before + n, 0, [], []
                    yield block
        if entries:
            yield _block(part, before, bits, entries, ids)[0]

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    blocks = ordered.mapInArrow(run, "block binary").select(F.col("block").cast("string"))
    blocks.write.option("maxRecordsPerFile", BLOCKS_PER_FILE).text(f"{folder}/ids")
    _write_index(docs.sparkSession, folder)


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").load(f"{folder}/ids").select("path", "content")


def _bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray]]:
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            yield path.as_py(), np.frombuffer(content.as_buffer(), np.uint8)


def _write_index(spark: SparkSession, folder: str) -> None:
    """The table of all blocks: ``path``, ``offset`` in the file, ``part``, ``start`` and number of ``ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, data in _bytes(batches):
            rows = [(path, b.offset, int(b.head["part"]), int(b.head["before"]), int(b.head["ids"])) for b in read_blocks(data)]
            yield pa.record_batch([pa.array(x) for x in zip(*rows)], names=["path", "offset", "part", "before", "ids"])

    blocks = cut_lineage(_files(spark, folder).mapInArrow(run, "path string, offset long, part long, before long, ids long"))
    # One row for each task that wrote.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("ids").alias("part_ids"))
    starts = parts.select("part", F.coalesce(F.sum("part_ids").over(earlier), F.lit(0)).alias("part_start"))
    blocks.join(F.broadcast(starts), "part").select(
        "path", "offset", "part", (F.col("part_start") + F.col("before")).alias("start"), "ids").write.parquet(f"{folder}/blocks")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every document in the files of ``folder``.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian 32-bit integers.
    """
    parts = spark.read.parquet(f"{folder}/blocks").groupBy("part").agg(F.min("start").alias("start")).collect()
    starts = {row["part"]: row["start"] for row in parts}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data in _bytes(batches):
            for block in read_blocks(data):
                ends = np.cumsum(block.entries["tokens"], dtype=np.int64)
                ids = unpack_ids(block.packed, int(block.head["bits"]), 0, int(block.head["ids"]))
                first = starts[int(block.head["part"])] + int(block.head["before"])
                offsets = pa.py_buffer(np.append(0, ends * 4).tobytes())
                packed = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, offsets, pa.py_buffer(ids)])
                yield pa.record_batch([
                    pa.array(block.entries["doc_id"], mask=~block.entries["has_id"]),
                    pa.array(first + ends - block.entries["tokens"].astype(np.int64)),
                    pa.array(block.entries["tokens"].astype(np.int64)), packed.cast(pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    return _files(spark, folder).mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def read_range(spark: SparkSession, folder: str, first: int, n: int) -> DataFrame:
    """``(start, ids)`` for ids ``first`` to ``first + n - 1`` of the corpus, one row for each block they lie in.

    Only files that hold some of them are read, and only the wanted ids are unpacked.
    """
    blocks = spark.read.parquet(f"{folder}/blocks").where((F.col("start") < first + n) & (F.col("start") + F.col("ids") > first))
    wanted = defaultdict(list)
    for row in blocks.collect():
        wanted[row["path"]].append((row["offset"], row["start"]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, data in _bytes(batches):
            for offset, start in wanted[path]:
                block = read_block(data, offset)
                a, b = max(first - start, 0), min(first + n - start, int(block.head["ids"]))
                ids = unpack_ids(block.packed, int(block.head["bits"]), a, b - a)
                yield pa.record_batch([pa.array([start + a]), pa.array([ids.astype(np.int32)], pa.list_(pa.int32()))],
                                      names=["start", "ids"])

    if not wanted:
        return spark.createDataFrame([], "start long, ids array<int>")
    files = spark.read.format("binaryFile").load(list(wanted)).select("path", "content")
    return files.mapInArrow(run, "start long, ids array<int>")
