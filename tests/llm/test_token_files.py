"""Token files: ids read back equal those of whole texts, from any place, with few bits; odd rows included."""

import json
import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from linkmend.llm import token_files

VOCABULARIES = ("word_bpe_49k.json", "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: white space of all kinds, marks that combine, capital sigmas, special tokens, a long one."""
    rng = np.random.default_rng(3)
    words = ["red", "Wool's", "ΣΟΦΟΣ", "é", " ́x", "12345", "<|endoftext|>", "don't", "a b", "x y", "\x1c", "ß", "🙂", "\t", "\r\n", "  "]
    return [None, "", " \n ", "one", *(" ".join(rng.choice(words, n)) for n in rng.integers(1, 60, 40)), " ".join(rng.choice(words, 30_000)),
            "y" * 3_000, " " * 5_000]


@pytest.mark.parametrize("bits", [1, 3, 8, 13, 16, 17, 25, 32])
def test_packed_ids_come_back_from_any_place(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, token_files.STEP + 77).astype("<u4")
    packed = token_files.pack_ids(ids, bits)
    assert len(packed) == -(-len(ids) * bits // 8)
    data = np.frombuffer(packed, np.uint8)
    for first, n in ((0, len(ids)), (1, 9), (len(ids) - 3, 3), (token_files.STEP - 1, 5), (4, 0)):
        assert (token_files.unpack_ids(data, bits, first, n) == ids[first:first + n]).all()


@pytest.mark.parametrize("vocabulary", VOCABULARIES)
def test_files_hold_the_ids_of_whole_texts(spark, texts, tmp_path, monkeypatch, vocabulary):
    monkeypatch.setattr(token_files, "IDS_PER_BLOCK", 500)
    monkeypatch.setattr(token_files, "BLOCKS_PER_FILE", 2)
    path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    tokenizer = Tokenizer.from_file(path)
    # Rows without an id, with equal ids and with a column that the files use as a name themselves.
    rows = [(i * 7 % 47 if i > 2 else None, t, "ids", i) for i, t in enumerate(texts)] + [(5, "again", None, None), (5, "again", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string, start int").repartition(3)
    folder = str(tmp_path / "files")
    token_files.write_token_files(docs, folder, path, end_id=2)
    found = sorted(token_files.read_documents(spark, folder).collect(), key=lambda r: r["start"])
    assert [(r["doc_id"] is not None, r["doc_id"] or 0) for r in found] == sorted((i is not None, i or 0) for i, *_ in rows)
    expected, stream = {}, []
    for doc_id, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        expected.setdefault(doc_id, []).append(ids)
    for r in found:
        ids = np.frombuffer(bytes(r["ids"]), "<u4").tolist()
        assert (r["start"], r["n_tokens"]) == (len(stream), len(ids))
        expected[r["doc_id"]].remove(ids)
        stream += ids
    assert not any(expected.values())
    for first, n in ((0, 1), (499, 700), (len(stream) - 5, 50), (len(stream), 3)):
        parts = sorted(token_files.read_range(spark, folder, first, n).collect(), key=lambda r: r["start"])
        assert sum((r["ids"] for r in parts), []) == stream[first:first + n]
    vocabulary_size = len(json.load(open(path, encoding="utf-8"))["model"]["vocab"])
    files = [f for f in (tmp_path / "files" / "ids").iterdir() if f.suffix == ".txt"]
    assert len(files) >= 3
    assert sum(f.stat().st_size for f in files) < len(stream) * (vocabulary_size.bit_length() / 8) + 60 * len(rows) + 60 * len(stream) / 500


def _vocabulary(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def test_known_words_skip_the_vocabulary_in_any_case_and_before_any_marks(monkeypatch):
    vocabulary = _vocabulary(VOCABULARIES[0])
    encode, _ = token_files.load_encoder(vocabulary)
    list(encode(pa.array(["brown foxes jump *** ?!"])))
    # The next task of a worker loads nothing again, and its known words need no tokenizer.
    again, _ = token_files.load_encoder(vocabulary)
    text = "Foxes*** JUMP\nbrown?! foxes"
    expected = Tokenizer.from_str(vocabulary).encode(text, add_special_tokens=False).ids
    monkeypatch.setattr(again.__self__, "tokenizer", None)
    monkeypatch.setattr(again.__self__, "merges", None)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in again(pa.array([text]))] == [expected]


@pytest.mark.parametrize("vocabulary", VOCABULARIES)
def test_few_remembered_words_and_small_chunks_change_no_ids(texts, monkeypatch, vocabulary):
    monkeypatch.setattr(token_files, "CHUNK_BYTES", 300)
    monkeypatch.setattr(token_files, "MOST_WORDS", 5)
    monkeypatch.setattr(token_files, "LONGEST_WORD", 4)
    token_files.load_encoder.cache_clear()
    encode, _ = token_files.load_encoder(_vocabulary(vocabulary))
    tokenizer = Tokenizer.from_str(_vocabulary(vocabulary))
    for rows in (pa.array(texts), pa.array(texts).slice(2), pa.array(texts, pa.large_string()).slice(1, 20)):
        found = [np.frombuffer(ids, "<u4").tolist() for ids in encode(rows)]
        assert found == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in rows.to_pylist()]
    assert len(encode.__self__) <= 5 and all(len(word) <= 4 for word in encode.__self__)
    token_files.load_encoder.cache_clear()


def test_an_empty_table_gives_empty_files(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARIES[0])
    token_files.write_token_files(docs, str(tmp_path / "none"), path, end_id=2)
    assert token_files.read_documents(spark, str(tmp_path / "none")).count() == 0
    assert token_files.read_range(spark, str(tmp_path / "none"), 0, 5).count() == 0
