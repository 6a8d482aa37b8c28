"""Phrases against counts made phrase by phrase, on made-up texts with odd rows, for few and many shards."""

import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from linkmend.llm import phrases

SCHEMA = "doc_id long, text string, lang string, phrase string, n int, code long"


def plain_phrases(texts, support, most):
    counts = defaultdict(Counter)
    for text, lang in texts:
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    rows = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        covered = defaultdict(int)
        for p, a in found.items():
            if len(p) == 3:
                for part in (p[:2], p[1:]):
                    covered[part] = max(covered[part], a)
        kept = []
        for p, a in found.items():
            if 100 * covered[p] < 50 * a:
                score, _, left, right = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), left, right))
        n = sum(c for p, c in f.items() if len(p) == 1)
        rows += [(lang, i + 1, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(kept)[:most])]
    return sorted(rows)


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(8)
    words = ["Red", "red", "wool", "mug", "é", "with", "a", "the", "Ö\x0b", "end.", "x;y", "\t", " ", "", "new\n", "b", "\x1c"]
    made = [(" ".join(rng.choice(words, n)), str(rng.choice(["en", "de", "und"]))) for n in rng.integers(1, 90, 300)]
    return [(None, "en"), ("", None), (" . ", "fr"), ("red wool mug " * 3000, None), *made, *[("warm red wool hat", "en")] * 40]


@pytest.mark.parametrize(("shard", "most"), [(10**9, 2000), (3_000, 2000), (500, 7)])
def test_phrases_equal_plain_counts(spark, texts, monkeypatch, shard, most):
    monkeypatch.setattr(phrases, "WORDS_PER_SHARD", shard)
    docs = spark.createDataFrame([(i, t, lang, "x", 1, 2) for i, (t, lang) in enumerate(texts)], SCHEMA).repartition(3)
    expected = plain_phrases(texts, 10, most)
    assert len(expected) > 20
    assert sorted(tuple(r) for r in phrases.collocations(docs, most=most).collect()) == expected


def test_phrases_reported_in_many_ranges_equal_plain_counts(spark, texts, monkeypatch):
    monkeypatch.setattr(phrases, "WORDS_PER_SHARD", 3_000)
    monkeypatch.setattr(phrases, "TEXT_PER_RANGE", 2_000)
    docs = spark.createDataFrame([(i, t, lang, "x", 1, 2) for i, (t, lang) in enumerate(texts)], SCHEMA).repartition(3)
    assert sorted(tuple(r) for r in phrases.collocations(docs).collect()) == plain_phrases(texts, 10, 2000)


def test_a_shard_reports_a_phrase_in_few_bytes():
    codes = np.unique(np.random.default_rng(3).integers(0, 1 << 8 * phrases.CODE_BYTES, 400_000, np.uint64))
    packed = phrases._packed(codes)
    assert np.array_equal(phrases._unpacked(packed), codes)
    assert len(zlib.compress(packed, 1)) < 4 * len(codes)
    assert len(phrases._unpacked(phrases._packed(codes[:0]))) == 0


def test_no_texts_have_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
