"""Languages by n-gram masks against a plain version with one set of n-grams for each language; all texts are made up."""

from collections import Counter

import numpy as np
import pytest

from linkmend.llm import language_id


def grams(text):
    """All runs of four bytes, with letters A to Z in lower case and each run of other ASCII characters as one space."""
    folded = []
    for byte in (text or "").encode():
        byte = byte if byte >= 128 or chr(byte).isalpha() else 32
        if byte != 32 or not folded or folded[-1] != 32:
            folded.append(byte + 32 if 65 <= byte <= 90 else byte)
    return [bytes(folded[i:i + 4]) for i in range(len(folded) - 3)]


def plain_shares(labelled, texts):
    """For each text, the share of its n-grams that each language knows."""
    counts = {}
    for text, lang in labelled:
        counts.setdefault(lang, Counter()).update(grams(text))
    sizes = {lang: sum(c.values()) for lang, c in counts.items()}
    rates = {lang: {g: n / sizes[lang] for g, n in c.items()} for lang, c in counts.items()}
    top = Counter()
    for own in rates.values():
        for gram, rate in own.items():
            top[gram] = max(top[gram], rate)
    known = {lang: {g for g, rate in own.items() if rate >= 0.25 * top[g]} for lang, own in rates.items()}
    return [{lang: sum(g in own for g in grams(text)) / max(1, len(grams(text))) for lang, own in known.items()} for text in texts]


@pytest.mark.parametrize("languages", [3, 70])
def test_predictions_equal_those_of_plain_sets(spark, languages):
    rng = np.random.default_rng(languages)
    letters = list("abcdefghijklmnopqrstuvwxyzéüñ")
    rows = []
    for i in range(languages):
        syllables = ["".join(rng.choice(letters, 2)) for _ in range(8)]
        for _ in range(6):
            words = ["".join(rng.choice(syllables, rng.integers(1, 4))) for _ in range(30)]
            rows.append((" ".join(words).capitalize() + ", 12.", f"l{i:03d}"))
    rows += rows[:2]
    mixed = [f"{rows[i][0][:90]} {rows[-1 - i][0][:60]}" for i in range(0, len(rows), 5)]
    texts = [text for text, _ in rows] + mixed + [None, "", "!? 12", "x" * 200_000]
    docs = spark.createDataFrame(
        [(i, text, rows[i][1] if i < len(rows) else None, 7) for i, text in enumerate(texts)], "doc_id long, text string, lang string, known int")
    got = {r["doc_id"]: r for r in language_id.predict(docs, language_id.learn(docs)).collect()}
    assert len(got) == len(texts)
    for i, shares in enumerate(plain_shares(rows, texts)):
        best = max(shares.values())
        if not any(c.isalpha() for c in texts[i] or ""):
            assert (got[i]["lang_pred"], got[i]["score"]) == ("und", 0)
        elif best > 0:
            # The filter may take a few unknown n-grams for known ones.
            assert abs(got[i]["known"] - best) < 0.03 and shares[got[i]["lang_pred"]] > best - 0.03
            assert i >= len(rows) or got[i]["lang_pred"] == rows[i][1]


def test_a_language_learns_from_all_its_texts(spark):
    letters = "abcdefghijklmnop"
    texts = ["".join(letters[i >> shift & 15] for shift in (12, 8, 4, 0)) for i in range(6000)]
    docs = spark.createDataFrame([(i, text, "aa") for i, text in enumerate(texts)], "doc_id long, text string, lang string")
    found = language_id.predict(docs, language_id.learn(docs))
    assert found.where("known > 0.999").count() == len(texts) and language_id.usual_share(found) > 0.999
