"""Each corpus operator against a plain version of its rule, on small made-up texts with odd rows."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from linkmend.llm import (
    decontamination, language_id, packing, pii, quality_model, quality_rules, repeats, sharding, simhash,
    substring_dedup, suffix_dedup,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, codes int, score int, found_id int"


def sentence(rng, n):
    return " ".join("".join(rng.choice(list("abcdeéfg"), rng.integers(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Texts with copies, shared passages, nulls, white space only, one word, and one very long text."""
    rng = np.random.default_rng(5)
    shared = sentence(rng, 70)
    own = [sentence(rng, int(n)) for n in rng.integers(1, 200, 40)]
    own[3] = own[7] + " " + shared + "\n" + own[8]
    own[11] = own[12] = own[13]
    own[20] = "\t" + shared + "  " + shared
    own[21] = own[22].replace("a", "b", 1)
    return [None, "", " \n\t", "one", *own, sentence(rng, 20_000) + " " + shared, "x" * 5_000, shared]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i * 3, t, "aa", 1, 2, 3) for i, t in enumerate(texts)], SCHEMA).repartition(3)


def by_id(frame):
    return {r["doc_id"]: r for r in frame.collect()}


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def removed(units, size, seen, doc):
    gone = np.zeros(len(units), bool)
    for i in range(len(units) - size + 1):
        if seen.setdefault(tuple(units[i:i + size]), doc) < doc:
            gone[i:i + size] = True
    return gone


@pytest.mark.parametrize("most_tasks", [repeats.MOST_TASKS, 3])
def test_passages_of_earlier_documents_go(spark, docs, texts, monkeypatch, most_tasks):
    monkeypatch.setattr(repeats, "MOST_TASKS", most_tasks)
    got, seen = by_id(substring_dedup.remove_repeated_passages(docs)), {}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        gone = removed(words, 50, seen, i)
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        row = got[i * 3]
        assert (row["n_words"], row["n_removed"], row["kept_text"]) == (len(words), gone.sum(), kept)
        assert row["kept_sha256"] == hashlib.sha256(kept.encode()).hexdigest()
    assert substring_dedup.remove_repeated_passages(empty(spark)).count() == 0


@pytest.mark.parametrize("most_tasks", [repeats.MOST_TASKS, 3])
def test_strings_of_earlier_documents_go(spark, docs, texts, monkeypatch, most_tasks):
    monkeypatch.setattr(repeats, "MOST_TASKS", most_tasks)
    got, seen = by_id(suffix_dedup.remove_repeated_strings(docs)), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = removed(data, 50, seen, i)
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        row = got[i * 3]
        assert (row["n_bytes"], row["n_removed"], row["n_spans"]) == (len(data), gone.sum(), runs)
        assert bytes(row["kept"]) == bytes(b for b, g in zip(data, gone) if not g)
    assert suffix_dedup.remove_repeated_strings(empty(spark)).count() == 0


def test_many_small_blocks_find_the_same_as_one(monkeypatch):
    rng = np.random.default_rng(1)
    lists = [(i, rng.integers(0, 40, 30).tolist()) for i in range(60)]

    def run(block):
        monkeypatch.setattr(repeats, "CODES_PER_BLOCK", block)
        batches = [pa.record_batch({
            "doc_id": pa.array([i]), "known": pa.array([False]), "short": pa.array([[n // 4 for n in x]], pa.list_(pa.int32())),
            "name": pa.array([x], pa.list_(pa.int64())), "codes": pa.array([x], pa.list_(pa.int64()))}) for i, x in lists]
        out = defaultdict(set)
        for b in (*suffix_dedup._settle(iter(batches)), *repeats._seen_before(iter(batches))):
            for row in b.to_pylist():
                for column in set(row) - {"doc_id"}:
                    out[column] |= {(row["doc_id"], n) for n in row[column]}
        return out

    assert run(10**9) == run(100)


def test_a_passage_of_many_documents_is_looked_up_once_per_chunk():
    ids, rows = pa.array([9, 4, 4, 7]), np.array([0, 0, 1, 2, 3, 3])
    codes = np.array([5, 6, 5, 5, 5, 8], np.uint64)
    got = repeats.lookups(ids, rows, codes, 3, codes=codes).to_pylist()
    told = {known: sorted((r["doc_id"], n) for r in got if r["known"] == known for n in r["codes"]) for known in (True, False)}
    assert told == {True: [(7, 5), (9, 5)], False: [(4, 5), (4, 5), (7, 8), (9, 6)]}
    assert all(r["deal"] == r["codes"][0] % 3 for r in got if not r["known"])


def test_fingerprints_and_groups(spark, docs, texts):
    def fingerprint(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if words else 0

    got, bits = by_id(simhash.near_duplicates(docs)), [fingerprint(t) for t in texts]
    assert [got[i * 3]["bits"] % 2**64 for i in range(len(texts))] == bits
    group = list(range(len(bits)))
    for _ in bits:
        group = [min(group[j] for j, b in enumerate(bits) if (a ^ b).bit_count() <= 4) for a in bits]
    assert [got[i * 3]["component_id"] for i in range(len(texts))] == [g * 3 for g in group]
    assert simhash.near_duplicates(empty(spark)).count() == 0


def test_trie_join_connects_what_all_pairs_connect():
    rng = np.random.default_rng(2)
    values = [int(b) for b in rng.integers(0, 1 << 63, 20)]
    for v in values[:]:
        for _ in range(12):
            for bit in rng.integers(0, 64, rng.integers(1, 7)):
                v ^= 1 << int(bit)
            values.append(v)
    values = np.unique(np.array(values, np.uint64))
    a, b = np.nonzero(np.bitwise_count(values[:, None] ^ values[None, :]) <= 4)
    c, d = (np.searchsorted(values, x.view(np.uint64)) for x in simhash.near_links(values.view(np.int64), 4))
    assert np.array_equal(simhash._components(len(values), a, b), simhash._components(len(values), c, d))


def test_shards_have_exact_sizes_and_gapless_slots(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_GROUP", 10)
    rows = sharding.shuffle_into_shards(docs, 7).collect()
    slots = defaultdict(list)
    for r in rows:
        data = (texts[r["doc_id"] // 3] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 8, zlib.crc32(data))
        slots[r["shard"]].append(r["slot"])
    assert len(rows) == len(texts) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shuffle_into_shards(empty(spark), 7).count() == 0


def test_small_tables_are_dealt_from_several_groups(docs, monkeypatch):
    drawn, draw = [], sharding.communication_matrix
    monkeypatch.setattr(sharding, "communication_matrix", lambda groups, *rest: drawn.append(groups) or draw(groups, *rest))
    assert sharding.shuffle_into_shards(docs, 7).count() == sum(drawn[0]) and len(drawn[0]) > 7


def test_communication_matrix_adds_up_and_has_hypergeometric_means():
    total = np.zeros((2, 3))
    for seed in range(2000):
        matrix = np.array(sharding.communication_matrix([30, 10], [16, 12, 12], seed))
        assert matrix.sum(axis=1).tolist() == [30, 10] and matrix.sum(axis=0).tolist() == [16, 12, 12]
        total += matrix
    assert np.allclose(total / 2000, np.outer([30, 10], [16, 12, 12]) / 40, atol=0.15)


def test_rule_counts_and_verdicts(spark, docs, texts):
    body = "\n".join(sentence(np.random.default_rng(i), 20) + "." for i in range(6))
    more = {1: body, 2: " | ".join(f"item{i}" for i in range(90)), 4: " ".join(f"word{i}!!" for i in range(90)), 5: body.split()[0] * 3 + " again and " * 40}
    extra = spark.createDataFrame([(k, t, None, 1, 2, 3) for k, t in more.items()], SCHEMA)
    got = by_id(quality_rules.quality(docs.union(extra)))
    for doc, text in [*((i * 3, t) for i, t in enumerate(texts)), *more.items()]:
        text, row = text or "", got[doc]
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        assert (row["n_words"], row["word_chars"]) == (len(words), sum(map(len, words)))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert (row["n_dup_lines"], row["n_repeat_words"]) == (len(lines) - len(set(lines)), len(repeated))
        assert row["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))
    assert [got[k]["kept"] for k in (1, 2, 4, 5)] == [True, False, False, False]


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = np.random.default_rng(3)
    syllables = {"xx": ["ka", "to", "mi", "ru"], "yy": ["sch", "ent", "ung", "ver"], "zz": ["é", "que", "eau", "oi"]}
    rows = [(i, " ".join("".join(rng.choice(syllables[lang], 3)) for _ in range(30)), lang)
            for i, lang in enumerate(["xx", "yy", "zz"] * 40)]
    frame = spark.createDataFrame(rows + [(900, None, "xx"), (901, "12 !?", "yy"), (902, "KATOMI", None)], "doc_id long, text string, lang string")
    got = by_id(language_id.predict(frame, language_id.learn(frame.where("doc_id % 2 = 0"))))
    assert all(got[i]["lang_pred"] == lang for i, _, lang in rows)
    assert [got[i]["lang_pred"] for i in (900, 901, 902)] == ["und", "und", "xx"]
    assert all(0 <= r["score"] <= 1 for r in got.values())
    nothing = language_id.learn(frame.where("lang is null"))
    assert {r["lang_pred"] for r in language_id.predict(frame, nothing).collect()} == {"und"}


def test_quality_model_learns_from_labels(spark, docs, texts):
    rng = np.random.default_rng(4)
    good = [(1000 + i, sentence(rng, 80)) for i in range(60)]
    bad = [(2000 + i, sentence(rng, 5).replace(" ", "### ") * 16) for i in range(60)]
    frame = spark.createDataFrame(good + bad, "doc_id long, text string").unionByName(docs.select("doc_id", "text"))
    labels = frame.where("doc_id >= 1000 and doc_id % 2 = 0").select("doc_id", (F.col("doc_id") < 2000).alias("label"))
    got = by_id(quality_model.predict(frame, quality_model.learn(frame, labels)))
    assert len(got) == len(texts) + 120 and all(0 <= r["score"] <= 1 for r in got.values())
    assert all(got[i]["score"] > 0.5 for i, _ in good) and all(got[i]["score"] < 0.5 for i, _ in bad)
    assert {r["score"] for r in quality_model.predict(frame, quality_model.learn(frame, labels.limit(0))).collect()} == {0.5}


def test_packing_places_every_piece_once(spark, docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    reference = Tokenizer.from_file(path)
    packed = packing.pack(packing.cut_into_pieces(docs, path, 256, keep_ids=True), 256)
    pieces, room = defaultdict(list), defaultdict(list)
    for r in packed.collect():
        pieces[r["doc_id"] // 3].append(r)
        room[r["sequence_id"]].append((r["offset"], r["length"]))
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
    for i, text in enumerate(texts):
        own = sorted(pieces[i], key=lambda r: r["piece"])
        assert [x for r in own for x in r["ids"]] == [*reference.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(r["length"] == 256 for r in own[1:])
    for places in room.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [a for a, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert all(len(r["ids"]) <= 256 for r in packing.sequences(packed).collect())
    assert packing.pack(packing.cut_into_pieces(empty(spark), path, 256), 256).count() == 0


def test_exact_complements_leave_no_padding_where_none_is_needed():
    counts = np.zeros(101, int)
    for length in (60, 40, 50, 25, 25, 10, 20, 70, 100):
        counts[length] += 7_000_000
    rows = packing.plan_packing(counts)
    assert max(s + n for _, _, n, s, _ in rows) == 4 * 7_000_000
    assert len(rows) < 50


def test_personal_data_spans(spark):
    # Invented contact data, made up for this test.
    text = "é Mail a.b@mail.example.com+c@d.example, call +1 (974) 555-3436 or 974 555-3436 from 10.0.0.256 or 10.0.0.25."
    card = "Card 4111 1111 1111 1111, not 4111 1111 1111 1112."
    rows = [(1, text), (2, card), (3, None), (4, ""), (5, "9" * 5000 + " a@" + "b" * 5000), (6, "Nothing 974 555-3436 here.")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = pii.find_spans(frame, pii.learn(frame))
    got = by_id(found.withColumn("redacted", pii.redacted(F.col("text"), F.col("spans"))))
    assert [(s["kind"], text[s["start"]:s["end"]]) for s in got[1]["base"]] == [
        ("email", "a.b@mail.example.com"), ("email", "+c@d.example"), ("ip", "10.0.0.25"), ("phone", "+1 (974) 555-3436")]
    assert ("phone", "974 555-3436") in [(s["kind"], text[s["start"]:s["end"]]) for s in got[1]["spans"]]
    assert "555" not in got[1]["redacted"] and got[1]["redacted"].startswith("é Mail <email><email>, call <phone> or <phone>")
    assert [card[s["start"]:s["end"]] for s in got[2]["base"]] == ["4111 1111 1111 1111"]
    assert all(not got[i]["spans"] for i in (3, 4, 5, 6)) and got[3]["redacted"] is None


def test_short_forms_are_found_whatever_else_the_texts_hold(spark):
    # Invented contact data and numbers, made up for this test.
    rng = np.random.default_rng(6)
    numbers = " ".join(str(x) for x in rng.integers(10**9, 10**10, 3000))
    rows = [(1, "Reach +1 (974) 555-3436, later 974 555-3436 and again 974 555-3436."), (2, f"a.b@mail.example.com {numbers}")]
    rows += [(10 + i, f"Lot {x} sold") for i, x in enumerate(rng.integers(10**9, 10**10, 3000).tolist())]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = by_id(pii.find_spans(frame, pii.learn(frame)))
    found = {i: [(s["kind"], got[i]["text"][s["start"]:s["end"]]) for s in got[i]["spans"]] for i in got}
    assert found[1] == [("phone", "+1 (974) 555-3436"), ("phone", "974 555-3436"), ("phone", "974 555-3436")]
    assert found[2] == [("email", "a.b@mail.example.com")] and not any(found[i] for i in found if i >= 10)


def test_words_beside_a_number_tell_its_kind(spark):
    # Invented contact data and numbers, made up for this test.
    rows = [(1, "call 020 7946 0958"), (2, "Call 020 7946 0958 or 020 7946 0959. So 020 7946 0958 it is."),
            (3, "call about order 12345678 of 2024-01-10"), (4, "mail me at anna@intranet"), (5, "020 7946 0958")]
    rows += [(10 + i, f"Zadzwo +1 (974) 555-{i + 1000}") for i in range(60)] + [(100 + i, f"Lot {i + 10**9} sold") for i in range(60)]
    frame = spark.createDataFrame([*rows, (200, "Zadzwo 020 7946 0957")], "doc_id long, text string")
    got = by_id(pii.find_spans(frame, pii.learn(frame)))
    found = {i: [(s["kind"], got[i]["text"][s["start"]:s["end"]]) for s in got[i]["spans"]] for i in got}
    assert found[1] == [("phone", "020 7946 0958")] and found[200] == [("phone", "020 7946 0957")]
    assert [x for _, x in found[2]] == ["020 7946 0958", "020 7946 0959", "020 7946 0958"]
    assert found[4] == [("email", "anna@intranet")]
    assert not any(found[i] for i in found if i in (3, 5) or 100 <= i < 200)


def test_benchmark_items_are_found_with_changed_words(spark, texts):
    rng = np.random.default_rng(8)
    item, other, long = sentence(rng, 30), sentence(rng, 25), sentence(rng, 3000)
    words = item.upper().split()
    words[6] = words[15] = words[24] = "changed"
    frame = spark.createDataFrame(
        [(1, f"{long} {item}, {long}"), (2, f"{long} {' '.join(words)}!"), (3, long), (4, None), (5, ""), (6, other), (6, other)],
        "doc_id long, text string")
    items = spark.createDataFrame([(10, item), (11, item), (12, other), (13, None), (14, "too short")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r for r in decontamination.find_items(frame, items).collect()}
    assert set(got) == {(1, 10), (1, 11), (2, 10), (2, 11), (6, 12)}
    assert (got[1, 10]["start_word"], got[1, 10]["n_words"]) == (3000, 30) and got[2, 10]["n_same"] == 27
    assert decontamination.find_items(frame, items.limit(0)).count() == 0


def test_short_items_are_found_with_changes_at_all_places(spark):
    rng = np.random.default_rng(9)
    items, rows = [], []
    for n in range(15, 21):
        words = sentence(rng, n).split()
        items.append((n, " ".join(words)))
        for a in range(n):
            for b in range(a + 1, n):
                changed = [*words]
                changed[a] = changed[b] = changed[(a + b) // 2] = "changed"
                rows.append((len(rows), f"before {' '.join(changed)} behind", n))
    frame = spark.createDataFrame(rows, "doc_id long, text string, item long")
    found = decontamination.find_items(frame, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, n) for i, _, n in rows}
    assert all(r["n_same"] >= 0.8 * r["item_id"] for r in found)


def test_items_and_texts_without_an_id_are_found(spark):
    rng = np.random.default_rng(10)
    first, second, third = (sentence(rng, 20) for _ in range(3))
    frame = spark.createDataFrame([(None, first), (None, f"{second} {third}"), (1, second), (1, third)], "doc_id long, text string")
    items = spark.createDataFrame([(None, first), (None, second), (7, third)], "item_id long, text string")
    found = [(r["doc_id"], r["item_id"], r["start_word"]) for r in decontamination.find_items(frame, items).collect()]
    assert Counter(found) == Counter([(None, None, 0), (None, None, 0), (None, 7, 20), (1, None, 0), (1, 7, 0)])


def test_items_that_share_an_opening_are_told_apart(spark):
    rng = np.random.default_rng(12)
    opening = sentence(rng, 11)
    items = [(i, f"{opening} {sentence(rng, int(rng.integers(14, 40)))}") for i in range(200)]
    texts = [(i, f"{sentence(rng, 5)} {opening} {sentence(rng, 30)}") for i in range(300)]
    for i, text in items:
        words = text.split()
        places = rng.choice(len(words), len(words) // 5, replace=False)
        texts += [(1000 + i, f"before {text} behind"), (2000 + i, " ".join("changed" if k in places else w for k, w in enumerate(words))),
                  (3000 + i, " ".join([*words[:len(words) // 2], "added", *words[len(words) // 2:]]))]
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    found = [(r["doc_id"], r["item_id"]) for r in decontamination.find_items(frame, spark.createDataFrame(items, "item_id long, text string")).collect()]
    assert sorted(found) == sorted((n + i, i) for n in (1000, 2000, 3000) for i, _ in items)


def test_items_are_found_by_a_shared_opening_when_changes_hit_all_their_own_seeds(spark):
    rng = np.random.default_rng(14)
    opening = sentence(rng, 30)
    items = [(i, f"{opening} {sentence(rng, 10)}") for i in range(40)]
    texts = [(100 + i, f"{opening} {sentence(rng, 10)}") for i in range(40)]
    for i, text in items:
        words = text.split()
        for place in (30, 31, 32, 33, 35, 36, 37, 38):
            words[place] = "changed"
        texts.append((i, " ".join(words)))
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    found = decontamination.find_items(frame, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"], r["n_same"]) for r in found) == [(i, i, 32) for i, _ in items]


def test_items_under_eight_words_are_found_whole(spark):
    items = [(n, " ".join(f"w{n}{k}" for k in range(n))) for n in range(8)] + [(9, "w10 x")]
    texts = [(n, f"a {text.upper()}, b") for n, text in items] + [(20, "w40 w41 x w42 w43 w10"), (21, "w70 w71 w72 w73 w74 w75 w77")]
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["start_word"], r["n_words"])
             for r in decontamination.find_items(frame, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert found == {(n, n, 1, n) for n in range(1, 8)} | {(9, 9, 1, 2), (9, 1, 1, 1), (20, 1, 5, 1)}


def test_found_items_equal_those_of_a_comparison_at_every_place(spark):
    rng = np.random.default_rng(13)
    items = [sentence(rng, int(n)) for n in rng.integers(12, 26, 30)]
    texts = []
    for n in range(250):
        words = rng.choice(items).split()
        for place in rng.choice(len(words), int(rng.integers(0, len(words) // 2)), replace=False):
            words[place] = "other"
        texts.append(f"{sentence(rng, int(rng.integers(0, 9)))} {' '.join(words)} {sentence(rng, 3)}")
    expected = set()
    for i, text in enumerate(texts):
        own = np.array(text.split())
        for k, item in enumerate(items):
            words = np.array(item.split())
            same = max(int((own[a:a + len(words)] == words).sum()) for a in range(len(own) - len(words) + 1)) if len(own) >= len(words) else 0
            if same >= 0.8 * len(words):
                expected.add((i, k))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.find_items(frame, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == expected and len(expected) > 50


@pytest.mark.parametrize("run", [" " * 2_000_000, "\n" * 2_000_000, "a" + " \t" * 600_000 + "b"])
def test_very_long_white_space_gets_the_same_ids(run):
    from tokenizers import Tokenizer

    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    with open(path, encoding="utf-8") as f:
        ids = packing.load_tokenizer(f.read())(f"one {run} two")
    assert ids == Tokenizer.from_file(path).encode(f"one {run} two", add_special_tokens=False).ids
