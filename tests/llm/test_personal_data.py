"""Personal data against plain versions: patterns as single expressions, and labels by trying all of them.

All contact data and numbers here are made up for the tests.
"""

import itertools
import re

import numpy as np
import pytest

from linkmend.llm import pii

WEIGHTS = pii.Weights({("call", 3): 3.0, ("order", 3): -3.0, ("mail", 0): 3.0}, 6.0)
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def check_digit_is_right(digits):
    total = 0
    for place, d in enumerate(int(c) for c in reversed(digits)):
        total += d if place % 2 == 0 else sum(map(int, str(2 * d)))
    return total % 10 == 0


def plain_spans(text):
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    yield from (("email", *m.span()) for m in EMAIL.finditer(text))
    yield from (("ip", *m.span()) for m in IP.finditer(text) if max(map(int, m[0].split("."))) <= 255)
    yield from (("card", *m.span()) for m in CARD.finditer(text) if 16 <= len(digits(m)) <= 19 and check_digit_is_right(digits(m)))
    yield from (("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits(m)) <= 15)


@pytest.mark.parametrize("letters", ["a.@-+ é", "0123.", "0125 -", "+12 ().-", "a1.@+ -5"])
def test_patterns_find_what_the_plain_expressions_find(letters):
    rng = np.random.default_rng(len(letters))
    for _ in range(4000):
        text = "".join(rng.choice(list(letters), rng.integers(1, 45)))
        assert [tuple(s) for s in pii.base_spans(text)] == list(plain_spans(text)), text


def best_by_trying_all(found):
    """Each mention's likeliest label over all labellings of the text, or None where two are about as likely."""
    n, none = len(found.spans), len(pii.KINDS)
    ties = [(a, b, WEIGHTS.link) for a, b in found.links.tolist()] + [(a, b, 3.0) for a, b in found.neighbours.tolist()]
    tied = [{i} for i in range(n)]
    for _ in range(n):
        for a, b, _ in ties:
            tied[a] |= tied[b]
            tied[b] |= tied[a]
    options = []
    for i in range(n):
        group = next(g for g in found.groups if i in g)
        kinds = {int(found.labels[j]) for j in group} - {-1}
        if found.labels[i] >= 0:
            options.append({int(found.labels[i]): 0.0})
        elif kinds:
            options.append({none: 0.0} | {k: -2.0 for k in kinds})
        elif found.could_be[i] >= 0:
            kind = found.could_be[i]
            options.append({none: 0.0, kind: -2.0 / len(tied[i]) + pii._told(found.beside[i], kind, WEIGHTS.words)})
        else:
            options.append({none: 0.0})
    mass = np.zeros((n, none + 1))
    for labels in itertools.product(*options):
        score = sum(o[k] for o, k in zip(options, labels)) + sum(w for a, b, w in ties if labels[a] == labels[b])
        mass[np.arange(n), labels] += np.exp(score)
    best, second = mass.argmax(axis=1), np.sort(mass, axis=1)[:, -2]
    return [None if second[i] > 0.8 * mass[i, k] else -1 if k == none else int(k) for i, k in enumerate(best)]


def test_labels_are_the_likeliest_of_all_labellings():
    rng = np.random.default_rng(8)
    parts = ["+44 20 7946 0958", "020 7946 0958", "020 7946 0959", "5551234", "ann@host", "ann@host.example", "order", "call",
             ", ", " or ", ". Some other words stand here: ", " mail "]
    compared = set()
    for _ in range(1500):
        text = " ".join(rng.choice(parts, rng.integers(2, 9)))
        found = pii.mentions(text, pii.base_spans(text))
        trees = len({*map(tuple, found.links.tolist()), *map(tuple, found.neighbours.tolist())})
        tied = pii._tied(len(found.spans), np.concatenate([found.links, found.neighbours]))
        # Without loops the messages give the exact answer.
        if len(found.spans) and len(found.links) + len(found.neighbours) == trees == len(found.spans) - round(sum(1 / tied)):
            for got, want in zip(pii.propagate(found, WEIGHTS, rounds=60).tolist(), best_by_trying_all(found)):
                assert want is None or got == want, text
                compared.add((got, len(found.neighbours) > 0))
    assert {(-1, True), (0, True), (3, True), (3, False)} <= compared


def labelled(text):
    return [(s.kind, text[s.start:s.end]) for s in pii.all_spans(text, pii.base_spans(text), WEIGHTS)]


def test_neighbours_in_a_list_share_their_kind():
    assert labelled("+44 20 7946 0958, 020 7946 0959 or 020 7946 0960") == [
        ("phone", "+44 20 7946 0958"), ("phone", "020 7946 0959"), ("phone", "020 7946 0960")]
    assert labelled("a@b.example, anna@intranet") == [("email", "a@b.example"), ("email", "anna@intranet")]
    assert labelled("Sizes 1234567, 1234568, 1234569, 1234570, 1234571") == []
    assert labelled("+44 20 7946 0958, order 020 7946 0959") == [("phone", "+44 20 7946 0958")]


@pytest.mark.parametrize("run, parts", [
    ("4111111111111111 5500005555555559", ["4111111111111111", "5500005555555559"]),
    ("4111 1111 1111 1111 5500 0055 5555 5559", ["4111 1111 1111 1111", "5500 0055 5555 5559"]),
    ("020 7946 0958 020 7946 0959", ["020 7946 0958", "020 7946 0959"]),
    ("5553436 5551234", ["5553436", "5551234"]),
    ("0171 2345678 0171 9876543", ["0171 2345678", "0171 9876543"]),
    ("01 23 45 67 89", ["01 23 45 67 89"]),
    ("9" * 40, []),
])
def test_numbers_side_by_side_are_told_apart(run, parts):
    assert [run[a:b] for a, b in pii.numbers(run)] == parts


def test_two_cards_side_by_side_are_never_one():
    assert labelled("4111 1111 1111 1111. Then 5500005555555559 4111111111111111") == [
        ("card", "4111 1111 1111 1111"), ("card", "4111111111111111")]


def test_rare_words_are_left_out_by_share(spark):
    rows = [(i, f"Zadzwo +1 (974) 555-{i + 1000}") for i in range(60)] + [(90, "Lot 5551234"), (91, "Rarely +1 (974) 555-2000")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert ("rarely", 3) in pii.learn(frame).words
    few = pii.learn(frame, rarest=10).words
    assert ("zadzwo", 3) in few and ("rarely", 3) not in few
    assert pii.find_spans(frame.limit(0), pii.learn(frame.limit(0))).count() == 0
