"""Personal data in texts: fixed patterns, and a skip-chain conditional random field for what they miss.

The patterns find e-mail and IP addresses, payment cards and phone numbers in their full forms. People
also write numbers and addresses in shorter forms that no pattern accepts alone. So every text becomes a
small graph: its nodes are the matches and all other mentions that look alike (runs of digits, words
around an ``@``). Each mention is tied to the words beside it, neighbours in a list ("A, B or C") are tied to each
other, and mentions with equal content are linked however far apart they stand. Loopy belief propagation then
gives tied mentions consistent labels.

A mention linked to a match takes its kind from the match. Any other can only be a phone number or an
e-mail address, and only if its neighbours or the words beside it say so: some words are known from the start, and
others are learned from what stands beside the matches and beside the other mentions. All counts are of texts
and only their rates matter, so more data of the same sort changes no label.

Matches of the patterns always stay. A null text counts as empty. Repeated rows are judged alike, each on its own.
Offsets are code points, ends exclusive.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkmend.llm.textcode import per_row_sums, text_chunks, texts
from linkmend.operators.joins import cut_lineage

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"[0-9](?:[ ().-]{0,2}[0-9]){6,}")
_AROUND_AT = re.compile(r"[^\s@]{1,64}@[^\s@]{0,255}")
_NO_DIGIT = re.compile(r"[^0-9]+")
_DIGITS = re.compile(r"[0-9]+")
# What may stand between neighbours in a list: a sign, a short word, or both.
_LIST_GAP = re.compile(r"[\s)>]*[,;/|&]?\s*(?:([^\W\d_]{1,3})\s)?[\s(<+]*")
_WORD = re.compile(r"[^\W\d_]+")
_DATE = re.compile(r"(19|20)\d\d[-. ]+\d\d?[-. ]+\d\d?|\d\d?[-. ]+\d\d?[-. ]+(19|20)\d\d|(19|20)\d\d[- ]+(19|20)\d\d")
# Words that tell a kind from the start, and words that tell of other numbers.
_CUES = {
    "phone": """call phone telephone tel mobile cell fax whatsapp sms dial ring hotline telefon handy anrufen anruf mobil
        rufnummer téléphone téléphoner appeler appelez portable teléfono llame llamar llama móvil celular""",
    "email": "email mail mailto emails courriel correo",
}
_OTHER = """order invoice id isbn issn ref reference ticket serial version article token code bestellung rechnung
    commande facture pedido factura"""
_KNOWN = frozenset(" ".join([*_CUES.values(), _OTHER]).split())
# Log-odds of a kind for a mention without any telling word, and the most that a word adds or takes.
_ALONE, _MOST = -2.0, 3.0
# Digits of a number: the shortest phone number without its area, and the longest card number.
_FEWEST_DIGITS, _MOST_DIGITS = 7, 19
_TELLING = np.isin(np.arange(256), np.frombuffer(b"@0123456789", np.uint8))


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield Span("email", start, domain.end())
            done = domain.end()
        else:
            done = at + 1
        at = text.find("@", done)


def luhn(digits: str) -> bool:
    """The check-digit rule of payment card numbers."""
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [v * 2 - 9 * (v > 4) for v in values[1::2]]) % 10 == 0


def base_spans(text: str) -> list[Span]:
    """All matches of the fixed patterns, by kind and then start; kinds are searched independently."""
    found = list(_emails(text)) if "@" in text else []
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append(Span("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = _NO_DIGIT.sub("", m[0]) if len(m[0]) < 64 else ""
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(Span("card", *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 8 <= len(_NO_DIGIT.sub("", m[0])) <= 15:
            found.append(Span("phone", *m.span()))
    return found


def _split(sizes: list[int]) -> int:
    """How many groups of digits make one number in a run of groups with these sizes; 0 if it is no number.

    Equal sequences of groups are numbers of their own. Short groups of one size make the longest number they can.
    """
    n = len(sizes)
    units = [k for k in range(1, min(n, _MOST_DIGITS) + 1)
             if n % k == 0 and _FEWEST_DIGITS <= sum(sizes[:k]) <= _MOST_DIGITS and sizes == sizes[:k] * (n // k)]
    longest = len(set(sizes)) == 1 and sizes[0] < _FEWEST_DIGITS
    return (max if longest else min)(units, default=0)


def numbers(text: str) -> Iterator[tuple[int, int]]:
    """The spans of all numbers that could be personal data; numbers side by side are told apart.

    A group of seven or more digits ends its number if another number can follow.
    """
    for m in _NUMBER.finditer(text):
        groups = [g.span() for g in _DIGITS.finditer(text, *m.span())]
        sizes = [b - a for a, b in groups]
        rest, first = sum(sizes), 0
        for i, size in enumerate(sizes):
            rest -= size
            if i + 1 == len(sizes) or size >= _FEWEST_DIGITS <= rest:
                unit = _split(sizes[first:i + 1])
                for k in range(first, i + 1, unit) if unit else ():
                    yield groups[k][0], groups[k + unit - 1][1]
                first = i + 1


class Mentions(NamedTuple):
    """Nodes of a text's graph: spans, label of the pattern matches (-1: none), the kind that an unlinked
    mention could be (-1: none), the words beside it from the nearest on, its group, links, and neighbours.

    Mentions with the same content are a group, and all are linked to one of them: a match if there is one.
    Neighbours are mentions of one form that follow each other in a list.
    """

    spans: list[tuple[int, int]]
    labels: np.ndarray
    could_be: list[int]
    beside: list[list[str]]
    groups: list[list[int]]
    links: np.ndarray
    neighbours: np.ndarray


def _could_be(text: str, start: int, end: int) -> int:
    """The kind that a mention without a pattern match could have by its form."""
    content = text[start:end]
    if "@" in content:
        return KINDS.index("email") if content.rpartition("@")[2] else -1
    inside_word = text[max(0, start - 1):start].isalnum() or text[end:end + 1].isalnum()
    if inside_word or content.count(".") == 3 or _DATE.fullmatch(content):
        return -1
    return KINDS.index("phone") if len(_NO_DIGIT.sub("", content)) <= 15 else -1


def _beside(text: str, start: int, end: int) -> list[str]:
    """Up to four words before a mention, from the nearest on, and then the word behind it."""
    before = _WORD.findall(text[max(0, start - 60):start].lower())[:-5:-1]
    return before + _WORD.findall(text[end:end + 30].lower())[:1]


def _content(mention: str) -> str:
    """What equal mentions share: an address without its host, all digits of a card, the last nine of a phone number."""
    local, at, _ = mention.lower().partition("@")
    if at:
        return "@" + local.strip("<>()[]\"',;:")
    digits = _NO_DIGIT.sub("", local)
    return mention if mention.count(".") == 3 else digits if len(digits) > 15 else digits[-9:]


def _alike(a: str, b: str) -> bool:
    """Whether two mentions have one form: both addresses, or numbers that end in groups of one size."""
    if "@" in a or "@" in b:
        return "@" in a and "@" in b
    return len(_NO_DIGIT.split(a)[-1]) == len(_NO_DIGIT.split(b)[-1])


def mentions(text: str, base: list[Span]) -> Mentions:
    """The pattern matches of a text and the other mentions like them, with their links and neighbours."""
    nodes = {(s.start, s.end): KINDS.index(s.kind) for s in base}
    taken = sorted(nodes)
    starts = np.array([a for a, _ in taken])
    reach = np.maximum.accumulate([b for _, b in taken]) if taken else np.zeros(0, int)
    for a, b in chain(numbers(text), (m.span() for m in _AROUND_AT.finditer(text))):
        k = int(np.searchsorted(starts, b)) - 1
        if k < 0 or reach[k] <= a:
            nodes.setdefault((a, b), -1)
    spans = sorted(nodes)
    same = defaultdict(list)
    for i, (a, b) in enumerate(spans):
        same[_content(text[a:b])].append(i)
    links = []
    for group in same.values():
        centre = next((i for i in group if nodes[spans[i]] >= 0), group[0])
        links += [(centre, i) for i in group if i != centre]
    labels = np.array([nodes[s] for s in spans], int)
    could_be = [_could_be(text, a, b) if nodes[a, b] < 0 else -1 for a, b in spans]
    neighbours = []
    for i, ((a, b), (c, d)) in enumerate(zip(spans, spans[1:])):
        kind = max(labels[i], could_be[i])
        if kind >= 0 and kind == max(labels[i + 1], could_be[i + 1]) and b <= c <= b + 12:
            gap = _LIST_GAP.fullmatch(text, b, c)
            if gap and (gap[1] or "").lower() not in _KNOWN and _alike(text[a:b], text[c:d]):
                neighbours.append((i, i + 1))
    return Mentions(spans, labels, could_be, [_beside(text, a, b) for a, b in spans], list(same.values()),
                    np.array(links, int).reshape(-1, 2), np.array(neighbours, int).reshape(-1, 2))


class Weights(NamedTuple):
    """Log-odds of each kind for a word beside a mention, and of equal labels for linked mentions."""

    words: dict[tuple[str, int], float]
    link: float


def _known_words() -> dict[tuple[str, int], float]:
    told = {(word, KINDS.index(kind)): _MOST for kind, words in _CUES.items() for word in words.split()}
    return told | {(word, KINDS.index("phone")): -_MOST for word in _OTHER.split()}


def _told(words: list[str], kind: int, weights: dict[tuple[str, int], float]) -> float:
    """What the words beside a mention say for a kind: the nearest clear one decides."""
    found = [weights.get((word, kind), 0.0) for word in words]
    return next((w for w in found if abs(w) >= 1), max(found, default=0.0))


def _text_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts a word stands beside a match of a kind (``yes``) or another mention that could be one.

    The empty word counts the texts with any such mention; kind -1 counts those with linked matches of equal kinds or not.
    """
    known = _known_words()
    for batch in batches:
        counts: Counter[tuple[str, int, bool]] = Counter()
        for value in batch.column("text"):
            text = value.as_py()
            if "@" not in text and not _NUMBER.search(text):
                continue
            found, seen = mentions(text, base_spans(text)), set()
            matched = {i for group in found.groups if (found.labels[group] >= 0).any() for i in group}
            for i, (label, could_be, words) in enumerate(zip(found.labels.tolist(), found.could_be, found.beside)):
                if label >= 0 or could_be >= 0 and i not in matched and _told(words, could_be, known) <= 0:
                    seen.update((word, max(label, could_be), label >= 0) for word in ("", *words))
            ends = found.labels[found.links]
            seen.update(("", -1, a == b) for a, b in ends[(ends >= 0).all(axis=1)].tolist())
            counts.update(seen)
        words, kinds, yes = zip(*counts) if counts else ((), (), ())
        yield pa.record_batch({"word": pa.array(words, pa.string()), "kind": pa.array(kinds, pa.int32()),
                               "yes": pa.array(yes, pa.bool_()), "n": pa.array(list(counts.values()), pa.int64())})


def learn(docs: DataFrame, rarest: int = 50_000) -> Weights:
    """Count the weights on all texts.

    A word counts if at least one in ``rarest`` of all words beside mentions is this one. So at most ``rarest`` words
    reach the Spark driver, and which ones depends on their share, not on the size of the corpus.
    """
    counts = texts(docs).where("text is not null").select("text").mapInArrow(
        _text_counts, "word string, kind int, yes boolean, n long")
    counted = cut_lineage(counts.groupBy("word", "kind").agg(
        F.sum(F.when(F.col("yes"), F.col("n")).otherwise(0)).alias("yes"),
        F.sum(F.when(F.col("yes"), 0).otherwise(F.col("n"))).alias("no")))
    either = F.col("yes") + F.col("no")
    total = counted.where("word <> ''").agg(F.sum(either)).first()[0] or 0
    rows = counted.where((F.col("word") == "") | (either * rarest >= total)).collect()
    totals = {r["kind"]: (r["yes"], r["no"]) for r in rows if not r["word"]}
    words = {}
    for r in rows:
        if r["word"]:
            yes, no = totals[r["kind"]]
            share = (yes + 1) / (yes + no + 2)
            # Five texts at the usual share keep rare words from telling much.
            odds = (r["yes"] + 5 * share) / (r["no"] + 5 * (1 - share)) * (1 - share) / share
            words[r["word"], r["kind"]] = max(-_MOST, min(_MOST, math.log(odds)))
    equal, other = totals.get(-1, (0, 0))
    # Equal digits are hardly ever chance, so a link always outweighs the lack of telling words.
    link = max(_MOST, min(8.0, math.log((equal + 1000) / (other + 1))))
    return Weights(words | _known_words(), link)


def _tied(n: int, edges: np.ndarray) -> np.ndarray:
    """How many mentions each one is tied to, directly or through others, itself included."""
    top = np.arange(n)
    while len(edges):
        low = np.minimum(top[edges[:, 0]], top[edges[:, 1]])
        new = top.copy()
        for side in (0, 1):
            np.minimum.at(new, edges[:, side], low)
            np.minimum.at(new, top[edges[:, side]], low)
        new = new[new]
        if (new == top).all():
            break
        top = new
    return np.bincount(top, minlength=n)[top]


def propagate(found: Mentions, weights: Weights, rounds: int = 20) -> np.ndarray:
    """Each mention's most likely label after belief propagation; -1 means no personal data.

    Pattern matches are observed and keep their label. Mentions tied together need the evidence that one alone would.
    The sum-product messages of all ties are updated together, and damped so that they settle.
    """
    n, states = len(found.spans), len(KINDS) + 1
    edges = np.concatenate([found.links, found.neighbours])
    alone = _ALONE / _tied(n, edges)
    own = np.full((n, states), -50.0)
    for group in found.groups:
        kinds = {int(k) for k in found.labels[group] if k >= 0}
        for i in group:
            if found.labels[i] >= 0:
                own[i, found.labels[i]] = 0.0
                continue
            own[i, -1] = 0.0
            if kinds:
                own[i, list(kinds)] = _ALONE
            elif (kind := found.could_be[i]) >= 0:
                own[i, kind] = alone[i] + _told(found.beside[i], kind, weights.words)
    belief = own.copy()
    if len(edges):
        source, target = np.concatenate([edges, edges[:, ::-1]]).T
        back = np.roll(np.arange(len(source)), len(edges))
        # Equal labels at both ends count more, by the weight of the tie.
        more = np.expm1(np.tile(np.repeat([weights.link, _MOST], [len(found.links), len(found.neighbours)]), 2))[:, None]
        messages = np.zeros((len(source), states))
        for _ in range(rounds):
            total = own.copy()
            np.add.at(total, target, messages)
            sent = total[source] - messages[back]
            odds = np.exp(sent - sent.max(axis=1, keepdims=True))
            new = np.log(odds.sum(axis=1, keepdims=True) + more * odds)
            messages = 0.5 * messages + 0.5 * (new - new.max(axis=1, keepdims=True))
        np.add.at(belief, target, messages)
    best = belief.argmax(axis=1)
    return np.where(best == states - 1, -1, best)


def all_spans(text: str, base: list[Span], weights: Weights) -> list[Span]:
    """The pattern matches and the mentions that the random field labels like them, by kind and start."""
    found = mentions(text, base)
    if (found.labels >= 0).all():
        return base
    labels = propagate(found, weights)
    added = [Span(KINDS[k], a, b) for (a, b), k, was in zip(found.spans, labels, found.labels) if was < 0 <= k]
    return sorted({*base, *added}, key=lambda s: (KINDS.index(s.kind), s.start))


SPANS = "array<struct<kind:string,start:int,end:int>>"


def find_spans(docs: DataFrame, weights: Weights) -> DataFrame:
    """``(doc_id, text, base, spans)`` for every row of ``(doc_id, text)``.

    ``base`` holds the pattern matches and ``spans`` these and what the random field adds.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        for batch in batches:
            base: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            spans = list(base)
            for chunk in text_chunks(batch.column("text")):
                telling = per_row_sums(_TELLING[chunk.data], chunk.bounds)
                for row in np.flatnonzero(telling) + chunk.first:
                    text = batch.column("text")[int(row)].as_py()
                    own = base_spans(text)
                    base[row] = [s._asdict() for s in own]
                    spans[row] = [s._asdict() for s in all_spans(text, own, weights)]
            yield pa.record_batch([batch.column("doc_id"), batch.column("text"), pa.array(base, pa.list_(span)),
                                   pa.array(spans, pa.list_(span))], names=["doc_id", "text", "base", "spans"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return texts(docs).mapInArrow(run, f"doc_id {key}, text string, base {SPANS}, spans {SPANS}")


def count_of(spans: Column, kind: str) -> Column:
    """How many of the spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    step = lambda done, s: F.struct(
        F.when(s["start"] >= done["at"], F.concat(
            done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit("<"), s["kind"], F.lit(">")
        )).otherwise(done["out"]).alias("out"),
        F.greatest(done["at"], s["end"]).alias("at"))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        ordered, start, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))))
