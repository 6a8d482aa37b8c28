"""The prefix tree against one built turn by turn, on made-up conversations with odd rows."""

import hashlib
import re
from collections import defaultdict

import numpy as np

from linkmend.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, name string, depth int"


def plain_trie(conversations):
    """Rows of the tree of ``{conv_id: [(role, text), ...]}``."""
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
            if d:
                children[tuple(turns[:d - 1])].add(tuple(turns[:d]))
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * words
        if node:
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return sorted(
        (min(m), len(node), min(members[node[:-1]]) if node else -1, len(m), len(children[node]), leaves[node], saved[node],
         hashlib.sha256(",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(node)).encode()).hexdigest())
        for node, m in members.items())


def rows_of(found):
    return sorted(tuple(-1 if x is None else x for x in r) for r in found.collect())


def test_tree_equals_one_built_turn_by_turn(spark):
    rng = np.random.default_rng(4)
    conversations = {-5: [("user", "a  b\tc")] * 70, 3: [("user", "a  b\tc")] * 41 + [("bot", "")], 2000: []}
    for conv in range(10, 700, 3):
        conversations[conv] = [(str(rng.choice(["user", ""])), str(rng.choice(["a", "b c", "", "d\x0be f"]))) for _ in range(rng.integers(1, 8))]
    for conv in range(3000, 4000):  # one large group of equal conversations
        conversations[conv] = conversations[10]
    rows = [(c, i * 600 if i else None, r or None, t or None, "x", 1) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x", 1)], SCHEMA).repartition(5)
    listed = spark.createDataFrame([(c,) for c in (*conversations, None)], "conv_id long")
    assert rows_of(prefix_trie.prefix_trie(turns, listed)) == plain_trie(conversations)


def test_equal_turn_numbers_and_repeated_rows_are_ordered_by_their_content(spark):
    rows = [(1, 1, "b", "x", None, 0), (1, 1, "a", "y", None, 0), (1, 1, "a", "y", None, 0), (2, 7, "a", "y", None, 0)]
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA))
    assert rows_of(found) == plain_trie({1: [("a", "y"), ("a", "y"), ("b", "x")], 2: [("a", "y")]})


def test_no_turns_give_no_nodes(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
