"""The tree of openings that conversations share, and how many tokens each shared opening saves.

Two conversations meet in a node if their first turns are the same. The tree is built by cutting at half depth
(as in a van Emde Boas layout): the prefixes that end at the cut get names, and each name becomes the root of
its own lower tree. Upper and lower trees then have half the depth and are cut in the same way, all of them
in one Spark job for each halving. On the way back, the totals of the lower trees are grafted upward onto
the upper halves. The number of jobs grows with the logarithm of the longest conversation, the rows of all jobs
with the number of turns times that logarithm. Turns are rows throughout: no conversation, node or group of
equal conversations is gathered in one place.

Turns are ordered by ``turn``, null first; equal numbers by role, then text, so repeated rows are repeated turns.
A null role or text counts as empty. Turns without a ``conv_id`` belong to no conversation and are left out. Very
long texts only pass through a hash. An empty table has no nodes. Other columns are not read. Names are 128-bit
hashes, which decide whether two openings are equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkmend.llm.ranking import number_within
from linkmend.operators.joins import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
# Turns of a conversation that are ordered together, as a power of two of their numbers.
TURNS_BITS = 10
# Ids of a node's conversations that are joined into one text before they are hashed, likewise.
IDS_BITS = 8


def number_turns(turns: DataFrame) -> DataFrame:
    """``(conv_id, at, role, text)`` with each turn's place ``at`` in its conversation, from 0."""
    known = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    part = F.coalesce(F.shiftright("turn", TURNS_BITS), F.lit(-(2**63)))
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    return number_within(known, "conv_id", part, order, "at").select("conv_id", "at", "role", "text")


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _hashes(*columns: Column | str) -> Column:
    return F.struct(*(F.xxhash64(F.lit(i), *columns).alias(f"h{i}") for i in range(2)))


def _block(depth: str, size: int) -> Column:
    return F.shiftright(depth, size.bit_length() - 1)


def _upper(depth: str, half: int) -> Column:
    return F.col(depth).bitwiseAND(F.lit(half)) == 0


def _named_prefixes(steps: DataFrame, conversations: DataFrame, deepest: int) -> DataFrame:
    """``(conv_id, turns, depth, name)`` for every prefix of every conversation, the empty one included."""
    named = [conversations.select("conv_id", "turns", F.lit(0).cast("long").alias("depth"), _hashes(F.lit(0)).alias("name"))]
    half = 1 << deepest.bit_length() >> 1
    while half:
        # Cut all trees of depth 2 * half: an upper half that is filled to its end names the cut prefix.
        filled = F.shiftleft(_block("at", 2 * half), half.bit_length()) + half <= F.col("turns")
        halves = (
            steps.where(_upper("at", half) & filled).groupBy("conv_id", _block("at", 2 * half).alias("block"))
            .agg(F.bit_xor("code.h0").alias("h0"), F.bit_xor("code.h1").alias("h1"))
        )
        tops = _union(named).withColumn("block", _block("depth", 2 * half))
        named.append(cut_lineage(tops.join(halves, ["conv_id", "block"]).select(
            "conv_id", "turns", (F.col("depth") + half).alias("depth"), _hashes("name", "h0", "h1").alias("name"))))
        half //= 2
    return _union(named)


def _grafted(own: DataFrame, prefixes: DataFrame, deepest: int) -> DataFrame:
    """``(name, n_leaves, saved_tokens)`` summed over each node's subtree.

    ``own`` has each node's own share with its ``depth`` and one of its conversations, whose prefixes are the
    node's ancestors.
    """

    def summed(parts: DataFrame) -> DataFrame:
        return parts.groupBy("name", "depth").agg(
            F.min("conv_id").alias("conv_id"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))

    parts, half = [own], 1
    while half <= deepest:
        # Lower trees of depth ``half`` are complete; their roots' totals go to all ancestors in the upper half.
        roots = summed(_union(parts).where(F.col("depth").bitwiseAND(F.lit(2 * half - 1)) == half))
        lower = roots.select("conv_id", _block("depth", 2 * half).alias("block"), "n_leaves", "saved_tokens")
        above = prefixes.where(_upper("depth", half)).select("conv_id", "depth", "name", _block("depth", 2 * half).alias("block"))
        parts.append(cut_lineage(summed(above.join(lower, ["conv_id", "block"]).drop("block"))))
        half *= 2
    return summed(_union(parts)).select("name", "n_leaves", "saved_tokens")


def _digests(members: DataFrame) -> DataFrame:
    """``(name, ends_sha256)`` over the ascending ids of each name's conversations, read as a stream."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, digest = None, None
        for batch in batches:
            done = []
            for h0, h1, ids in zip(*(batch.column(c).to_pylist() for c in ("h0", "h1", "ids"))):
                if (h0, h1) == name:
                    digest.update(b"," + ids.encode())
                    continue
                if name:
                    done.append((*name, digest.hexdigest()))
                name, digest = (h0, h1), hashlib.sha256(ids.encode())
            if done:
                yield pa.record_batch([pa.array(x) for x in zip(*done)], names=["h0", "h1", "ends_sha256"])
        if name:
            yield pa.record_batch([pa.array([x]) for x in (*name, digest.hexdigest())], names=["h0", "h1", "ends_sha256"])

    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda x: x.cast("string")), ",")
    lists = members.groupBy("name", F.shiftright("conv_id", IDS_BITS).alias("part")).agg(ids.alias("ids"))
    ordered = lists.select("name.*", "part", "ids").repartition("h0", "h1").sortWithinPartitions("h0", "h1", "part")
    found = ordered.mapInArrow(run, "h0 long, h1 long, ends_sha256 string")
    return found.select(F.struct("h0", "h1").alias("name"), "ends_sha256")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct opening of the conversations in ``turns (conv_id, turn, role, text)``.

    ``conversations (conv_id)`` names all conversations if some have no turns. A node is known by its smallest
    conversation ``conv_id`` and its ``depth``. ``n_convs`` conversations start with it, ``n_children`` nodes
    continue it and ``n_leaves`` nodes below it (or itself) have no continuation. ``saved_tokens`` is what storing
    the words of its subtree once instead of once for each conversation saves. ``ends_sha256`` is the digest of
    the ids of the conversations that end here.
    """
    numbered = cut_lineage(number_turns(turns).select(
        "conv_id", "at", F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"), _hashes("at", "role", "text").alias("code")))
    lengths = numbered.groupBy("conv_id").agg(F.count("*").alias("turns"))
    listed = (conversations.select("conv_id").where("conv_id is not null").distinct().join(lengths, "conv_id", "left")
              if conversations is not None else lengths)
    listed = cut_lineage(listed.select("conv_id", F.coalesce("turns", F.lit(0)).alias("turns")))
    deepest = listed.agg(F.max("turns")).first()[0] or 0
    steps = cut_lineage(numbered.join(listed, "conv_id"))

    prefixes = cut_lineage(_named_prefixes(steps, listed, deepest))
    nodes = cut_lineage(prefixes.groupBy("name", "depth").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")))
    last = nodes.withColumn("at", F.col("depth") - 1)
    parents = prefixes.select("conv_id", F.col("depth").alias("at"), F.col("name").alias("parent"))
    nodes = cut_lineage(
        last.join(parents, ["conv_id", "at"], "left").join(steps.select("conv_id", "at", "words"), ["conv_id", "at"], "left")
        .select("name", "depth", "conv_id", "n_convs", "parent", F.coalesce("words", F.lit(0)).alias("words")))
    children = nodes.groupBy(F.col("parent").alias("name")).agg(F.count("*").alias("n_children"))
    nodes = cut_lineage(nodes.join(children, "name", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))))
    own = nodes.select("name", "depth", "conv_id", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                       ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    above = nodes.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(_grafted(own, prefixes, deepest), "name")
        .join(_digests(prefixes.where("depth = turns").select("name", "conv_id")), "name", "left")
        .join(above, "parent", "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    )
