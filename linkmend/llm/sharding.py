"""Uniform shuffle of a corpus into shards whose row counts differ by one at most.

Rows are first dealt into groups by a hash of their id. How many rows each group sends to each shard
is drawn exactly, as a matrix of hypergeometric counts whose rows add up to the groups' sizes and
whose columns add up to the shards' sizes. Each group then permutes its rows and cuts them by its row
of the matrix, and each shard permutes what it received. The result is distributed as one uniform
permutation of the whole corpus, yet no task handles more than a group or a part of a shard.

The result depends only on the rows, the seed and the number of shards. A null text has size 8 and
the checksum of an empty text; rows equal in every column are interchangeable; an empty table gives no
rows.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkmend.llm.ranking import number_within
from linkmend.operators.joins import cut_lineage

ROWS_PER_GROUP = 1_000_000
# A fixed number, so that the result does not depend on the session.
LEAST_GROUPS = 256


def hypergeometric(rng: random.Random, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` balls are good, drawing without replacement; any sizes.

    Inverts the distribution outwards from its mode, so the expected number of steps is about its
    standard deviation.
    """
    low, high = max(0, drawn - bad), min(good, drawn)
    mode = min(high, max(low, (drawn + 1) * (good + 1) // (good + bad + 2)))
    choose = lambda n, k: math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    peak = math.exp(choose(good, mode) + choose(bad, drawn - mode) - choose(good + bad, drawn))
    left = rng.random() - peak
    down, up, p_down, p_up = mode, mode, peak, peak
    while left > 0 and (down > low or up < high):
        if up < high:
            p_up *= (good - up) * (drawn - up) / ((up + 1) * (bad - drawn + up + 1))
            up += 1
            left -= p_up
            if left <= 0:
                return up
        if down > low:
            p_down *= down * (bad - drawn + down) / ((good - down + 1) * (drawn - down + 1))
            down -= 1
            left -= p_down
            if left <= 0:
                return down
    return mode


def communication_matrix(group_sizes: list[int], shard_sizes: list[int], seed: int) -> list[list[int]]:
    """Rows that each group sends to each shard, as a uniform permutation of all rows would."""
    rng, room, matrix = random.Random(seed), list(shard_sizes), []
    for size in group_sizes:
        row, rest, left = [], sum(room), size
        for free in room:
            sent = hypergeometric(rng, free, rest - free, left) if left and rest else 0
            row.append(sent)
            rest -= free
            left -= sent
        room = [free - sent for free, sent in zip(room, row)]
        matrix.append(row)
    return matrix


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` for every row of ``(doc_id, text)``.

    ``size`` is the text's UTF-8 length plus 8. ``slot`` counts from 0 within the shard, without gaps.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = cut_lineage(docs.select("doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
                                   F.crc32(text).alias("text_crc32")))
    total = rows.count()
    groups = max(LEAST_GROUPS, math.ceil(total / ROWS_PER_GROUP))
    key = F.pmod(F.xxhash64("doc_id", "text_crc32", F.lit(seed)), F.lit(groups))
    grouped = rows.withColumn("_from", key)
    sizes = {r["_from"]: r["count"] for r in grouped.groupBy("_from").count().collect()}
    order = sorted(sizes)
    matrix = communication_matrix([sizes[g] for g in order],
                                  [total // shards + (s < total % shards) for s in range(shards)], seed)
    cuts = [(g, [sum(row[:s + 1]) for s in range(shards)]) for g, row in zip(order, matrix)]
    plan = docs.sparkSession.createDataFrame(cuts, "_to long, cuts array<long>")

    def chance(step: int) -> Column:
        return F.xxhash64("doc_id", "text_crc32", "size", F.lit(seed), F.lit(step))

    local = number_within(grouped, "_from", F.pmod(chance(1), F.lit(16)), [chance(2), F.col("doc_id")], "_local")
    sent = local.join(plan, F.col("_from") == F.col("_to")).withColumn(
        "shard", F.size(F.filter("cuts", lambda cut: cut <= F.col("_local"))))
    parts = max(1, math.ceil(total / shards / ROWS_PER_GROUP)) * 16
    placed = number_within(sent, "shard", F.pmod(chance(3), F.lit(parts)), [chance(4), F.col("doc_id")], "slot")
    return placed.select("doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot"))
