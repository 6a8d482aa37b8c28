"""Consecutive numbers within groups of any size, without a task that holds a whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_within(rows: DataFrame, group: str, part: Column, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: each row's place from 0, without gaps, within its ``group``.

    ``part`` splits every group into parts that are numbered side by side; the parts' sizes, a small
    table, then shift each part behind the ones before it. Rows are ordered by ``part``, then ``order``.
    """
    parted = rows.withColumn("_rank_part", part)
    sizes = parted.groupBy(group, "_rank_part").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(group).orderBy("_rank_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select(
        F.col(group).alias("_rank_group"), F.col("_rank_part").alias("_rank_at"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_rank_shift"))
    place = F.row_number().over(Window.partitionBy(group, "_rank_part").orderBy(*order))
    return (
        parted.withColumn("_rank_place", place)
        .join(shifts, (F.col(group) == F.col("_rank_group")) & (F.col("_rank_part") == F.col("_rank_at")))
        .withColumn(name, F.col("_rank_shift") + F.col("_rank_place") - 1)
        .drop("_rank_part", "_rank_at", "_rank_group", "_rank_shift", "_rank_place")
    )
