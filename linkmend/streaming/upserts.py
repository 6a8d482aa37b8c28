"""Micro-batch merges: probe answers into the shop vote, candidate links into the mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

from linkmend.operators.health import domain_vote, judge, probe_answers
from linkmend.operators.joins import cut_lineage
from linkmend.operators.matching import best_candidates, best_link, handle_match, merge_links, stamp_window
from linkmend.streaming.keyed_table import KeyedTable

# Probe answers per stored URL, as merged so far.
ANSWERS = StructType(
    [
        StructField("url", StringType(), True),
        StructField("https_answer", IntegerType(), True),
        StructField("http_answer", IntegerType(), True),
        StructField("has_https", BooleanType(), True),
        StructField("has_http", BooleanType(), True),
    ]
)
# The best new link of each id so far.
NEW_LINKS = StructType([StructField("id", StringType(), True), StructField("url", StringType(), True)])


class VoteMerger:
    """Keeps per-URL answers and the per-shop vote current as probe answers arrive.

    Only answers for sampled URLs are kept. Each batch merges its answers into the answer table,
    then re-judges the sample rows of the shops it touched and writes their new vote.
    """

    def __init__(self, sample: DataFrame, answers: KeyedTable, votes: KeyedTable):
        self.sample = sample
        self.answers = answers
        self.votes = votes

    def start(self) -> None:
        """Epoch 0: every sampled shop voted with no answers at all."""
        if not self.votes.has_commits():
            empty = self.sample.sparkSession.createDataFrame([], self.answers.schema)
            self.votes.write(domain_vote(judge(self.sample, empty)), 0)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        epoch = batch_id + 1
        fresh = probe_answers(batch).join(self.sample.select("url").distinct(), "url", "left_semi")
        earlier = self.answers.current(before=epoch, only_keys=fresh)
        merged = fresh.unionByName(earlier).groupBy("url").agg(
            F.max("https_answer").alias("https_answer"),
            F.max("http_answer").alias("http_answer"),
            F.bool_or("has_https").alias("has_https"),
            F.bool_or("has_http").alias("has_http"),
        )
        self.answers.write(merged, epoch)
        shops = self.sample.join(merged.select("url"), "url", "left_semi").select("domain").distinct()
        shop_sample = self.sample.join(shops, "domain", "left_semi")
        known = self.answers.current(before=epoch + 1, only_keys=shop_sample)
        self.votes.write(domain_vote(judge(shop_sample, known)), epoch)


class MappingMerger:
    """Merges each batch of candidate links into the mapping by id.

    The stream's matches are kept in a table of their own, one best link for each id, so a batch reads
    what earlier batches matched and never the mapping. A new match replaces every previous row of its id,
    which ``mapping`` does when it is read: the result equals one refresh over all links.
    """

    def __init__(self, catalog: DataFrame, links: KeyedTable, as_of: str):
        self.catalog = catalog
        self.links = links
        self.as_of = as_of

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        fresh = cut_lineage(handle_match(self.catalog, best_candidates(batch)))
        known = self.links.current(before=batch_id, only_keys=fresh)
        self.links.write(best_link(stamp_window(fresh.unionByName(known), self.as_of)), batch_id)

    def mapping(self, previous: DataFrame) -> DataFrame:
        """The best row of each id after the batches merged so far, with ``previous`` as the mapping before them."""
        return merge_links(self.links.current(), previous, self.as_of)
