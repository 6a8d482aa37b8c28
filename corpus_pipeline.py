"""Prepare the documents of a folder for training, one stage after the other.

Every stage takes ``(spark, docs, data_dir)`` and returns what the next one reads: documents in a known
language, one document of each group of near-duplicates, no benchmark text, personal data replaced by
its kind, and at last the token ids of all documents and their places in training sequences.

Any column can be null. A null or empty text has no language and goes with the first stage. Rows may share
an id: each is judged by its own text. Extra columns are carried along up to the last stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmend.llm import decontamination, language_id, packing, pii, simhash
from linkmend.llm.queries import read
from linkmend.operators.joins import checked_broadcast, cut_lineage
from linkmend.sources.storage import storage_root

SEQUENCE_TOKENS = 2048
# A text is in a known language if it reaches this part of what labelled texts usually reach.
LEAST_KNOWN = 0.5
# Words of a benchmark item that a document must hold to be dropped.
LEAST_WORDS = 5


def _keyed(docs: DataFrame) -> DataFrame:
    """Texts by id and text hash, since rows with different texts can share an id or have none."""
    return docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc_id"), "text")


def _picked(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """The documents whose key is among ``keys`` (``left_semi``) or not (``left_anti``)."""
    known = checked_broadcast(keys.select(
        F.col("doc_id.doc_id").alias("picked_id"), F.col("doc_id.text_hash").alias("picked_hash")).distinct())
    same = docs["doc_id"].eqNullSafe(known["picked_id"]) & (F.xxhash64(docs["text"]) == known["picked_hash"])
    return docs.join(known, same, how)


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter or in a language that no document names; keep all if none names its own."""
    model = language_id.learn(docs)
    if not model.languages:
        return docs
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"), F.col("lang").isNotNull().alias("labelled"))
    found = cut_lineage(language_id.predict(docs.select(key.alias("doc_id"), "text"), model))
    least = LEAST_KNOWN * language_id.usual_share(found.where("doc_id.labelled"))
    return _picked(docs, found.where((F.col("lang_pred") == language_id.UNKNOWN) | (F.col("known") < least)), "left_anti")


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, once if its row is repeated."""
    groups = simhash.near_duplicates(_keyed(docs), shingle=4, most_bits=4)
    copies = cut_lineage(groups.groupBy("doc_id", "component_id").count().where("doc_id <> component_id or count > 1"))
    repeated = _picked(docs, copies.where("doc_id = component_id"), "left_semi").dropDuplicates(["doc_id", "text"])
    return _picked(docs, copies, "left_anti").unionByName(repeated)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark, also with some words changed.

    Items of a few words, which any text can hold by chance, cost no document.
    """
    found = decontamination.find_items(_keyed(docs), read(spark, data_dir, "benchmark")).where(F.col("n_same") >= LEAST_WORDS)
    return _picked(docs, found, "left_anti")


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    others = [c for c in docs.columns if c != "text"]
    # The other columns travel as the key of each text, which saves joining them back.
    keyed = docs.select(F.struct(*others).alias("doc_id"), "text")
    found = pii.find_spans(keyed, pii.learn(docs)).withColumn("text", pii.redacted(F.col("text"), F.col("spans")))
    return found.select("doc_id.*", "text").withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place all documents in training sequences, with their token ids; ``packing.sequences`` joins these up."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(packing.cut_into_pieces(docs, tokenizer, SEQUENCE_TOKENS, keep_ids=True), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", known_languages),
    ("near_duplicates", distinct_documents),
    ("decontamination", without_benchmarks),
    ("personal_data", without_personal_data),
    ("packing", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each written to shared storage and read again."""
    docs, folder = read(spark, data_dir, "documents"), f"{storage_root(spark)}/corpus/{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
