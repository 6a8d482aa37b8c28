"""The corpus operators applied to the tables of one folder: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmend.llm import (
    decontamination, language_id, packing, phrases, pii, quality_model, quality_rules, sharding, simhash, substring_dedup,
    suffix_dedup, token_files,
)
from linkmend.sources.storage import new_version, storage_root


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def fold(parts: int) -> Column:
    """Which of ``parts`` fixed folds a document belongs to, for held-out tests of trained models."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; fold 2 of 4 is held out of training."""
    docs = read(spark, data_dir, "documents")
    model = language_id.learn(docs.where(fold(4) != 2))
    return language_id.predict(docs, model).select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def line_first_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of every document and whether the line-first rules keep it."""
    return quality_rules.quality(read(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents shuffled uniformly into 24 shards whose row counts differ by one at most."""
    placed = sharding.shuffle_into_shards(read(spark, data_dir, "documents"), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"),
                         "slot", F.lit(None).cast("int").alias("grown_shard"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document; fold 0 of 5 is held out of training."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    model = quality_model.learn(docs, labels.where(fold(5) != 0).select("doc_id", F.col("quality").alias("label")))
    return quality_model.predict(docs, model).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The place of every document's pieces in training sequences of 2048 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = packing.cut_into_pieces(read(spark, data_dir, "documents"), f"{folder}/byte_bpe_50k.json", 2048)
    return packing.pack(pieces, 2048)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the near-duplicate group it belongs to."""
    found = simhash.near_duplicates(read(spark, data_dir, "documents"), shingle=4, most_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the stretch of words they share."""
    return decontamination.find_items(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and digest of the pattern matches, and all spans."""
    docs = read(spark, data_dir, "documents")
    found = pii.find_spans(docs, pii.learn(docs))
    counts = [pii.count_of(F.col("base"), kind).alias(f"n_{kind}") for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(pii.listed(F.col("base")), 256).alias("base_sha256"),
                        pii.listed(F.col("spans")).alias("spans"))


def repeated_bytes_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document keeps once 50-byte strings of earlier documents are removed."""
    return suffix_dedup.remove_repeated_strings(read(spark, data_dir, "documents")).drop("kept")


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document keeps once 50-word passages of earlier documents are removed."""
    return substring_dedup.remove_repeated_passages(read(spark, data_dir, "documents")).drop("kept_text")


def stored_token_ids(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where the ids of every document stand in the token files written from all documents, and their checksum."""
    vocabulary = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    folder = f"{storage_root(spark)}/token_files/{new_version()}"
    token_files.write_token_files(read(spark, data_dir, "documents"), folder, vocabulary, end_id=2)
    return token_files.read_documents(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 best phrases of two or three words of each language, counted over all documents."""
    return phrases.collocations(read(spark, data_dir, "documents"))
