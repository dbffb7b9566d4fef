"""Corpus jobs: each applies one operator to a whole table of a data folder and returns its result.

Every job takes the session and a folder with ``documents``, ``benchmark``, ``labels`` and
``pages`` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (byte_pairs, chunk_fingerprints, decontamination, divergence, mixing, page_text, personal_data, quality, repeated_windows,
               simhash)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def documents_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The e-mail addresses, IP addresses, card and phone numbers in every document."""
    return personal_data.find_personal_data(_table(spark, data_dir, "documents"))


def documents_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix by source weights takes from every document, as large as 150 % of the corpus."""
    return mixing.mix(_table(spark, data_dir, "documents")) \
        .select("doc_id", "size", "source_size", "target", "taken", "source", "parts")


def documents_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def documents_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labelled documents that are not held out."""
    docs = _table(spark, data_dir, "documents")
    model = quality.train(docs, _table(spark, data_dir, "labels"))
    return quality.score_quality(docs.select("doc_id", "text"), model) \
        .select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "score",
                (F.col("score") >= 0.3).cast("int").alias("predicted"))


def documents_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of every document that also stand in a benchmark item, in windows of 13 words."""
    found = decontamination.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def documents_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the strings of 200 bytes that occur more than once in the corpus."""
    return repeated_windows.repeat_report(_table(spark, data_dir, "documents"))


def pages_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_text(_table(spark, data_dir, "pages"))


def documents_chunk_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document its fingerprint finds in an edited copy and in the next document."""
    return chunk_fingerprints.fingerprint_edits(_table(spark, data_dir, "documents"))


def documents_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """The token ids of every document and the text they decode to, as digests.

    ``vocabulary`` is a ``tokenizer.json`` file, by default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    words = byte_pairs.read_vocabulary(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = _table(spark, data_dir, "documents").select("doc_id", byte_pairs.encode(F.col("text"), words).alias("ids"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(byte_pairs.decode(F.col("ids"), words).cast("binary"), 256).alias("decoded_sha256"))


def documents_source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the word use of every source differs from that of the others, and by which words."""
    return divergence.audit_sources(_table(spark, data_dir, "documents"))
