"""Ready-made queries over a folder with the Parquet tables documents, pages,
embeddings, benchmark and labels. Each takes a session and that folder."""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.llm import contamination, languages, line_dedup, packing, quality_rules, secrets, shingle_join, simhash, suffix_tree, vector_codes, web_archive, whitening
from textmill.llm import token_counts as tokens


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(of: int) -> Column:
    """A document's fold, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of


def tokenizer(name: str) -> bytes:
    """A tokenizer file of the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, to plan training budgets and find texts over the context length."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return tokens.token_counts(docs, tokenizer("piece_bpe_32k.model")).drop("text")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics of every document and whether it is good enough to train on."""
    return quality_rules.quality_verdicts(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every document is under a model of the corpus; a tenth of the documents is not learned from."""
    return suffix_tree.score_documents(_table(spark, folder, "documents"), _fold(10) == 0)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document by its text, learned from three quarters of those with a known language."""
    return languages.identify_languages(_table(spark, folder, "documents"), _fold(4) == 2)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials, for masking before training."""
    return secrets.scan_secrets(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 2,048 tokens."""
    definition = tokenizer("word_bpe_49k.json").decode()
    return packing.pack_documents(_table(spark, folder, "documents"), definition)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash of every document and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=4, max_bits=4)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of documents that each one shares nine tenths of its three-word runs with, directly or through others."""
    return shingle_join.similar_documents(_table(spark, folder, "documents"), words=3, percent=90)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats items of the benchmark, in runs of ten words."""
    found = contamination.find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.drop("text_key")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat, exactly or nearly, an earlier line of the corpus."""
    return line_dedup.dedup_lines(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What a web archive of all pages holds, read back through its index: sizes, digests and revisits."""
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    return web_archive.archive_and_read(_table(spark, folder, "pages"), date).drop("payload")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings along their 16 directions of most variance, brought to unit variance."""
    return whitening.whiten(_table(spark, folder, "embeddings"), components=16, steps=64, shift=1_000_000)


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as a code of eight bytes, with what the code loses."""
    return vector_codes.coded_vectors(_table(spark, folder, "embeddings"))
