"""From raw documents to packed training sequences, in five stages.

Each stage takes a session, the documents its predecessor kept, and the folder
of the tables; all but the last return documents with the same columns. ``run``
writes every stage's result to the shared folder, so a stage starts from files
and not from its predecessor's plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textmill.llm import contamination, line_dedup, packing, quality_rules, simhash
from textmill.llm.queries import tokenizer
from textmill.plans.workspace import saved


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def distinct_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that repeat an earlier line of the corpus, exactly or nearly."""
    return line_dedup.dedup_lines(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.one_of_each(docs, shingle_words=4, max_bits=4)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return contamination.without_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every piece of a document its place in the training sequences."""
    return packing.pack_documents(docs, tokenizer("word_bpe_49k.json").decode())


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", distinct_lines),
    ("near-duplicates", distinct_documents),
    ("decontamination", clean_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
