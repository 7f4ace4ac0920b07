"""Landed files: manifests, duplicate uploads and word counts of their text.

Input frames hold one row per file: (path, modified_at, content).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.functions.text import token
from textmill.sources.files import file_text


def manifest(files: DataFrame) -> DataFrame:
    """(path, n_bytes, digest): size and lowercase hex SHA-256 of each file's bytes."""
    return files.select(
        "path",
        F.length("content").cast("long").alias("n_bytes"),
        F.sha2(F.col("content"), 256).alias("digest"),
    )


def duplicate_file_groups(files: DataFrame) -> DataFrame:
    """(digest, n_bytes, n_files, paths) for every content shared by two or more files."""
    per_file = manifest(files)
    groups = per_file.groupBy("digest").agg(
        F.first("n_bytes").alias("n_bytes"),
        F.count(F.lit(1)).alias("n_files"),
        F.array_sort(F.collect_list("path")).alias("paths"),
    )
    return groups.where(F.col("n_files") >= 2)


def landed_text(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split files into text (path, text) and rejects (path, reason).

    Gzip files are decompressed; a file is text when the result is valid
    UTF-8. A leading byte-order mark is dropped from the text.
    """
    decoded = file_text(files)
    text = decoded.where(F.col("is_text")).select("path", "text")
    rejects = decoded.where(~F.col("is_text")).select(
        "path",
        F.when(F.col("raw").isNull(), F.lit("failed to decompress")).otherwise(F.lit("not valid UTF-8")).alias("reason"),
    )
    return text, rejects


def landed_word_count(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(word, n) over the text of all text files, and the rejected files."""
    text, rejects = landed_text(files)
    counts = text.select(token("text").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts, rejects
