"""Whole-line set operations: distinct lines, occurrences, lines shared by files.

Lines compare character for character: no trimming, case folding or Unicode
normalization.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.operators.numbering import dense_positions
from textmill.operators.words import distinct_line_values


def union_all(*frames: DataFrame) -> DataFrame:
    """Concatenate frames by column name, keeping every row."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def union_distinct(*frames: DataFrame) -> DataFrame:
    """Merge frames by column name, one copy of each distinct row."""
    return union_all(*frames).distinct()


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct non-null line."""
    return distinct_line_values(lines)


def line_occurrences(lines: DataFrame) -> DataFrame:
    """(line, n): rows holding each distinct line; null lines form one group."""
    return lines.groupBy("line").agg(F.count(F.lit(1)).alias("n"))


def lines_in_several_files(lines: DataFrame, min_files: int = 2) -> DataFrame:
    """(line, n_files) for non-null lines found under at least ``min_files`` paths.

    (line, path) pairs are deduplicated first, with a partial aggregation, so
    a line repeated many times in one file costs one row per task.
    """
    pairs = lines.where(F.col("line").isNotNull()).select("line", "path").distinct()
    per_line = pairs.groupBy("line").agg(F.count(F.lit(1)).alias("n_files"))
    return per_line.where(F.col("n_files") >= min_files)


def numbered_distinct_lines(lines: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """(line, pos): the distinct lines numbered 1..D in UTF-8 byte order."""
    return dense_positions(distinct_line_values(lines), [F.col("line").asc()], num_partitions=num_partitions).select(
        "line", "pos"
    )


def merged_lines(first: DataFrame, second: DataFrame) -> DataFrame:
    """(line, in_first, in_second): every distinct non-null line, and which inputs hold it."""
    marked = first.select("line", F.lit(True).alias("a"), F.lit(False).alias("b")).unionByName(
        second.select("line", F.lit(False).alias("a"), F.lit(True).alias("b"))
    )
    return marked.where("line is not null").groupBy("line").agg(F.max("a").alias("in_first"), F.max("b").alias("in_second"))
