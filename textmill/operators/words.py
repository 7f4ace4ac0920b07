"""Word counting over line tables.

A token is a maximal run of characters other than space, tab, LF, CR and
form feed; tokens compare by exact code points. Every count is a
``groupBy(...).agg(count)``, which Spark plans as a partial aggregation before
the shuffle (the combiner of a MapReduce word count), so a hot word or a hot
file sends one row per task, not one per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textmill.functions.text import token, token_array, utc_day
from textmill.operators.numbering import dense_positions
from textmill.plans.workspace import saved

#: Bytes of text that one task counts by file.
TEXT_A_TASK = 4 << 20
#: Fewer files than this can be large enough to be counted by several tasks.
LARGE_FILES = 1000
#: Counts of words by file that one task sorts.
COUNTS_A_TASK = 500_000
#: Tasks that share the words of one file.
WORD_SLICES = 8


def tokenize(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("path", "line_no")) -> DataFrame:
    """One row per token occurrence: the ``keep`` columns and ``word``."""
    return lines.select(*keep, token(line_col).alias("word"))


def word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """(word, n): occurrences of every distinct token."""
    words = lines.select(token(line_col).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_by(lines: DataFrame, keys: list, line_col: str = "line") -> DataFrame:
    """(keys..., word, n): token occurrences per group of ``keys`` (names or aliased columns)."""
    words = lines.select(*keys, token(line_col).alias("word"))
    groups = [c for c in words.columns if c != "word"]
    return words.groupBy(*groups, "word").agg(F.count(F.lit(1)).alias("n"))


def word_count_by_file(lines: DataFrame) -> DataFrame:
    """(path, word, n): a file-by-word frequency table.

    Where a file's lines are spread over the table, a task that counts before
    the shuffle holds and moves nearly every token. So the lines are moved, each
    file to one of as many tasks as the text needs. Only a file with a large
    share of all text is counted where its lines are. The lines are read once
    more for the sizes, so they should be stored or cheap to compute.
    """
    sizes = lines.groupBy("path").agg(F.sum(F.octet_length("line")).alias("size")).persist()
    text = sizes.agg(F.sum("size")).first()[0] or 0
    large = [r["path"] for r in sizes.where(F.col("size") > max(text / LARGE_FILES, TEXT_A_TASK)).collect()]
    sizes.unpersist()
    is_large = F.coalesce(F.col("path").isin([p for p in large if p is not None]), F.lit(None in large))
    by_file = lines.where(~is_large) if large else lines
    counts = word_count_by(by_file.repartition(text // TEXT_A_TASK + 1, "path"), ["path"])
    return counts.unionByName(word_count_by(lines.where(is_large), ["path"])) if large else counts


def daily_word_count(lines: DataFrame) -> DataFrame:
    """(day, word, n): token occurrences per UTC day of arrival."""
    return word_count_by(lines, [utc_day("arrived_at").alias("day")])


def distinct_line_values(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The distinct non-null values of a line column."""
    return lines.select(line_col).where(F.col(line_col).isNotNull()).distinct()


def word_count_of_distinct_lines(lines: DataFrame) -> DataFrame:
    """(word, n) over the distinct lines only, each line counted once."""
    return word_count(distinct_line_values(lines))


def word_frequency_ranks(counts: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """(word, n, pos): words numbered 1..W by n descending, then word bytes ascending."""
    ranked = dense_positions(counts, [F.col("n").desc(), F.col("word").asc()], num_partitions=num_partitions)
    return ranked.select("word", "n", "pos")


def merge_counts(*counts: DataFrame) -> DataFrame:
    """Add up several (word, n) tables."""
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.groupBy("word").agg(F.sum("n").cast("long").alias("n"))


def next_word_shares(lines: DataFrame) -> DataFrame:
    """(word, next_word, n, share): how often each word directly follows another in a line."""
    tokens = lines.select(token_array("line").alias("t")).where(F.size("t") > 1)
    pair = F.transform(F.sequence(F.lit(1), F.size("t") - 1), lambda i: F.struct(F.get("t", i - 1).alias("word"), F.get("t", i).alias("next_word")))
    counts = saved(tokens.select(F.inline(pair)).groupBy("word", "next_word").agg(F.count(F.lit(1)).alias("n")), "word-pairs")
    totals = counts.groupBy("word").agg(F.sum("n").alias("total"))
    return counts.join(totals, "word").select("word", "next_word", "n", (F.col("n") / F.col("total")).alias("share"))


def file_keywords(lines: DataFrame, top: int = 10) -> DataFrame:
    """(path, pos, word, n, score): each file's ``top`` words by n times ln(files / files with the word)."""
    counts = saved(word_count_by_file(lines), "words-by-file")
    files = counts.select("path").distinct().count()
    parts = counts.count() // COUNTS_A_TASK + 1
    # Once saved, the table's size is known, so Spark can choose the join by it. If it sorts, the parts limit what a task sorts.
    spread = saved(counts.groupBy("word").agg(F.count(F.lit(1)).alias("d")), "files-by-word").repartition(parts, "word")
    score = F.round(F.col("n") * F.log(F.lit(files) / F.col("d")), 6)
    # Each slice of a file's words is cut to its first ones before they meet, so a file of very many words overloads no task.
    word_slice = F.pmod(F.hash("word"), F.lit(WORD_SLICES))
    scored = counts.join(spread, "word").repartition(parts, "path", word_slice).withColumn("score", score)
    place = F.row_number().over(Window.partitionBy("path").orderBy(F.desc("score"), "word"))
    return scored.withColumn("pos", place).where(F.col("pos") <= top).select("path", "pos", "word", "n", "score")
