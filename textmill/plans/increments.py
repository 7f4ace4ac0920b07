"""Tables kept up to date batch by batch, where a retried batch changes nothing.

Running word totals hold one row per word, in buckets by the word's hash. Each
batch makes a new version, a short list of where each bucket lies and of the
batches counted. Only buckets with words of the batch are written anew; the
others stay where earlier versions put them.

Distinct lines are a folder of ``batch_id=<id>`` sub-folders, one per applied
batch. Applying a batch writes its own sub-folder (overwriting any half-written
attempt) and Spark's commit marks it complete with ``_SUCCESS``; a batch whose
sub-folder is complete is skipped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.operators import words
from textmill.operators.words import distinct_line_values
from textmill.plans.versions import newest_version, write_version
from textmill.plans.workspace import saved

BATCH = "batch_id"

#: A version of running totals: the folder of each bucket, and the batches counted.
VERSION_SCHEMA = f"bucket int, buckets int, folder string, {BATCH} string"


def _batch_folder(table: str, batch_id: str) -> str:
    return f"{table.rstrip('/')}/{BATCH}={batch_id}"


def batch_applied(spark: SparkSession, table: str, batch_id: str) -> bool:
    """Whether the batch's sub-folder was completely written."""
    jvm = spark._jvm
    marker = jvm.org.apache.hadoop.fs.Path(_batch_folder(table, batch_id) + "/_SUCCESS")
    return bool(marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker))


def _table_exists(spark: SparkSession, table: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(table)
    return bool(p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p))


def _other_batches(spark: SparkSession, table: str, batch_id: str) -> DataFrame | None:
    if not _table_exists(spark, table):
        return None
    # With a schema, ids stay text: Spark would read "001" as the number 1.
    df = spark.read.schema(f"line string, {BATCH} string").option("basePath", table).parquet(table)
    return df.where(F.col(BATCH) != F.lit(str(batch_id)))


# Running word totals ------------------------------------------------------------


def merge_word_counts(spark: SparkSession, table: str, batch_lines: DataFrame, batch_id: str, buckets: int = 256) -> DataFrame:
    """Add the word counts of ``batch_lines`` to the totals table; returns the new totals.

    A batch already applied is not counted again. Only one batch at a time may
    be merged into a table. ``buckets`` counts for a new table, which keeps that
    number: a small batch rewrites as many buckets as it has different words.
    """
    last = newest_version(spark, table)
    if last is None or last.where(F.col(BATCH) == str(batch_id)).isEmpty():
        update_word_totals(spark, table, words.word_count(batch_lines), str(batch_id), last, buckets)
    return read_word_totals(spark, table)


def update_word_totals(
    spark: SparkSession, table: str, counts: DataFrame, batch_id: str | None, last: DataFrame | None, buckets: int = 256, replace: bool = False
) -> None:
    """Make a version of the totals that follows ``last`` (None: starts anew) and includes ``counts`` (word, n).

    The version names ``batch_id`` as counted, unless it is None.
    Counts are added to those of the same word, or with ``replace`` take their place.
    """
    version = last.collect() if last is not None else []  # a row for each bucket and batch
    lie_at = {row["bucket"]: row for row in version if row["folder"]}
    buckets = next((row["buckets"] for row in version), buckets)
    bucket = F.pmod(F.xxhash64("word"), F.lit(buckets)).cast("int").alias("bucket")
    counts = saved(counts.select("word", F.col("n").cast("long").alias("n"), bucket), "batch-counts")
    touched = {row["bucket"] for row in counts.select("bucket").distinct().collect()}
    if touched:
        held = _totals_in(spark, table, [row["folder"] for b, row in lie_at.items() if b in touched])
        if replace:
            merged = held.join(counts, "word", "left_anti").unionByName(counts.select("word", "n"))
        else:
            merged = words.merge_counts(held, counts.select("word", "n"))
        folder = f"totals/{uuid.uuid4().hex}"
        merged.select("word", "n", bucket).repartition("bucket").write.partitionBy("bucket").parquet(f"{table}/{folder}")
        lie_at |= {b: (b, buckets, f"{folder}/bucket={b}", None) for b in touched}
    applied = [row for row in version if row[BATCH] is not None]
    if batch_id is not None:
        applied.append((None, buckets, None, batch_id))
    rows = [*lie_at.values(), *applied]
    write_version(spark.createDataFrame([tuple(row) for row in rows], VERSION_SCHEMA).coalesce(1), table)


def _totals_in(spark: SparkSession, table: str, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], "word string, n long")
    return spark.read.schema("word string, n long").parquet(*(f"{table}/{folder}" for folder in folders))


def read_word_totals(spark: SparkSession, table: str) -> DataFrame:
    """(word, n): the totals over every applied batch."""
    version = newest_version(spark, table)
    if version is None:
        raise FileNotFoundError(f"no word totals in {table}")
    return _totals_in(spark, table, [row["folder"] for row in version.where("folder is not null").select("folder").collect()])


# Distinct lines -----------------------------------------------------------------


def append_distinct_lines(spark: SparkSession, table: str, batch_lines: DataFrame, batch_id: str) -> DataFrame:
    """Append the distinct non-null lines of the batch that the table does not hold yet.

    Returns the appended lines; a batch already applied appends nothing and
    returns no rows.
    """
    if batch_applied(spark, table, batch_id):
        return spark.createDataFrame([], "line string")
    fresh = distinct_line_values(batch_lines)
    held = _other_batches(spark, table, batch_id)
    if held is not None:
        fresh = fresh.join(held.select("line"), "line", "left_anti")
    target = _batch_folder(table, batch_id)
    fresh.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select("line")


def read_distinct_lines(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select("line")
