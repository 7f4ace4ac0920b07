"""Ready-made queries over a folder of line tables.

Each function takes a session and the folder holding the Parquet tables
(``prose_lines``, ``dated_lines``, ``number_lines``, ``edge_lines``,
``factory_lines``, ``address_lines``, ``landed_files``) and returns a
DataFrame. Jobs that write files write them to a fresh folder below
``spark.checkpoint.dir`` and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.operators import deliveries
from textmill.operators import files as file_ops
from textmill.operators import graph, numbers, records, sketches, words
from textmill.operators import lines as line_ops
from textmill.plans import jobs
from textmill.plans.workspace import fresh_dir, saved
from textmill.sources.tables import LINE_COLUMNS, read_lines, read_table


def _lines(spark: SparkSession, folder: str, *names: str, columns=LINE_COLUMNS) -> DataFrame:
    return read_lines(spark, folder, *names, columns=columns)


def _mixed(spark: SparkSession, folder: str, columns=LINE_COLUMNS) -> DataFrame:
    return _lines(spark, folder, "factory_lines", "address_lines", columns=columns)


def _edges(spark: SparkSession, folder: str) -> DataFrame:
    return records.parsed_edges(_lines(spark, folder, "edge_lines", columns=("line",)))


def _stored_edges(spark: SparkSession, folder: str) -> DataFrame:
    """The edges, parsed once for queries that read them several times."""
    return saved(_edges(spark, folder), "parsed-edges")


def _values(spark: SparkSession, folder: str) -> DataFrame:
    return records.valid_integers(_lines(spark, folder, "number_lines", columns=("line",)))


# Word counts ------------------------------------------------------------------


def word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    out = fresh_dir(spark, "word_count_job")
    return jobs.word_count_job(_lines(spark, folder, "prose_lines", columns=("line",)), out)


def word_count_by_file(spark: SparkSession, folder: str) -> DataFrame:
    return words.word_count_by_file(_lines(spark, folder, "prose_lines", columns=("path", "line")))


def daily_word_count(spark: SparkSession, folder: str) -> DataFrame:
    return words.daily_word_count(_lines(spark, folder, "prose_lines", columns=("arrived_at", "line")))


def word_count_of_distinct_lines(spark: SparkSession, folder: str) -> DataFrame:
    return words.word_count_of_distinct_lines(_lines(spark, folder, "prose_lines", columns=("line",)))


def word_frequency_ranks(spark: SparkSession, folder: str) -> DataFrame:
    counts = words.word_count(_lines(spark, folder, "prose_lines", columns=("line",)))
    return words.word_frequency_ranks(counts)


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    return words.tokenize(_lines(spark, folder, "prose_lines", columns=("path", "line_no", "line")))


def next_word_shares(spark: SparkSession, folder: str) -> DataFrame:
    return words.next_word_shares(_lines(spark, folder, "prose_lines", columns=("line",)))


def file_keywords_job(spark: SparkSession, folder: str) -> DataFrame:
    out = fresh_dir(spark, "file_keywords_job")
    jobs.file_keywords_job(_lines(spark, folder, "prose_lines", columns=("path", "line")), out)
    return spark.read.parquet(out)


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_tokens(_lines(spark, folder, "prose_lines", columns=("line",)))


def approx_heavy_words(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.heavy_hitters(_lines(spark, folder, "prose_lines", columns=("line",)), phi=0.001, eps=0.0001)


# Lines ------------------------------------------------------------------------


def dedup_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    out = fresh_dir(spark, "dedup_lines_job")
    return jobs.dedup_lines_job(_lines(spark, folder, "dated_lines", columns=("line",)), out)


def dated_records_job(spark: SparkSession, folder: str) -> DataFrame:
    out, bad = fresh_dir(spark, "dated_records_job"), fresh_dir(spark, "dated_records_job-quarantine")
    return jobs.dated_records_job(_lines(spark, folder, "dated_lines"), out, "drop", bad)


def line_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    return line_ops.line_occurrences(_lines(spark, folder, "dated_lines", columns=("line",)))


def lines_in_several_files(spark: SparkSession, folder: str) -> DataFrame:
    return line_ops.lines_in_several_files(_lines(spark, folder, "dated_lines", columns=("path", "line")))


def numbered_distinct_lines(spark: SparkSession, folder: str) -> DataFrame:
    return line_ops.numbered_distinct_lines(_lines(spark, folder, "dated_lines", columns=("line",)))


def union_all(spark: SparkSession, folder: str) -> DataFrame:
    return line_ops.union_all(
        read_table(spark, folder, "dated_lines", LINE_COLUMNS), read_table(spark, folder, "number_lines", LINE_COLUMNS)
    )


# Integers ---------------------------------------------------------------------


def sum_by_key(spark: SparkSession, folder: str) -> DataFrame:
    table, _ = records.integer_table(_lines(spark, folder, "number_lines", columns=("path", "line_no", "line")))
    return numbers.sum_by_key(table, "path", "value")


def malformed_number_lines(spark: SparkSession, folder: str) -> DataFrame:
    return records.malformed_integer_lines(_lines(spark, folder, "number_lines"))


def integer_table_job(spark: SparkSession, folder: str) -> DataFrame:
    out, bad = fresh_dir(spark, "integer_table_job"), fresh_dir(spark, "integer_table_job-quarantine")
    jobs.integer_table_job(_lines(spark, folder, "number_lines"), out, "drop", bad)
    return spark.read.parquet(out)


def range_bucket_counts(spark: SparkSession, folder: str) -> DataFrame:
    return numbers.range_bucket_counts(_values(spark, folder))


def range_partition(spark: SparkSession, folder: str) -> DataFrame:
    out = fresh_dir(spark, "range_partition")
    jobs.range_partition_job(_lines(spark, folder, "number_lines", columns=("line",)), out)
    back = spark.read.parquet(out)
    return back.select(F.col("value").cast("int").alias("value"), F.col("bucket").cast("int").alias("bucket"))


def range_sharded_sort(spark: SparkSession, folder: str) -> DataFrame:
    out = fresh_dir(spark, "range_sharded_sort")
    jobs.range_sharded_sort_job(_lines(spark, folder, "number_lines", columns=("line",)), out)
    back = spark.read.text(out)
    parts = F.split(F.col("value"), "\t", 2)
    return back.select(
        F.col("bucket").cast("int").alias("bucket"),
        parts.getItem(0).cast("long").alias("pos"),
        parts.getItem(1).cast("int").alias("value"),
    )


def numbered_distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    return numbers.numbered_distinct_values(_values(spark, folder))


def approx_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.value_quantiles(_values(spark, folder))


# Edges ------------------------------------------------------------------------


def edge_table_job(spark: SparkSession, folder: str) -> DataFrame:
    out, bad = fresh_dir(spark, "edge_table_job"), fresh_dir(spark, "edge_table_job-quarantine")
    jobs.edge_table_job(_lines(spark, folder, "edge_lines"), out, "drop", bad)
    return spark.read.parquet(out)


def grandparent_job(spark: SparkSession, folder: str) -> DataFrame:
    out, bad = fresh_dir(spark, "grandparent_job"), fresh_dir(spark, "grandparent_job-quarantine")
    return jobs.grandparent_job(_lines(spark, folder, "edge_lines"), out, "drop", bad)


def family_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    out, bad = fresh_dir(spark, "family_groups_job"), fresh_dir(spark, "family_groups_job-quarantine")
    jobs.family_groups_job(_lines(spark, folder, "edge_lines"), out, "drop", bad)
    return spark.read.parquet(out)


def related_parents_job(spark: SparkSession, folder: str) -> DataFrame:
    out, bad = fresh_dir(spark, "related_parents_job"), fresh_dir(spark, "related_parents_job-quarantine")
    jobs.related_parents_job(_lines(spark, folder, "edge_lines"), out, "drop", bad)
    return spark.read.parquet(out)


def grandparent_path_counts(spark: SparkSession, folder: str) -> DataFrame:
    return graph.grandparent_path_counts(_stored_edges(spark, folder))


def distinct_grandparent_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return graph.distinct_grandparent_pairs(_stored_edges(spark, folder))


def great_grandparent_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return graph.great_grandparents(_stored_edges(spark, folder))


def node_degrees(spark: SparkSession, folder: str) -> DataFrame:
    return graph.node_degrees(_edges(spark, folder))


def all_ancestors(spark: SparkSession, folder: str) -> DataFrame:
    return graph.all_ancestors(_stored_edges(spark, folder))


# Factories and addresses ------------------------------------------------------


def factory_address_job(spark: SparkSession, folder: str) -> DataFrame:
    out, bad = fresh_dir(spark, "factory_address_job"), fresh_dir(spark, "factory_address_job-quarantine")
    return jobs.factory_address_job(_mixed(spark, folder), out, "drop", bad, compression="gzip")


def split_mixed_records_job(spark: SparkSession, folder: str) -> DataFrame:
    fac, adr = fresh_dir(spark, "split_mixed_records_job-factories"), fresh_dir(spark, "split_mixed_records_job-addresses")
    bad = fresh_dir(spark, "split_mixed_records_job-quarantine")
    jobs.split_mixed_records_job(_mixed(spark, folder), fac, adr, "drop", bad)
    left = spark.read.parquet(fac).select(F.lit("left").alias("side"), "name", "id")
    right = spark.read.parquet(adr).select(F.lit("right").alias("side"), "name", "id")
    return left.unionByName(right)


def malformed_join_lines(spark: SparkSession, folder: str) -> DataFrame:
    return records.malformed_mixed_lines(_mixed(spark, folder))


# Landed files -----------------------------------------------------------------


def _landed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landed_files", ("path", "modified_at", "content"))


def landed_word_count(spark: SparkSession, folder: str) -> DataFrame:
    out, rejects = fresh_dir(spark, "landed_word_count"), fresh_dir(spark, "landed_word_count-rejects")
    jobs.landed_word_count_job(_landed(spark, folder), out, rejects)
    return spark.read.parquet(out)


def duplicate_file_groups(spark: SparkSession, folder: str) -> DataFrame:
    return file_ops.duplicate_file_groups(_landed(spark, folder))


# Deliveries -------------------------------------------------------------------


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.redelivered_files(_lines(spark, folder, "prose_lines", columns=("path", "arrived_at")))


def late_files(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.late_files(_lines(spark, folder, "prose_lines", columns=("path", "arrived_at")))


def word_count_of_latest_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.word_count_of_latest_deliveries(_lines(spark, folder, "prose_lines"))
