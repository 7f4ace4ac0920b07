"""Deliveries of line files: re-deliveries, late arrivals, and the latest copy of each file.

A delivery is one (path, arrived_at) of a line table. Rows equal in path,
line_no and arrived_at are copies of one loaded row (a file loaded twice),
so a delivery's content is its distinct (line_no, line) rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.functions.text import utc_day
from textmill.operators.skew import ROWS_A_TASK, balanced_join
from textmill.operators.words import word_count

# Folder names carry the date a file belongs to: /data/<kind>/YYYY-MM-DD/...
FOLDER_DATE = r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/"


def deliveries(lines: DataFrame) -> DataFrame:
    """(path, arrived_at): one row per delivery."""
    return lines.select("path", "arrived_at").distinct()


def redelivered_files(lines: DataFrame) -> DataFrame:
    """(path, n_deliveries, first_arrival, last_arrival) for files delivered more than once."""
    per_file = deliveries(lines).groupBy("path").agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    )
    return per_file.where(F.col("n_deliveries") >= 2)


def late_files(lines: DataFrame) -> DataFrame:
    """(path, folder_day, arrival_day, days_late) for deliveries whose UTC arrival
    day is after the date in the file's folder name. Paths without a folder
    date are left out."""
    text = F.regexp_extract("path", FOLDER_DATE, 1)
    folder_day = F.when(text != F.lit(""), F.try_to_date(text, "yyyy-MM-dd"))
    dated = deliveries(lines).select(
        "path", folder_day.alias("folder_day"), utc_day("arrived_at").alias("arrival_day")
    ).distinct()
    return dated.where(F.col("folder_day").isNotNull() & (F.col("arrival_day") > F.col("folder_day"))).select(
        "path", "folder_day", "arrival_day", F.datediff("arrival_day", "folder_day").alias("days_late")
    )


def latest_delivery_lines(lines: DataFrame, rows_a_task: int = ROWS_A_TASK) -> DataFrame:
    """(path, line_no, line): the rows of each file's latest delivery, copies removed.

    The latest arrival per path is a small per-file table (one partial
    aggregation). Rows are first kept only if they belong to that delivery
    (the join is salted for files holding a large share of all rows, and
    Catalyst may broadcast the per-file table when it is small), and only the
    kept rows are then deduplicated.
    """
    rows = lines.select("path", "line_no", "line", "arrived_at")
    latest = rows.groupBy(F.col("path").alias("l_path")).agg(F.max("arrived_at").alias("l_arrived"))
    joined = balanced_join(rows, latest, "path", "l_path", rows_a_task)
    kept = joined.where(F.col("arrived_at") == F.col("l_arrived")).select("path", "line_no", "line")
    return kept.distinct()


def word_count_of_latest_deliveries(lines: DataFrame) -> DataFrame:
    """(word, n) over the latest delivery of every file, each loaded row once."""
    return word_count(latest_delivery_lines(lines))
