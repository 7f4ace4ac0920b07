"""Parquet line tables: one row per line of a landed text file.

Every line table has ``path``, ``line_no``, ``line`` and ``arrived_at``; the
readers select only the columns a job needs, so the Parquet scan prunes the
rest and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINE_COLUMNS = ("path", "line_no", "line", "arrived_at")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``, optionally pruned to ``columns``."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def read_lines(spark: SparkSession, folder: str, *names: str, columns: tuple[str, ...] = LINE_COLUMNS) -> DataFrame:
    """Read one or more line tables of ``folder`` as one bag of lines (all rows kept)."""
    frames = [read_table(spark, folder, n, columns) for n in names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
