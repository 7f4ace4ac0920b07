"""Tables that are replaced as a whole, each time by a new version.

A version is a folder ``version=<number>``, complete once it has Spark's marker
``_SUCCESS``. Readers take the newest complete one, so they never see half of a
change. Older versions stay until you delete them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _numbers(spark: SparkSession, table: str, file: str = "") -> list[int]:
    """The versions of a table, or those that have ``file``."""
    found = spark._jvm.org.apache.hadoop.fs.Path(f"{table}/version=*{file}")
    folders = found.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(found) or []
    return [int(f.getPath().toString().removesuffix(file).rpartition("=")[2]) for f in folders]


def write_version(df: DataFrame, table: str) -> None:
    """Make ``df`` the newest version; what a failed attempt left is not touched."""
    df.write.parquet(f"{table}/version={max(_numbers(df.sparkSession, table), default=0) + 1}")


def newest_version(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest complete version, or None if there is none yet."""
    complete = _numbers(spark, table, "/_SUCCESS")
    return spark.read.parquet(f"{table}/version={max(complete)}") if complete else None
