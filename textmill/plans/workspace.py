"""Where jobs put intermediate and output folders when the caller gives none.

The shared folder is the one the cluster names in ``spark.checkpoint.dir``,
read from the session; it also receives ``DataFrame.checkpoint`` data. Each
call takes a fresh, uniquely named sub-folder, so runs never overwrite each
other.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises when the cluster names none."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder below the shared folder."""
    return f"{shared_dir(spark)}/textmill/{name}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved below the shared folder, its lineage cut.

    A lost executor then recomputes nothing before this point, and any
    sampled or partition-dependent layout of ``df`` stays fixed.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within it, Spark removes a query's shuffle files when the query ends, not when the driver next collects garbage."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def saved(df: DataFrame, name: str, parts: list[str] | None = None) -> DataFrame:
    """``df`` written once as Parquet below the shared folder and read back.

    Like :func:`checkpointed` it cuts the lineage, but later reads take only
    the columns they use, and rows lie in the written order. Rows with different
    values in the columns ``parts`` lie in folders of their own, so later reads
    can leave some out.
    """
    spark = df.sparkSession
    folder = fresh_dir(spark, name)
    with _shuffles_removed(spark):
        df.write.partitionBy(*parts or ()).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


class PlacedTable:
    """A growing table whose rows lie in buckets by some columns, below the shared folder.

    Joins and groupings on those columns read it without a shuffle. It has a
    name in the session's catalog only while rows are added, so it leaves
    nothing there.
    """

    def __init__(self, spark: SparkSession, keys: list[str], name: str) -> None:
        self.spark, self.keys = spark, keys
        self.folder = fresh_dir(spark, name)
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))

    def add(self, rows: DataFrame, grouped: bool = False) -> DataFrame:
        """Add rows with the columns of the first ones; returns all rows added so far.

        ``grouped`` rows come out of a join or grouping on the table's keys and
        are written where they are, without another shuffle.
        """
        name = f"textmill_{uuid.uuid4().hex}"
        keys, place = ", ".join(f"`{k}`" for k in self.keys), self.folder.replace("'", "\\'")
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
        self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({keys}) INTO {self.buckets} BUCKETS LOCATION '{place}'")
        try:
            with _shuffles_removed(self.spark):
                (rows if grouped else rows.repartition(self.buckets, *self.keys)).write.insertInto(name)
            return self.spark.table(name)
        finally:
            self.spark.sql(f"DROP TABLE {name}")  # the files stay


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme; one without gets that of the cluster's default file system."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(target).toString()
