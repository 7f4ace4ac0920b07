"""Uploaded files kept up to date with their source folder.

An upload is a Parquet table of files. Bringing it up to date appends a version
with the new and changed files and the names of removed ones. Nothing that lies
there already is rewritten or deleted, and unchanged files are not copied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.operators.files import manifest
from textmill.plans.workspace import qualified, saved
from textmill.sources.files import list_files, read_files, read_listed_files


def _versions(spark: SparkSession, dest: str) -> DataFrame:
    """All rows of an upload; those of the first upload have version 0, and those landed by a stream no digest."""
    table = spark.read.option("mergeSchema", "true").parquet(dest)
    added = {"version": F.lit(0).cast("long"), "removed": F.lit(False), "digest": F.lit(None).cast("string")}
    return table.withColumns({c: F.coalesce(c, first) if c in table.columns else first for c, first in added.items()})


def _held_digests(spark: SparkSession, dest: str) -> DataFrame:
    """(path, version, removed, held) of all rows; only the content of rows stored without a digest is read."""
    rows = _versions(spark, dest)
    stored = rows.where("removed or digest is not null").select("path", "version", "removed", F.col("digest").alias("held"))
    return stored.unionByName(rows.where("not removed and digest is null").select("path", "version", "removed", F.sha2("content", 256).alias("held")))


def uploaded_files(spark: SparkSession, dest: str) -> DataFrame:
    """(path, modified_at, content) of the files an upload holds now."""
    rows = _versions(spark, dest)
    newest = rows.groupBy("path").agg(F.max("version").alias("version"))
    return rows.join(newest, ["path", "version"]).where("not removed").select("path", "modified_at", "content")


def sync_folder_job(spark: SparkSession, src: str, dest: str) -> DataFrame:
    """Bring the upload at ``dest`` up to date with the folder ``src``; read it with :func:`uploaded_files`.

    Returns (path, action, digest) for every path of either: ``new``,
    ``changed``, ``unchanged`` or ``removed``, and the SHA-256 of the source
    file. Only the bytes decide whether a file changed. A missing folder and
    any read or write error fail the job, which can then be run again. Only one
    run at a time may write to an upload.
    """
    src = qualified(spark, src)
    held = _held_digests(spark, dest).groupBy("path").agg(F.max_by(F.struct("removed", "held"), "version").alias("last"), F.max("version").alias("version"))
    held = saved(held.select("path", "version", "last.*"), "held-files")
    version = (held.agg(F.max("version")).first()[0] or 0) + 1

    listing = list_files(spark, src)
    both = manifest(read_files(spark, src)).join(held.where("not removed").select("path", "held"), "path", "full_outer")
    action = (
        F.when(F.col("held").isNull(), "new")
        .when(F.col("digest").isNull(), "removed")
        .when(F.col("held") == F.col("digest"), "unchanged")
        .otherwise("changed")
    )
    actions = saved(both.select("path", action.alias("action"), "digest"), "actions")

    landing = listing.join(actions.where("action in ('new', 'changed')"), "path", "left_semi")
    landed = read_listed_files(spark, src, landing).withColumns({"removed": F.lit(False), "digest": F.sha2("content", 256)})
    gone = actions.where("action = 'removed'").select("path", F.lit(True).alias("removed"))
    added = landed.unionByName(gone, allowMissingColumns=True).withColumn("version", F.lit(version).cast("long"))
    added.write.mode("append").parquet(dest)
    return actions
