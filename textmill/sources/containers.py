"""Many small files packed into few large container files, with an index.

Small files are laid end to end, and each half of a container's size along that
line makes a container of the files that begin there. Every file's place follows
from the sizes before it, so containers fill in parallel and none is overfull.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.operators.numbering import weighted_positions
from textmill.plans.workspace import qualified, saved
from textmill.sources.files import filesystem_of, list_files

#: Bytes copied at once.
CHUNK = 8 << 20
#: Bytes that one task copies, roughly.
TASK_BYTES = 256 << 20


def container_places(files: DataFrame, max_bytes: int) -> DataFrame:
    """(path, container, start, n_bytes) for files given as (path, n_bytes).

    A file of half of ``max_bytes`` or more has a container of its own. There
    are at most 2 * total / max_bytes + 1 containers.
    """
    small = F.col("n_bytes") * 2 < max_bytes
    # Ordered by a hash, empty files spread over the containers.
    laid, _ = weighted_positions(files.where(small), [F.xxhash64("path"), F.col("path")], "n_bytes", "first")
    laid = laid.withColumn("number", F.expr(f"2 * (first - 1) div {max_bytes}"))
    begins = laid.groupBy("number").agg(F.min("first").alias("begin"))
    together = laid.join(begins, "number").select(
        "path", F.format_string("small-%012d", "number").alias("container"), (F.col("first") - F.col("begin")).alias("start"), "n_bytes"
    )
    alone = files.where(~small).select(
        "path", F.concat(F.lit("large-"), F.sha2("path", 256)).alias("container"), F.lit(0).cast("long").alias("start"), "n_bytes"
    )
    return together.unionByName(alone)


def _copy(folder: str, out: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Over places sorted by container and start: write the containers, pass the places on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (source, base), (target, root) = filesystem_of(folder), filesystem_of(out)
        target.create_dir(root, recursive=True)
        attempt = TaskContext.get().taskAttemptId()
        name, sink = None, None

        def finish() -> None:
            if sink is not None:
                sink.close()
                target.move(f"{root}/_{name}-{attempt}", f"{root}/{name}")

        for batch in batches:
            for path, container, _, n_bytes in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if container != name:
                    finish()
                    name, sink = container, target.open_output_stream(f"{root}/_{container}-{attempt}", compression=None)
                copied = 0
                with source.open_input_stream(base.rstrip("/") + path, compression=None) as f:
                    while chunk := f.read(CHUNK):
                        sink.write(chunk)
                        copied += len(chunk)
                if copied != n_bytes:
                    raise OSError(f"{path} had {n_bytes} bytes when listed and {copied} when read")
            yield batch
        finish()

    return run


def pack_files(spark: SparkSession, folder: str, out: str, max_bytes: int) -> DataFrame:
    """Copy all files below ``folder`` into containers in ``out``; (path, container, start, n_bytes) of each.

    Containers are written while the returned rows are computed. Each appears
    under its name once it is whole; names that begin with ``_`` are what a
    lost task had begun.
    """
    folder, out = qualified(spark, folder), qualified(spark, out)
    places = saved(container_places(list_files(spark, folder).select("path", "n_bytes"), max_bytes), "places")
    tasks = (places.agg(F.sum("n_bytes")).first()[0] or 0) // TASK_BYTES + spark.sparkContext.defaultParallelism
    laid = places.repartition(tasks, "container").sortWithinPartitions("container", "start", "n_bytes")
    return laid.mapInArrow(_copy(folder, out), places.schema)
