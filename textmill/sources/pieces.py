"""Files of any size as numbered pieces, each a row of its own.

A row of a table holds at most 2 GB. A larger file is cut every so many bytes;
tasks read their ranges of it directly, so neither the driver nor any task holds
more than a piece at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from textmill.plans.workspace import qualified
from textmill.sources.files import filesystem_of

#: Bytes that one task reads, roughly.
TASK_BYTES = 256 << 20


def file_pieces(spark: SparkSession, path: str, piece_bytes: int) -> DataFrame:
    """(piece, start, content) of one file, cut every ``piece_bytes`` bytes; only the last piece may be shorter.

    An empty file has no pieces. A missing file, and one that changes its size
    while it is read, are errors.
    """
    if not 0 < piece_bytes < 1 << 31:
        raise ValueError(f"piece_bytes must be between 1 and {(1 << 31) - 1}, not {piece_bytes}")
    file = qualified(spark, path)
    fs, name = filesystem_of(file)
    info = fs.get_file_info(name)
    if not info.is_file:
        raise FileNotFoundError(f"no such file: {path}")
    size = info.size
    number = -(-size // piece_bytes)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, name = filesystem_of(file)
        with fs.open_input_file(name) as source:
            if source.size() != size:
                raise OSError(f"{path} had {size} bytes at first and {source.size()} later")
            for batch in batches:
                for piece in batch.column(0).to_pylist():
                    start = piece * piece_bytes
                    content = source.read_at(min(piece_bytes, size - start), start)
                    if len(content) != min(piece_bytes, size - start):
                        raise OSError(f"short read of {path} at {start}: {len(content)} bytes")
                    yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (piece, start, content)], ["piece", "start", "content"])

    tasks = min(number, size // TASK_BYTES + spark.sparkContext.defaultParallelism)
    return spark.range(0, number, 1, max(tasks, 1)).mapInArrow(read, "piece long, start long, content binary")
