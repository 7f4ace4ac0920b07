"""Vectors as short codes: each part of a vector is named by its nearest codebook entry.

Vectors are rounded down to whole numbers and cut into equal parts; every part
position has a codebook of its own, learned by ball k-means. The parts that an
entry holds lie in a ball around it, whose radius tells which other entries may
be nearer to any of them. A part nearer to its entry than half the way to the
next one is in the stable core and keeps it; the others lie in rings, each of
which has only some entries left as candidates. All comparisons are between
whole numbers, so codes are exact, whatever the layout of the table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.llm.vectors import in_steps, is_finite, matrix, summed
from textmill.plans.workspace import saved

#: Entries up to this size have squared distances that fit 64 bits, at up to 128 entries a vector.
LARGEST = 1 << 27
FAR = np.iinfo(np.int64).max


def _squares(x: np.ndarray) -> np.ndarray:
    return (x * x).sum(-1)


def nearest(points: np.ndarray, entries: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry to each point, the lower one of equals, and the squared distance.

    ``own`` has any entry for each point; the nearer it is, the less is left to
    compare. An entry can only be as near as the own one if it is at most twice
    the point's distance away from that.
    """
    own, distance = own.copy(), _squares(points - entries[own])
    apart = _squares(entries[:, None] - entries)
    np.fill_diagonal(apart, FAR)
    radius = np.zeros(len(entries), np.int64)
    np.maximum.at(radius, own, distance)
    neighbours = int((apart <= 4 * radius[:, None]).sum(1).max(initial=0))
    order = np.argsort(apart, 1, kind="stable")[:, :neighbours]
    apart = np.take_along_axis(apart, order, 1)
    if not neighbours:
        return own, distance
    moving = np.flatnonzero(apart[own, 0] <= 4 * distance)
    ball = own[moving]
    ring = (apart[ball] <= 4 * distance[moving, None]).sum(1)
    for place in range(ring.max(initial=0)):
        inside = ring > place
        at, other = moving[inside], order[ball[inside], place]
        way = _squares(points[at] - entries[other])
        nearer = (way < distance[at]) | (way == distance[at]) & (other < own[at])
        own[at[nearer]], distance[at[nearer]] = other[nearer], way[nearer]
    return own, distance


def _parts(vectors: pa.ListArray, parts: int) -> np.ndarray:
    """A batch as part position x row x place within the part."""
    rows = matrix(vectors)
    if rows.shape[1] % parts:
        raise ValueError(f"vectors of {rows.shape[1]} entries cannot be cut into {parts} equal parts")
    if len(rows) and max(rows.max(), -rows.min()) > LARGEST:
        raise ValueError(f"an entry is larger than {LARGEST} steps")
    return np.ascontiguousarray(rows.reshape(len(rows), parts, -1).transpose(1, 0, 2))


def _codes(column: pa.Array, parts: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, parts).T


def _assigned(rows: DataFrame, books: np.ndarray) -> DataFrame:
    """``rows`` (vec_id, label, x, code) with the codes that ``books`` gives them, and the error of each."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            points = _parts(batch.column(2), len(books))
            old = _codes(batch.column(3), len(books)).astype(np.int64)
            found = [nearest(p, book, own) for p, book, own in zip(points, books, old, strict=True)]
            codes = np.stack([own for own, _ in found], 1).astype(np.uint8)
            error = np.sum([distance for _, distance in found], 0)
            columns = [*batch.columns[:3], pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "x", "code", "error"])

    kinds = dict(rows.dtypes)
    return rows.select("vec_id", "label", "x", "code").mapInArrow(
        assign, f"vec_id {kinds['vec_id']}, label {kinds['label']}, x array<long>, code binary, error long"
    )


def _moved(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry as the mean of its parts, rounded down; entries without parts stay."""
    parts, entries, width = books.shape

    def sums(batch: pa.RecordBatch) -> np.ndarray:
        total = np.zeros((parts, entries, width + 1), np.int64)
        for own, points, sum_of in zip(_codes(batch.column(1), parts), _parts(batch.column(0), parts), total, strict=True):
            np.add.at(sum_of, own, np.concatenate([points, np.ones((len(points), 1), np.int64)], 1))
        return total.ravel()

    total = summed(rows.select("x", "code"), sums).reshape(parts, entries, width + 1)
    count = total[..., -1:]
    return np.where(count > 0, total[..., :-1] // np.maximum(count, 1), books)


def compress(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, steps: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, label, x, code, error) of each vector, and the codebooks as part x entry x place.

    ``vectors`` has the columns vec_id, embedding and label. ``x`` is the vector
    in whole ``steps``, ``code`` one byte a part, ``error`` the squared distance
    between ``x`` and what the code stands for. Codebooks start as the vectors
    with the smallest ids (ids that are null come last, equal ids in the order
    of their vectors); up to 256 ``entries``. Rows whose vector is null or
    empty or has a null or non-finite entry are left out. Repeated rows count
    and return as often as they occur. An empty table gives no codebooks.
    """
    rows = vectors.where(is_finite("embedding")).select("vec_id", "label", in_steps("embedding", steps).alias("x"))
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "x").limit(entries).select("x").toArrow()["x"].combine_chunks()
    rows = rows.withColumn("code", F.lit(bytes(parts)))
    if not len(first):
        return rows.withColumn("error", F.lit(0).cast("long")), np.zeros((parts, 0, 0), np.int64)
    books = _parts(first, parts)
    for _ in range(rounds):
        rows = saved(_assigned(rows, books), "vector-codes")
        books = _moved(rows, books)
    return _assigned(rows, books), books


def digest(books: np.ndarray) -> str:
    """SHA-256 of all codebook entries as decimal numbers, by part, entry and place."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def coded_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> DataFrame:
    """(vec_id, code, error, label_error, codebooks_sha256) of each vector; codes as hexadecimal digits.

    ``label_error`` adds up the errors of all vectors with the same label, those
    without one together. See :func:`compress` for the other columns and for
    odd rows.
    """
    coded, books = compress(vectors, parts, entries, rounds)
    coded = saved(coded.drop("x"), "coded-vectors")
    labels = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of_label")
    joined = coded.join(labels, F.col("label").eqNullSafe(F.col("of_label")))
    return joined.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest(books)).alias("codebooks_sha256"))
