"""Vectors of whole numbers in Spark tables, and sums over them that tasks prepare."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """Whether an array of numbers has entries, none of them null, NaN or infinite."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False))


def in_steps(vector: str, steps: int, shift: int = 0) -> Column:
    """Each entry as the whole number of ``steps`` a unit below or at it, plus ``shift``."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * steps) + shift)


def matrix(vectors: pa.ListArray) -> np.ndarray:
    """A batch of vectors as the rows of a matrix."""
    sizes = np.diff(vectors.offsets.to_numpy())
    if len(sizes) and (sizes != sizes[0]).any():
        raise ValueError(f"vectors need one length, but some have {sizes.min()} entries and others {sizes.max()}")
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def summed(rows: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray], kind: type = np.int64) -> np.ndarray:
    """The sum of ``part`` over all batches of ``rows``; empty for an empty table.

    ``part`` gives a flat array of one length for every batch. Each task adds up
    its own batches, so the shuffle carries that many numbers a task, whatever
    the number of rows.
    """
    value = "long" if kind is np.int64 else "double"

    def totals(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                total = part(batch) if total is None else total + part(batch)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total.astype(kind))], ["place", "total"])

    sums = rows.mapInArrow(totals, f"place long, total {value}").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    out = np.zeros(len(sums), kind)
    out[sums["place"].to_numpy()] = sums["total"].to_numpy()
    return out
