"""Whitening of embeddings: uncorrelated directions of unit variance.

Vectors are rounded down to whole numbers. Means and covariances come from each
different vector once, so copies do not bend the directions. Tasks add up
centred products; the matrix that remains is as large as a vector is long,
however many vectors there are, and its leading eigenvectors are found on the
driver. All vectors are then projected on them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.llm.eigen import EPSILON, leading_eigenvectors
from textmill.llm.vectors import in_steps, is_finite, matrix, summed
from textmill.plans.workspace import saved


@dataclass
class Whitening:
    """``n`` different vectors with the sums ``sums``, and what projects a vector on its components.

    ``values`` has the variances along the components, ``explained`` their
    shares of all variance.
    """

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Vectors minus the mean; the whole part of the mean is taken off exactly."""
        whole, rest = np.divmod(self.sums, max(self.n, 1))
        return (x - whole) - rest / max(self.n, 1)

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.vectors / np.sqrt(self.values)[:, None]).T

    def deviations(self, x: np.ndarray) -> pa.Array:
        """Squared distance of n x to the sums, exact; null where it does not fit 64 bits."""
        whole, rest = np.divmod(self.sums, self.n)
        apart = x - whole
        fits = ((np.abs(apart).astype(float) + 1) ** 2).sum(1) * float(self.n) ** 2 < 2.0**63
        apart = np.where(fits[:, None], apart, 0) * self.n - rest
        return pa.array((apart * apart).sum(1), mask=~fits)


def fit(vectors: DataFrame, components: int) -> Whitening:
    """The whitening of ``vectors``, a column x of different vectors.

    Directions without variance are no components, so there may be fewer than
    asked for, and none for less than two vectors.
    """
    total = summed(vectors, lambda batch: np.append(matrix(batch.column(0)).sum(0), batch.num_rows))
    n, sums = int(total[-1]) if len(total) else 0, total[:-1]
    found = Whitening(n, sums, np.empty(0), np.empty((0, len(sums))), np.empty(0))

    def products(batch: pa.RecordBatch) -> np.ndarray:
        x = found.centred(matrix(batch.column(0)))
        return (x.T @ x).ravel()

    if n > 1:
        covariance = summed(vectors, products, float).reshape(len(sums), -1) / n
        values, rows = leading_eigenvectors((covariance + covariance.T) / 2, min(components, len(sums)))
        some = values > len(sums) * EPSILON * covariance.trace()
        found.values, found.vectors, found.explained = values[some], rows[some], values[some] / covariance.trace()
    return found


def whiten(vectors: DataFrame, components: int = 16, steps: int = 64, shift: int = 0) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) for each vector and component.

    ``vectors`` has the columns vec_id and embedding. Entries count in whole
    ``steps``, raised by ``shift``. Components are numbered from 1 by falling
    variance, with ``explained`` their share of it. ``n`` is the number of
    different vectors, ``deviation`` the squared distance between n times the
    vector and their sum. ``identity_error`` tells how far the whitened vectors'
    covariance is from what it should be, at most.

    Rows whose vector is null or empty or has a null or non-finite entry are
    left out. Repeated rows return as often as they occur. An empty table, and
    one whose vectors are all equal, give no rows.
    """
    rows = vectors.where(is_finite("embedding")).select("vec_id", in_steps("embedding", steps, shift).alias("x"))
    different = saved(rows.select("x").distinct(), "different-vectors")
    model = fit(different, components)
    k = len(model.values)

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        white = model.whitened(matrix(batch.column(0)))
        return (white.T @ white).ravel()

    covariance = summed(different, moments, float).reshape(k, k) / model.n if k else np.eye(0)
    error = float(np.abs(covariance - np.eye(k)).max(initial=0))

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and k:
                x = matrix(batch.column(1))
                each = np.repeat(np.arange(len(x)), k)
                columns = [batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)))]
                columns += [model.deviations(x).take(pa.array(each)), pa.array(model.whitened(x).ravel()), pa.array(np.tile(model.explained, len(x)))]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "deviation", "whitened", "explained"])

    kind = dict(rows.dtypes)["vec_id"]
    out = rows.mapInArrow(projected, f"vec_id {kind}, component int, deviation long, whitened double, explained double")
    n = F.lit(model.n).cast("long").alias("n")
    return out.select("vec_id", "component", n, "deviation", "whitened", "explained", F.lit(error).alias("identity_error"))
