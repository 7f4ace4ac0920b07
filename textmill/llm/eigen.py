"""Leading eigenvectors of a symmetric matrix, one by one.

The matrix is brought to tridiagonal form by Householder reflections. There the
signs of a Sturm sequence count the eigenvalues below any number, so bisection
finds just those wanted. Inverse iteration gives their vectors; eigenvalues that
lie close together form a cluster, whose vectors are kept at right angles.
"""

from __future__ import annotations

import numpy as np

#: Eigenvalues closer than this share of the largest one belong to one cluster.
CLUSTER = 1e-3
EPSILON = np.finfo(float).eps
#: Stands for a zero in a Sturm sequence.
LEAST = EPSILON**2


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and the orthogonal matrix Q with ``matrix`` = Q T Q'."""
    t, q = np.array(matrix, float), np.eye(len(matrix))
    for k in range(len(t) - 2):
        mirror = t[k + 1 :, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        if length:
            mirror /= length
            t[k + 1 :] -= 2 * np.outer(mirror, mirror @ t[k + 1 :])
            t[:, k + 1 :] -= 2 * np.outer(t[:, k + 1 :] @ mirror, mirror)
            q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ mirror, mirror)
    return np.diag(t).copy(), np.diag(t, 1).copy(), q


def eigenvalues_below(diagonal: np.ndarray, beside: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix with entries up to 1 are less than each of ``limits``."""
    below, term = np.zeros(len(limits), int), np.ones(len(limits))
    for d, e in zip(diagonal, np.concatenate([[0], beside]), strict=True):
        term = d - limits - e * e / term
        term = np.where(np.abs(term) < LEAST, -LEAST, term)
        below += term < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, falling, by bisection."""
    reach = np.abs(np.concatenate([[0], beside])) + np.abs(np.concatenate([beside, [0]]))
    wanted = len(diagonal) - 1 - np.arange(count)  # eigenvalues below each
    low, high = np.full(count, (diagonal - reach).min()), np.full(count, (diagonal + reach).max())
    high += EPSILON * np.abs(high)
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above = eigenvalues_below(diagonal, beside, middle) <= wanted
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit vectors as rows."""
    unit = np.abs(matrix).max() or 1.0
    diagonal, beside, q = tridiagonal(matrix / unit)
    values = leading_eigenvalues(diagonal, beside, count)
    t = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    size = np.abs(values).max(initial=0) or 1.0
    rng = np.random.default_rng(1)
    vectors = np.zeros((count, len(diagonal)))
    start = 0
    for k in range(count):
        if k and values[k - 1] - values[k] > CLUSTER * size:
            start = k
        # Values that agree to the last bits are moved apart a little, or all would give the same direction.
        shifted = t - (values[k] - (k - start + 1) * EPSILON * size) * np.eye(len(t))
        vector = rng.normal(size=len(t))
        for _ in range(5):
            vector = np.linalg.solve(shifted, vector / np.linalg.norm(vector))
            for _ in range(2):
                vector /= np.linalg.norm(vector)
                vector -= vectors[start:k].T @ (vectors[start:k] @ vector)
        vectors[k] = vector / np.linalg.norm(vector)
    return values * unit, vectors @ q.T
