"""Vector codes against a plain computation of all distances."""

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from textmill.llm import vector_codes

KINDS = "vec_id long, embedding array<float>, label int, code string, x int"


def by_hand(rows, parts=8, entries=16, rounds=6):
    kept = [r for r in rows if r[1] and all(c is not None and math.isfinite(c) for c in r[1])]
    x = np.array([[math.floor(4096 * float(np.float32(c))) for c in r[1]] for r in kept], object)
    cut = [list(map(tuple, p)) for p in np.split(x, parts, 1)]
    order = sorted(range(len(kept)), key=lambda i: (kept[i][0] is None, kept[i][0] or 0, tuple(x[i])))[:entries]
    books = [[p[i] for i in order] for p in cut]
    square = lambda a, b: sum((u - v) ** 2 for u, v in zip(a, b, strict=True))
    assign = lambda: [[min((square(a, e), k) for k, e in enumerate(book)) for a in p] for p, book in zip(cut, books, strict=True)]
    for _ in range(rounds):
        for p, book, found in zip(cut, books, assign(), strict=True):
            own = defaultdict(list)
            for a, (_, k) in zip(p, found, strict=True):
                own[k].append(a)
            for k, those in own.items():
                book[k] = tuple(sum(c) // len(those) for c in zip(*those, strict=True))
    found = assign()
    digest = hashlib.sha256(",".join(str(c) for book in books for e in book for c in e).encode()).hexdigest()
    errors = [sum(f[i][0] for f in found) for i in range(len(kept))]
    by_label = defaultdict(int)
    for r, e in zip(kept, errors, strict=True):
        by_label[r[2]] += e
    return [(r[0], "".join(f"{f[i][1]:02x}" for f in found), errors[i], by_label[r[2]], digest) for i, r in enumerate(kept)]


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    found = [(i, (centres[i % 12] + rng.normal(size=16) * 0.2).tolist(), None if i % 5 == 0 else i % 3, "c", i) for i in range(400)]
    coarse = [(500 + i, rng.integers(-1, 2, 16).astype(float).tolist(), 7, None, None) for i in range(200)]  # many ties
    odd = [(900, None, 1, "", 0), (901, [], 1, "", 0), (902, [None] * 16, 1, "", 0), (903, [math.nan] + [0.0] * 15, 1, "", 0), (904, [math.inf] * 16, 1, "", 0)]
    return found + coarse + found[:40] + [(None, [0.5] * 16, None, None, None)] + odd


def key(row):
    return tuple((x is None, x) for x in row)


def test_codes_equal_those_of_all_distances(spark, rows):
    out = vector_codes.coded_vectors(spark.createDataFrame(rows, KINDS).repartition(5))
    assert sorted(map(tuple, out.collect()), key=key) == sorted(by_hand(rows), key=key)


def test_few_and_no_rows(spark, rows):
    few = spark.createDataFrame(rows[:3], KINDS)
    assert sorted(map(tuple, vector_codes.coded_vectors(few).collect())) == sorted(by_hand(rows[:3]))
    for none in (few.limit(0), spark.createDataFrame(rows[-5:], KINDS)):
        assert vector_codes.coded_vectors(none).count() == 0


def test_nearest_entry_from_any_start():
    rng = np.random.default_rng(9)
    for spread in (3, 1000):
        points, entries = rng.integers(-spread, spread, (3000, 2)), rng.integers(-spread, spread, (16, 2))
        own, distance = vector_codes.nearest(points, entries, rng.integers(0, 16, 3000))
        every = ((points[:, None] - entries) ** 2).sum(2)
        assert (own == every.argmin(1)).all()
        assert (distance == every.min(1)).all()


def test_vectors_of_different_lengths_are_refused(spark):
    mixed = spark.createDataFrame([(1, [1.0] * 8, 0, "", 0), (2, [1.0] * 16, 0, "", 0)], KINDS).coalesce(1)
    with pytest.raises(Exception, match="one length"):
        vector_codes.coded_vectors(mixed).collect()
