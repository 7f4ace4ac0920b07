"""Fuzzy line deduplication against a comparison of all pairs of lines."""

import random
import uuid
from pathlib import Path

import numpy as np
from tests.llm.helpers import ODD_TEXTS, documents

from textmill.llm import line_dedup
from textmill.plans import workspace
from textmill.plans.workspace import fresh_dir


def by_hand(texts):
    lines = [(i, at, x) for i, t in enumerate(texts) for at, x in enumerate((t or "").split("\n")) if x.strip(line_dedup.WHITE)]
    different = list(dict.fromkeys(x for _, _, x in lines))
    root = {x: x for x in different}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(different):
        for b in different[:i]:
            if line_dedup.jaccard(a, b) >= line_dedup.SIMILARITY:
                x, y = find(a), find(b)
                first, second = sorted((x, y), key=different.index)
                root[second] = first
    kept, seen = set(), set()
    for i, at, x in lines:
        if find(x) not in seen:
            seen.add(find(x))
            kept.add((i, at))
    out = []
    for i, t in enumerate(texts):
        own = [(at, x) for at, x in enumerate((t or "").split("\n"))]
        has = any((i, at) in kept for at, _ in own)
        out.append(None if t is None else "\n".join(x for at, x in own if (i, at) in kept or not x.strip(line_dedup.WHITE)) if has else "")
    return out


def test_texts_equal_those_of_all_pairs(spark):
    rng = random.Random(5)
    letters = "abcdefghijklmnopqrstuvwxyz    "
    line = lambda n: "".join(rng.choices(letters, k=n)).strip() + "."
    base = [line(100) for _ in range(30)]
    edited = [x[:40] + "#" + x[41:] for x in base for _ in range(1)] + [x + f" {i}" for i, x in enumerate(base[:5] * 10)]
    pool = base + edited + [line(60) for _ in range(50)] + ["", " "]
    texts = ["\n".join(rng.choices(pool, k=rng.randrange(1, 8))) for _ in range(120)] + ODD_TEXTS
    docs = documents(spark, texts, at=list(range(len(texts)))).repartition(4)
    out = line_dedup.dedup_lines(docs)
    assert out.columns == docs.columns
    assert [r["text"] for r in out.orderBy("doc_id").collect()] == by_hand(texts)
    assert line_dedup.dedup_lines(docs.limit(0)).count() == 0


def test_similar_lines_meet_in_families_below_the_limit(spark):
    # Made-up templated lines: 0.75 to 0.79 to each other, but two of each family 0.85 or more.
    rng = random.Random(8)
    draw = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    texts, pairs = [], []
    for _ in range(25):
        shared = draw(200)
        family = [shared + draw(27) for _ in range(15)]
        family.append(family[-1][:-16] + draw(16))
        assert all(0.75 <= line_dedup.jaccard(family[0], x) < 0.8 for x in family[1:])
        assert line_dedup.jaccard(*family[-2:]) >= 0.85
        texts += family
        pairs.append(len(texts) - 1)
    rows = line_dedup.dedup_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == by_hand(texts)
    assert [i for i, r in enumerate(rows) if not r["text"]] == pairs


def test_similarity_is_that_of_sets_of_characters():
    rng = random.Random(9)
    lines = ["".join(rng.choices("abé日😀 ", k=rng.randrange(1, 60))) for _ in range(200)]
    shingles = lambda x: {x[i : i + 5] for i in range(max(1, len(x) - 4))}
    for a, b in zip(lines, [x + "b" for x in lines[:100]] + lines[:100], strict=True):
        x, y = shingles(a), shingles(b)
        assert line_dedup.jaccard(a, b) == len(x & y) / len(x | y)


def test_share_of_agreeing_hashes_estimates_similarity():
    rng = random.Random(6)
    a = "".join(rng.choices("abcdefgh ", k=2000))
    b = a[:1500] + "".join(rng.choices("abcdefgh ", k=500))
    signed = line_dedup.signatures([a, b, "ab", "ab"])
    assert abs(np.mean(signed[0] == signed[1]) - line_dedup.jaccard(a, b)) < 0.2
    assert (signed[2] == signed[3]).all()


def test_a_task_holds_few_lines_at_once(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "HELD", 100)
    rng = random.Random(10)
    lines = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=60)) + "." for _ in range(40)]
    texts = ["\n".join(rng.choices(lines, k=4)) for _ in range(40)]
    rows = line_dedup.dedup_lines(documents(spark, texts).coalesce(1)).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == by_hand(texts)


def test_texts_of_unlike_lines_are_not_stored(spark, monkeypatch):
    folder = fresh_dir(spark, "lines")
    monkeypatch.setattr(workspace, "fresh_dir", lambda spark, name: f"{folder}/{name}-{uuid.uuid4().hex}")
    rng = random.Random(3)
    texts = ["\n".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=4000)) for _ in range(5)) for _ in range(40)]
    docs = documents(spark, [*texts, texts[0] + "."])
    assert line_dedup.line_groups(docs).select("component").distinct().count() == 200
    stored = sum(f.stat().st_size for f in Path(folder.removeprefix("file:")).rglob("*.parquet"))
    assert 0 < stored < sum(map(len, texts)) / 2
