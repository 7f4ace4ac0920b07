"""The similarity join on word shingles against a comparison of all pairs."""

import random
import re
import uuid
from pathlib import Path

import pytest
from tests.llm.helpers import ODD_TEXTS, documents

from textmill.llm import near_groups, shingle_join
from textmill.plans import workspace
from textmill.plans.workspace import fresh_dir


def by_hand(texts, words, percent):
    sets = []
    for t in texts:
        ws = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({" ".join(ws[i : i + words]) for i in range(max(1, len(ws) - words + 1))} if ws else set())
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return [(i, len(s), find(i)) for i, s in enumerate(sets)]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: families about as similar as the limit, a passage that many share, copies, odd ones."""
    rng = random.Random(12)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = rng.choices(vocabulary, k=60)
    found = list(ODD_TEXTS)
    for size in (12, 40, 150, 400):
        base = rng.choices(vocabulary, k=size)
        for _ in range(30):
            text = list(base)
            for _ in range(rng.randrange(1 + size // 20)):
                text[rng.randrange(size)] = rng.choice(vocabulary)
            found.append(" ".join(text[rng.randrange(2) :]))
    found += [" ".join(rng.choices(vocabulary, k=rng.randrange(30)) + passage) for _ in range(60)]
    found += [" ".join(rng.choices(vocabulary, k=3)) for _ in range(20)]
    return found + found[30:50] * 2


@pytest.mark.parametrize(("words", "percent", "block"), [(3, 90, 4096), (3, 90, 8), (5, 80, 4096)])
def test_components_equal_those_of_all_pairs(spark, texts, words, percent, block, monkeypatch):
    monkeypatch.setattr(near_groups, "BLOCK", block)
    rows = shingle_join.similar_documents(documents(spark, texts).repartition(5), words, percent).orderBy("doc_id")
    assert list(map(tuple, rows.collect())) == by_hand(texts, words, percent)


def test_odd_tables(spark):
    docs = documents(spark, ["a b c d", "a b c d", None, "", "e"], component=["x"] * 5, item=[1] * 5)
    assert shingle_join.similar_documents(docs.limit(0)).count() == 0
    assert {r["component_id"] for r in shingle_join.similar_documents(docs.unionByName(docs)).collect()} == {0, 2, 3, 4}
    unnamed = docs.selectExpr("if(doc_id = 1, null, doc_id) as doc_id", "text")
    found = sorted(map(tuple, shingle_join.similar_documents(unnamed).collect()), key=str)
    assert found == [(0, 1, 0), (2, 0, 2), (3, 0, 3), (4, 1, 4), (None, 1, 0)]


def test_items_that_only_share_a_key_are_left_out_early(spark, monkeypatch):
    monkeypatch.setattr(near_groups, "FEW", 8)
    # Below even keys all numbers are far apart, below odd ones two are close; key 500 has many items.
    rows = [(k, i, 100 * i - 99 * (k % 2) * (i == 1)) for k in range(1000) for i in range(20 if k == 500 else 4)]
    index = spark.createDataFrame(rows, "key long, item long, sketch long")
    found = near_groups.meeting_items(index, lambda a, b: abs(a - b) < 5).collect()
    wanted = {(k, i) for k, i, _ in rows if k == 500 or k % 2 and i < 2}
    assert wanted <= {(r["key"], r["item"]) for r in found}
    assert len(found) < len(wanted) + 8 * 2 * spark.sparkContext.defaultParallelism


def test_items_that_may_be_similar_stay_together_below_one_key(spark, monkeypatch):
    monkeypatch.setattr(near_groups, "FEW", 8)
    # Items 0 to 5 may be similar to their neighbours and meet below many keys, always in other company; key 99 has many items.
    rows = [(k, i, 10 * i, i, 1) for k in range(60) for i in range(6) if k % 7 != i] + [(99, i, 10 * i, i, 1) for i in range(20)]
    table = spark.createDataFrame(rows, "key long, a long, sketch long, component long, parts int")
    kept = [(r["key"], r["a"]) for r in near_groups._one_key_a_pair(table, lambda x, y: abs(x - y) <= 10).collect()]
    assert len(kept) == len(set(kept)) <= 20 + 2 * 5
    assert {(99, i) for i in range(20)} <= set(kept)
    small = [(k, i) for k, i in kept if k != 99]
    assert all(any((k, i + 1) in small for k, j in small if j == i) for i in range(5))


def test_texts_are_not_stored(spark, monkeypatch):
    folder = fresh_dir(spark, "texts")
    monkeypatch.setattr(workspace, "fresh_dir", lambda spark, name: f"{folder}/{name}-{uuid.uuid4().hex}")
    rng = random.Random(4)
    texts = [" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(3000)) for _ in range(30)]
    found = shingle_join.similar_documents(documents(spark, [*texts, texts[0] + " end", texts[0]]), words=3, percent=90)
    assert [r["component_id"] for r in found.orderBy("doc_id").collect()] == [*range(30), 0, 0]
    stored = sum(f.stat().st_size for f in Path(folder.removeprefix("file:")).rglob("*.parquet"))
    assert 0 < stored < sum(map(len, texts)) / 2
