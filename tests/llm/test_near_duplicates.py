"""Near-duplicate groups against brute-force comparisons of all pairs."""

import random
import re
import struct
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tests.llm.helpers import ODD_TEXTS, documents

from textmill.llm import near_groups, simhash


def by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(len(words) - 3)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, max_bits):
    """Smallest index that each index can reach over close pairs."""
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= max_bits:
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return [find(i) for i in range(len(prints))]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, chains of small edits, unrelated ones, odd ones."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    found = list(ODD_TEXTS)
    for _ in range(4):
        text = rng.choices(words, k=120)
        for _ in range(40):
            text = list(text)
            text[rng.randrange(len(text))] = rng.choice(words)
            found.append(" ".join(text))
    return found + found[20:30] + [" ".join(rng.choices(words, k=50)) for _ in range(100)]


@pytest.mark.parametrize("block", [4096, 8])
def test_components_equal_those_of_all_pairs(spark, texts, block, monkeypatch):
    monkeypatch.setattr(near_groups, "BLOCK", block)
    rows = simhash.near_duplicates(documents(spark, texts).repartition(5)).orderBy("doc_id").collect()
    prints = [by_hand(t) for t in texts]
    assert [r["fingerprint"] for r in rows] == [f"{p:016x}" for p in prints]
    assert [r["component_id"] for r in rows] == components(prints, 4)


def test_one_document_of_each_group_stays(spark, texts):
    docs = documents(spark, texts, component=[str(i) for i in range(len(texts))])
    again = docs.unionByName(docs.where("doc_id < 40"))
    out = simhash.one_of_each(again)
    assert out.columns == docs.columns
    groups = components([by_hand(t) for t in texts], 4)
    assert sorted(r["doc_id"] for r in out.collect()) == sorted(set(groups))
    assert simhash.one_of_each(docs.limit(0)).count() == 0


def test_repeated_keys_are_found_across_tasks_and_common_ones_are_dealt_evenly(spark, monkeypatch):
    monkeypatch.setattr(near_groups, "DEALT", 1000)
    monkeypatch.setattr(near_groups, "BLOCK", 50)
    rng = random.Random(12)
    spread = [rng.randrange(-(1 << 63), 1 << 63) for _ in range(3000)]
    keys = {item: [7, *rng.sample(spread, 3)] for item in range(900)}
    rows = spark.createDataFrame(list(keys.items()), "item long, keys array<long>").repartition(3)
    having = Counter(k for own in keys.values() for k in own)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = near_groups.repeated_keys(rows)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(map(tuple, found.collect())) == sorted((k, i) for i, own in keys.items() for k in own if having[k] > 1)
    files = found.where("key = 7").groupBy(F.input_file_name()).count().collect()
    assert len(files) > 1 and max(r["count"] for r in files) < 800
    assert near_groups.repeated_keys(rows.limit(0)).count() == 0


def test_repeated_keys_are_found_in_packed_numbers(spark):
    packed = [(1, struct.pack("<3q", -5, 1 << 40, 9)), (2, struct.pack("<2q", 9, -5)), (3, struct.pack("<q", 7))]
    found = near_groups.repeated_keys(spark.createDataFrame(packed, "item long, keys binary"))
    assert sorted(map(tuple, found.collect())) == [(-5, 1), (-5, 2), (9, 1), (9, 2)]


def test_items_that_meet_in_several_blocks_are_compared_once():
    compared = []

    def among(texts):
        def similar(i, others):
            compared.extend(frozenset((texts[i], texts[j])) for j in others)
            return np.array([texts[i][0] == texts[j][0] for j in others])

        return similar

    block = {"a": [1, 2, 3], "component": [1, 2, 3], "sketch": [0, 0, 0], "text": ["xa", "xb", "y"]}
    rows = pa.table({name: values * 4 for name, values in block.items()})
    links = near_groups._across(lambda a, b: a == b, among)(rows, np.arange(0, 13, 3))
    assert [set(x) for x in links.T.tolist()] == [{1, 2}]
    assert len(compared) == len(set(compared)) <= 3
