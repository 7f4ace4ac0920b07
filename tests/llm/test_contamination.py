"""Benchmark decontamination against a brute-force search of all windows."""

import hashlib
import os
import re

import pytest
from tests.llm.helpers import ODD_TEXTS, documents

from textmill.llm import contamination


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(text, items):
    own, hit, names = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        n = min(10, len(item))
        windows = {tuple(item[i : i + n]) for i in range(len(item) - n + 1)} if n else set()
        for i in range(len(own) - n + 1):
            if tuple(own[i : i + n]) in windows:
                hit |= set(range(i, i + n))
                names.add(str(item_id))
    return len(own), len(hit), len(names), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest(), bool(hit)


@pytest.mark.parametrize("limit", [100_000, 0])
def test_hits_equal_those_of_a_full_search(spark, limit):
    tables = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    items = [(r["item_id"], r["text"]) for r in spark.read.parquet(f"{tables}/benchmark.parquet").collect()]
    long = " ".join(f"n{i}" for i in range(40))
    items += [(100, None), (101, "..."), (102, "Single"), (103, "three little words"), (104, long), (105, long)]
    texts = [r["text"] for r in spark.read.parquet(f"{tables}/documents.parquet").collect()]
    texts += [*ODD_TEXTS, "a single, word", "x three LITTLE words; three little words", "n0 n1 " + long, long[30:90], long[12:60]]
    texts += [" ".join(f"n{i}" for i in range(a, a + 10)) for a in range(12)] + [" ".join(f"n{i}" for i in range(5, 14)), items[0][1], items[0][1]]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = contamination.find_contamination(documents(spark, texts), benchmark, set_limit=limit).orderBy("doc_id").collect()
    got = [(r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"], r["contaminated"]) for r in rows]
    assert got == [by_hand(t, items) for t in texts]
    assert sum(r["contaminated"] for r in rows) > 15


def test_contaminated_documents_go_and_others_keep_their_columns(spark):
    passage = " ".join(f"n{i}" for i in range(12))
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    docs = documents(spark, ["clean words", f"start {passage} end", None, "clean words"], words=[1, 2, 3, 4], row=[1, 2, 3, 4])
    out = contamination.without_contaminated(docs, benchmark)
    assert out.columns == docs.columns
    assert sorted(r["doc_id"] for r in out.collect()) == [0, 2, 3]
    assert contamination.without_contaminated(docs, benchmark.limit(0)).count() == 4
    assert contamination.without_contaminated(docs.limit(0), benchmark).count() == 0
