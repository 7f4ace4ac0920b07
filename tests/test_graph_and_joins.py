"""Edge joins and the factory/address join, including the salted paths for hot keys."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict, deque

import pytest
from pyspark.sql import functions as F

from textmill.operators import graph, words
from textmill.plans.workspace import PlacedTable


def edges(spark, pairs):
    return spark.createDataFrame(pairs, "child string, parent string")


def brute_two_hop(pairs):
    return Counter((a, d) for a, b in pairs for c, d in pairs if b == c)


def brute_three_hop(pairs):
    return Counter((a, f) for a, b in pairs for c, d in pairs if b == c for e, f in pairs if d == e)


def brute_ancestors(pairs):
    out = {}
    nodes = {c for c, _ in pairs}
    adj = defaultdict(set)
    for c, p in pairs:
        adj[c].add(p)
    for start in nodes:
        seen = {}
        q = deque((p, 1) for p in adj[start])
        while q:
            node, d = q.popleft()
            if node in seen:
                continue
            seen[node] = d
            q.extend((p, d + 1) for p in adj[node])
        for node, d in seen.items():
            out[(start, node)] = d
    return out


HOT = [("c%d" % i, "hub") for i in range(30)] + [("hub", "top"), ("hub", "top2"), ("top", "root")]
SAMPLE = [
    ("a", "b"), ("a", "c"), ("b", "d"), ("c", "d"),
    ("x", "y"), ("y", "x"),
    ("p", "q"), ("p", "q"), ("q", "r"),
    ("s", "s"),
] + HOT


def test_diamond_gives_two_paths(spark):
    got = Counter(tuple(r) for r in graph.grandparents(edges(spark, [("a", "b"), ("a", "c"), ("b", "d"), ("c", "d")])).collect())
    assert got == {("a", "d"): 2}


def test_cycle_gives_self_pairs(spark):
    got = Counter(tuple(r) for r in graph.grandparents(edges(spark, [("a", "b"), ("b", "a")])).collect())
    assert got == {("a", "a"): 1, ("b", "b"): 1}


@pytest.mark.parametrize("rows_a_task", [1, 5_000_000])
def test_two_and_three_hops_match_brute_force(spark, rows_a_task):
    df = edges(spark, SAMPLE)
    assert Counter(tuple(r) for r in graph.grandparents(df, rows_a_task=rows_a_task).collect()) == brute_two_hop(SAMPLE)
    assert Counter(tuple(r) for r in graph.great_grandparents(df, rows_a_task=rows_a_task).collect()) == brute_three_hop(SAMPLE)
    counts = {(r[0], r[1]): r[2] for r in graph.grandparent_path_counts(df, rows_a_task=rows_a_task).collect()}
    assert counts == dict(brute_two_hop(SAMPLE))
    pairs = Counter(tuple(r) for r in graph.distinct_grandparent_pairs(df, rows_a_task=rows_a_task).collect())
    assert pairs == Counter(set(brute_two_hop(SAMPLE)))


def test_degrees_predict_two_hop_size(spark):
    df = edges(spark, SAMPLE)
    deg = graph.node_degrees(df).collect()
    assert sum(r["n_parents"] * r["n_children"] for r in deg) == sum(brute_two_hop(SAMPLE).values())
    assert sum(r["n_parents"] for r in deg) == len(SAMPLE) == sum(r["n_children"] for r in deg)


@pytest.mark.parametrize("rows_a_task", [1, 5_000_000])
def test_all_ancestors_match_breadth_first_search(spark, rows_a_task):
    got = {(r[0], r[1]): r[2] for r in graph.all_ancestors(edges(spark, SAMPLE), rows_a_task=rows_a_task).collect()}
    assert got == brute_ancestors(SAMPLE)


def test_family_groups_join_names_in_either_direction(spark):
    edges = [("a", "b"), ("c", "b"), ("d", "c"), ("x", "y"), ("z", "z"), ("a", "b")] + [(f"n{i:02}", f"n{i + 1:02}") for i in range(40)]
    rows = graph.family_groups(spark.createDataFrame(edges, "child string, parent string")).collect()
    found = {r["name"]: (r["family"], r["n_names"]) for r in rows}
    assert len(rows) == len(found) == 48
    assert found["d"] == ("a", 4) and found["y"] == ("x", 2) and found["z"] == ("z", 1) and found["n40"] == ("n00", 41)


def test_next_words_and_keywords(spark):
    table = spark.createDataFrame([("p", "a a a b"), ("q", "a  b"), ("q", None), ("q", "c c")], "path string, line string")
    shares = {(r["word"], r["next_word"]): (r["n"], r["share"]) for r in words.next_word_shares(table).collect()}
    assert shares == {("a", "a"): (2, 0.5), ("a", "b"): (2, 0.5), ("c", "c"): (1, 1.0)}
    keys = [(r["path"], r["pos"], r["word"], r["n"], r["score"]) for r in words.file_keywords(table, 2).orderBy("path", "pos").collect()]
    assert keys == [("p", 1, "a", 3, 0.0), ("p", 2, "b", 1, 0.0), ("q", 1, "c", 2, 1.386294), ("q", 2, "a", 1, 0.0)]


def test_lines_and_not_their_words_are_moved_to_count_by_file(spark, monkeypatch):
    monkeypatch.setattr(words, "TEXT_A_TASK", 100)
    monkeypatch.setattr(words, "LARGE_FILES", 4)
    rows = [(f"p{i % 50}", f"a{i % 7} b{i % 3} a{i % 7}") for i in range(500)] + [("p1", None), ("empty", None), ("blank", " ")]
    small = spark.createDataFrame(rows, "path string, line string")
    counts = words.word_count_by_file(small)
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.index("HashAggregate") < plan.index("Generate") < plan.index("Exchange hashpartitioning(path")
    assert counts.rdd.getNumPartitions() == 500 * 8 // 100 + 1  # as many as the text needs, whatever the session's setting
    # Two large files, one of them without a name, are counted in parts.
    more = [("large", "a b a"), (None, "c  d")] * 2000
    found = {(r["path"], r["word"]): r["n"] for r in words.word_count_by_file(small.unionByName(spark.createDataFrame(more, small.schema))).collect()}
    assert found == dict(Counter((path, word) for path, line in rows + more for word in (line or "").split()))
    assert words.word_count_by_file(small.limit(0)).count() == 0


@pytest.mark.parametrize("broadcast", ["10m", "-1"])
def test_keywords_are_sorted_in_parts_of_limited_size(spark, monkeypatch, broadcast):
    monkeypatch.setattr(words, "COUNTS_A_TASK", 30)
    rows = [(f"p{i % 20}", f"a{i % 7} b{i % 3} c{i % 40}") for i in range(200)] + [(None, "a1 b1 b1"), ("empty", None)]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        found = words.file_keywords(spark.createDataFrame(rows, "path string, line string"), 3)
        got = sorted(map(tuple, found.collect()), key=str)
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    counts = Counter((path, word) for path, line in rows for word in (line or "").split())
    files = Counter(word for _, word in counts)
    want = []
    for name in {path for path, _ in counts}:
        scores = sorted((-round(n * math.log(21 / files[word]), 6), word, n) for (path, word), n in counts.items() if path == name)
        want += [(name, pos, word, n, -score) for pos, (score, word, n) in enumerate(scores[:3], 1)]
    assert got == sorted(want, key=str)
    parts = len(counts) // 30 + 1
    dealt = re.findall(r"hashpartitioning\((word#\d+|path#\d+, pmod.*?), (\d+)\), (?:REPARTITION|ENSURE)", plan)
    assert {key[:4] for key, _ in dealt} == {"word", "path"} and {int(n) for _, n in dealt} == {parts}


def test_a_round_of_the_ancestor_search_moves_only_new_candidates(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        step = PlacedTable(spark, ["child"], "steps").add(edges(spark, SAMPLE).distinct())
        found = PlacedTable(spark, ["name", "ancestor"], "ancestors")
        first = found.add(step.select(F.col("child").alias("name"), F.col("parent").alias("ancestor"), F.lit(1).alias("depth")))
        second = graph._next_ancestors(first.where("depth = 1"), step, first, graph.ROWS_A_TASK).withColumn("depth", F.lit(2))
        pairs = found.add(second)
        third = graph._next_ancestors(pairs.where("depth = 2"), step, pairs, graph.ROWS_A_TASK)
        plan = third._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # One shuffle brings the newest pairs to the edges, one the candidates to the known pairs.
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.count("Bucketed: true") == 2
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("textmill_")]
