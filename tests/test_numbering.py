"""Global positions, range shards and keyed sums, checked against plain Python."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from textmill.operators import numbers
from textmill.operators.lines import numbered_distinct_lines
from textmill.operators.numbering import dense_positions


def values(spark, vals, partitions=4):
    return spark.createDataFrame([(v,) for v in vals], "value int").repartition(partitions)


def test_numbered_sort_with_ties_over_partitions(spark):
    got = [tuple(r) for r in numbers.numbered_sort(values(spark, [10, -3, 9, 10])).orderBy("pos").collect()]
    assert got == [(1, -3), (2, 9), (3, 10), (4, 10)]


def test_numbered_sort_empty_and_all_equal(spark):
    assert numbers.numbered_sort(values(spark, [])).count() == 0
    got = [tuple(r) for r in numbers.numbered_sort(values(spark, [7] * 50)).orderBy("pos").collect()]
    assert got == [(i, 7) for i in range(1, 51)]


@pytest.mark.parametrize("rows_per_partition", [1, 3, 64, 1 << 20])
def test_numbered_sort_matches_sorted_list(spark, rows_per_partition):
    rng = random.Random(7)
    vals = [rng.choice([1024, 1024, 1024, -5, 0, 2147483647, -2147483648]) for _ in range(100)]
    vals += [rng.randint(-1000, 1000) for _ in range(200)]
    df = numbers.numbered_sort(values(spark, vals, 7), rows_per_partition=rows_per_partition, num_partitions=5)
    got = [tuple(r) for r in df.orderBy("pos").collect()]
    assert got == list(enumerate(sorted(vals), start=1))


def test_numbered_sort_partitions_hold_position_runs(spark):
    vals = [5] * 40 + list(range(30))
    df = numbers.numbered_sort(values(spark, vals), rows_per_partition=16)
    parts = df.rdd.glom().map(lambda rows: [r["pos"] for r in rows]).collect()
    flat = [p for part in parts for p in part]
    assert flat == list(range(1, len(vals) + 1))
    assert max(len(p) for p in parts) <= 16


def test_numbered_sort_plan_has_no_single_partition_exchange(spark):
    df = numbers.numbered_sort(values(spark, list(range(100))), rows_per_partition=10)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_dense_positions_of_distinct_values(spark):
    vals = [3, -1, 3, 7, 7, 7, 0]
    got = {r["value"]: r["pos"] for r in numbers.numbered_distinct_values(values(spark, vals)).collect()}
    assert got == {-1: 1, 0: 2, 3: 3, 7: 4}


def test_distinct_lines_in_byte_order(spark):
    texts = ["a", "Z", "é", "\U0001f600", "～", "2026-9-1 a", "2026-10-1 b", "", "a"]
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "line string")
    got = [r["line"] for r in numbered_distinct_lines(df, num_partitions=3).orderBy("pos").collect()]
    assert got == sorted(set(texts), key=lambda s: s.encode("utf-8"))


def test_dense_positions_descending_then_ascending(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("d", 1)], "word string, n bigint")
    got = [r["word"] for r in dense_positions(df, [F.col("n").desc(), F.col("word").asc()]).orderBy("pos").collect()]
    assert got == ["c", "a", "b", "d"]


def test_range_buckets_clamp(spark):
    df = values(spark, [-1, 24, 25, 99, 500])
    got = sorted(tuple(r) for r in numbers.range_partition(df, n=4, max_value=99).collect())
    assert got == [(-1, 0), (24, 0), (25, 1), (99, 3), (500, 3)]


def test_range_bucket_counts_include_empty_buckets(spark):
    got = sorted(tuple(r) for r in numbers.range_bucket_counts(values(spark, [1, 2, 500]), n=4, max_value=99).collect())
    assert got == [(0, 2), (1, 0), (2, 0), (3, 1)]


def test_range_partition_layout_is_ordered(spark):
    rng = random.Random(3)
    vals = [rng.randint(-100, 70000) for _ in range(300)]
    laid = numbers.range_partition(values(spark, vals), num_partitions=6)
    flat = [r for part in laid.rdd.glom().collect() for r in part]
    assert [(r["bucket"], r["value"]) for r in flat] == sorted((r["bucket"], r["value"]) for r in flat)


def test_sum_by_key_does_not_wrap(spark):
    df = spark.createDataFrame([("k", 2147483647), ("k", 2147483647), ("j", -5)], "key string, v int")
    got = {r["key"]: r["total"] for r in numbers.sum_by_key(df, "key", "v").collect()}
    assert got == {"k": 4294967294, "j": -5}


def test_expansion_caps_partitions_and_chunks(spark):
    from textmill.operators.numbering import expand_positions

    df = spark.createDataFrame([(1, 1, 1000), (2, 1001, 7)], "value int, first_pos bigint, cnt bigint")
    out = expand_positions(df, "first_pos", "cnt", 1007, max_partitions=4, chunk=100)
    parts = out.rdd.glom().map(lambda rows: [r["pos"] for r in rows]).collect()
    assert len(parts) == 4
    assert [p for part in parts for p in part] == list(range(1, 1008))


def test_range_partition_spreads_a_hot_value(spark):
    vals = [1024] * 600 + list(range(0, 70000, 250))
    laid = numbers.range_partition(values(spark, vals, 4), num_partitions=8)
    sizes = [len(p) for p in laid.rdd.glom().collect()]
    assert max(sizes) < 600
    flat = [r for part in laid.rdd.glom().collect() for r in part]
    assert [(r["bucket"], r["value"]) for r in flat] == sorted((r["bucket"], r["value"]) for r in flat)
