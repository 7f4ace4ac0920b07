"""Properties on generated input: tokenizing and integer parsing agree with plain
Python, deduplication is idempotent, and results do not depend on partitioning."""

from __future__ import annotations

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from textmill.operators import lines as line_ops
from textmill.operators import numbers, records, words

TOKEN = re.compile(r"[^ \t\n\r\f]+")
INT = re.compile(r"[+-]?[0-9]+")

# Delimiters, characters that look like blanks but belong to tokens, accents
# (precomposed and combining), other scripts and an emoji.
TEXT_ALPHABET = list(" \t\n\r\f\x0b\xa0ab,.Zé") + ["é", "д", "λ", "中", "\U0001f600"]
INT_ALPHABET = list("+-0123456789 .e,x\t") + ["１", "٣"]

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def frame(spark, values):
    return spark.createDataFrame([(f"/p{i % 3}", i + 1, v, None) for i, v in enumerate(values)],
                                 "path string, line_no bigint, line string, arrived_at timestamp")


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet=TEXT_ALPHABET, max_size=30)), min_size=1, max_size=40))
def test_word_count_equals_python(spark, texts):
    want = Counter(t for line in texts if line is not None for t in TOKEN.findall(line))
    got = {r["word"]: r["n"] for r in words.word_count(frame(spark, texts)).collect()}
    assert got == dict(want)


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet=INT_ALPHABET, max_size=12)), min_size=1, max_size=40))
def test_integer_parsing_equals_python(spark, texts):
    def parse(s):
        if s is None or not INT.fullmatch(s):
            return None
        v = int(s)
        return v if -(2**31) <= v < 2**31 else None

    table, bad = records.integer_table(frame(spark, texts))
    got = {r["line_no"]: r["value"] for r in table.collect()}
    want = {i + 1: parse(s) for i, s in enumerate(texts) if parse(s) is not None}
    assert got == want
    assert bad.count() + len(got) == len(texts)


@SETTINGS
@given(st.lists(st.integers(min_value=-(2**31), max_value=2**31 - 1), max_size=60), st.integers(1, 6))
def test_numbered_sort_equals_sorted(spark, vals, parts):
    df = spark.createDataFrame([(v,) for v in vals], "value int").repartition(parts)
    got = [tuple(r) for r in numbers.numbered_sort(df, rows_per_partition=7).orderBy("pos").collect()]
    assert got == list(enumerate(sorted(vals), start=1))


def test_dedup_is_idempotent(spark):
    texts = ["a", "a ", "A", "a", "", "", None, "\ufeffa", "a\r"]
    once = line_ops.distinct_lines(frame(spark, texts))
    twice = line_ops.distinct_lines(once)
    assert Counter(r["line"] for r in once.collect()) == Counter(r["line"] for r in twice.collect())
    assert once.count() == 6


def test_results_do_not_depend_on_partitioning(spark):
    texts = [f"w{i % 13} x{i % 5} w{i % 13}" for i in range(300)] + [None, "", "  "]
    base = frame(spark, texts)
    results = []
    for parts in (1, 3, 7):
        df = base.repartition(parts)
        results.append(
            (
                Counter(tuple(r) for r in words.word_count(df).collect()),
                Counter(tuple(r) for r in line_ops.line_occurrences(df).collect()),
                Counter(tuple(r) for r in words.word_count_by_file(df).collect()),
            )
        )
    assert results[0] == results[1] == results[2]
