"""Tokens, integer parsing and record shapes on small hand-built lines."""

from __future__ import annotations

from collections import Counter

import pytest

from textmill.operators import records, words

LINE_SCHEMA = "path string, line_no bigint, line string, arrived_at timestamp"


def lines(spark, *values):
    return spark.createDataFrame([("/f.txt", i + 1, v, None) for i, v in enumerate(values)], LINE_SCHEMA)


def test_tokens_keep_case_and_punctuation(spark):
    got = {r["word"]: r["n"] for r in words.word_count(lines(spark, "a\tA  a, a", "", None)).collect()}
    assert got == {"a": 2, "A": 1, "a,": 1}


def test_vertical_tab_and_no_break_space_stay_inside_tokens(spark):
    got = [r["word"] for r in words.tokenize(lines(spark, "x\x0by z w\fq\rr\ns")).collect()]
    assert sorted(got) == sorted(["x\x0by", "z w", "q", "r", "s"])


def test_tokens_keep_unicode_form(spark):
    composed, decomposed = "café", "café"
    got = Counter(r["word"] for r in words.tokenize(lines(spark, f"{composed} {decomposed} {composed}")).collect())
    assert got == {composed: 2, decomposed: 1}


def test_blank_and_padded_lines(spark):
    got = Counter(r["word"] for r in words.tokenize(lines(spark, "   ", "\t\t", "  pad  ")).collect())
    assert got == {"pad": 1}


def test_count_sum_equals_token_count(spark):
    df = lines(spark, "a b c", "a a", " b ", None, "")
    counts = words.word_count(df)
    assert sum(r["n"] for r in counts.collect()) == words.tokenize(df).count() == 6


def test_distinct_lines_count_once(spark):
    df = lines(spark, "a b", "a b", "a b ", None)
    got = {r["word"]: r["n"] for r in words.word_count_of_distinct_lines(df).collect()}
    assert got == {"a": 2, "b": 2}


@pytest.mark.parametrize(
    "line, value",
    [("+5", 5), ("-0", 0), ("007", 7), ("-2147483648", -2147483648), ("2147483647", 2147483647), ("0001234", 1234)],
)
def test_valid_integers(spark, line, value):
    table, bad = records.integer_table(lines(spark, line))
    assert [r["value"] for r in table.collect()] == [value]
    assert bad.count() == 0


@pytest.mark.parametrize(
    "line",
    [" 22", "22 ", "\t5", "1.0", "", None, "2147483648", "-2147483649", "1e3", "1,000", "0x1F", "+", "-",
     "１２", "١٢", "5\n", "٣"],
)
def test_malformed_integers(spark, line):
    df = lines(spark, line)
    table, bad = records.integer_table(df)
    assert table.count() == 0
    assert [r["line"] for r in records.malformed_integer_lines(df).collect()] == [line]


def test_integer_fail_mode_names_the_line(spark):
    with pytest.raises(records.MalformedLineError, match="1.0"):
        records.integer_table(lines(spark, "1", "1.0"), on_error="fail")


def test_edge_parsing(spark):
    df = lines(
        spark,
        "child parent",
        "a+b    c d ",
        "\t x \ty",
        "children x",
        "  child   parent  ",
        "solo",
        "",
        "   ",
        None,
    )
    table, bad = records.edge_table(df)
    assert [(r["child"], r["parent"]) for r in table.orderBy("line_no").collect()] == [
        ("a+b", "c d"),
        ("x", "y"),
        ("children", "x"),
    ]
    assert sorted(r["line_no"] for r in bad.collect()) == [6, 7, 8, 9]


def test_edge_fail_mode(spark):
    with pytest.raises(records.MalformedLineError):
        records.edge_table(lines(spark, "a b", "solo"), on_error="fail")
    table, _ = records.edge_table(lines(spark, "child parent", "a b"), on_error="fail")
    assert table.count() == 1


def test_mixed_record_shapes(spark):
    df = lines(
        spark,
        "factoryname addressed",
        "addressID addressname",
        "Plant 2 North   10",
        "3M Works 9",
        "10   Zone 5",
        "7 Kiln Works 3",
        "Tannery\t012 ",
        "No id here",
        "",
        None,
    )
    recs, bad = records.mixed_records(df)
    assert sorted(tuple(r) for r in recs.collect()) == sorted(
        [
            ("left", "Plant 2 North", "10"),
            ("left", "3M Works", "9"),
            ("right", "Zone 5", "10"),
            ("right", "Kiln Works 3", "7"),
            ("left", "Tannery", "012"),
        ]
    )
    assert sorted(r["line_no"] for r in bad.collect()) == [8, 9, 10]
    assert sorted(r["line_no"] for r in records.malformed_mixed_lines(df).collect()) == [8, 9, 10]
