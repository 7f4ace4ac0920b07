"""Queries without a SQL statement of their result, checked on the real tables against brute force
or against their stated error bounds."""

from __future__ import annotations

import gzip
import os
import re
from collections import Counter

import duckdb
import pytest

from tests.conftest import data_root
from textmill.plans import queries, sql

FOLDERS = ("sf0.01", "odd")
TOKEN = re.compile(r"[^ \t\n\r\f]+")


def folder(name: str) -> str:
    return os.path.join(data_root(), name)


def parsed_edges(path: str) -> list[tuple[str, str]]:
    con = duckdb.connect()
    con.execute(f"CREATE VIEW edge_lines AS SELECT * FROM read_parquet('{path}/edge_lines.parquet')")
    body = sql.load("grandparent_job")
    edges_cte = body[body.index("WITH") : body.index("SELECT a.child")]
    return con.execute(edges_cte + " SELECT child, parent FROM edges").fetchall()


def tokens_of(path: str, table: str = "prose_lines") -> Counter:
    con = duckdb.connect()
    out = Counter()
    for (line,) in con.execute(f"SELECT line FROM read_parquet('{path}/{table}.parquet')").fetchall():
        if line is not None:
            out.update(TOKEN.findall(line))
    return out


@pytest.mark.parametrize("name", FOLDERS)
def test_approx_distinct_words_within_three_percent(spark, name):
    exact = len(tokens_of(folder(name)))
    est = queries.approx_distinct_words(spark, folder(name)).first()["n_words"]
    assert 0.97 * exact <= est <= 1.03 * exact


@pytest.mark.parametrize("name", FOLDERS)
def test_approx_heavy_words_bounds(spark, name):
    counts = tokens_of(folder(name))
    total = sum(counts.values())
    phi, eps = 0.001, 0.0001
    got = {r["word"]: r["n_est"] for r in queries.approx_heavy_words(spark, folder(name)).collect()}
    for w, n in counts.items():
        if n >= phi * total:
            assert w in got, w
        if n < (phi - eps) * total:
            assert w not in got, w
    for w, est in got.items():
        assert counts[w] - eps * total <= est <= counts[w] + eps * total


@pytest.mark.parametrize("name", FOLDERS)
def test_approx_value_quantiles_rank_error(spark, name):
    con = duckdb.connect()
    values = sorted(
        v
        for (v,) in con.execute(
            "SELECT CAST(line AS INTEGER) FROM read_parquet(?) "
            "WHERE coalesce(regexp_full_match(line, '[+-]?[0-9]+') AND TRY_CAST(line AS INTEGER) IS NOT NULL, false)",
            [f"{folder(name)}/number_lines.parquet"],
        ).fetchall()
    )
    n = len(values)
    rows = queries.approx_value_quantiles(spark, folder(name)).orderBy("q").collect()
    assert [r["q"] for r in rows] == [k / 100 for k in range(1, 100)]
    for r in rows:
        at_most = sum(1 for v in values if v <= r["value"])
        at_least = sum(1 for v in values if v >= r["value"])
        assert at_most >= (r["q"] - 0.001) * n
        assert at_least >= (1 - r["q"] - 0.001) * n
    assert [r["value"] for r in rows] == sorted(r["value"] for r in rows)


@pytest.mark.parametrize("name", FOLDERS)
def test_landed_word_count_equals_decoded_files(spark, name):
    con = duckdb.connect()
    want = Counter()
    for path, content in con.execute(
        f"SELECT path, content FROM read_parquet('{folder(name)}/landed_files.parquet')"
    ).fetchall():
        data = bytes(content)
        if path.endswith(".gz"):
            try:
                data = gzip.decompress(data)
            except (OSError, EOFError):
                continue
        try:
            text = data.decode("utf-8")
        except UnicodeDecodeError:
            continue
        if text.startswith("\ufeff"):
            text = text[1:]
        want.update(TOKEN.findall(text))
    got = {r["word"]: r["n"] for r in queries.landed_word_count(spark, folder(name)).collect()}
    assert got == dict(want)
