"""Benchmark decontamination with DataFrame functions only.

The test items' word windows are the n-grams to find. A document's words are cut
into blocks of about half a window; every occurrence of a window covers one
whole block, so only a document's blocks need to be looked up in a hash set that
goes to every task with the plan. Around each block found there, the document's
own windows are compared word for word with the items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill.plans.workspace import saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: str) -> Column:
    """The normalised words of a text column: letters and digits, A to Z in lower case."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(WORD), F.lit(0))


def _between(first: Column, last: Column) -> Column:
    """The whole numbers from first to last, none if last is smaller."""
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))


def item_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """(item_id, n, window): each item's windows of ``size`` words; a shorter item is one window of n words."""
    items = benchmark.select("item_id", words_of("text").alias("words")).where(F.size("words") > 0)
    items = items.withColumn("n", F.least(F.size("words"), F.lit(size)))
    starts = _between(F.lit(0), F.size("words") - F.col("n"))
    window = F.transform(starts, lambda s: F.slice("words", s + 1, F.col("n")))
    return items.select("item_id", "n", F.explode(window).alias("window")).distinct()


def _block(n: int) -> int:
    """The longest block of which every run of n words covers one, wherever blocks begin."""
    return (n + 1) // 2


def _block_hashes(windows: DataFrame, n: int) -> list[int]:
    """The hashes of all blocks inside the windows of n words."""
    size = _block(n)
    hashed = F.transform(F.sequence(F.lit(1), F.lit(n - size + 1)), lambda at: F.xxhash64(F.slice("window", at, size)))
    return [r[0] for r in windows.where(F.col("n") == n).select(F.explode(hashed)).distinct().collect()]


def _candidates(n: int, hashes: list[int] | None) -> Column:
    """The document's windows of n words that cover a block with one of ``hashes``, or all of them for None."""
    size, total = _block(n), F.size("words")
    if hashes is None:
        starts = _between(F.lit(0), total - n)
    else:
        blocks = _between(F.lit(0), F.floor(total / size).cast("int") - 1)
        found = F.filter(blocks, lambda k: F.xxhash64(F.slice("words", k * size + 1, size)).isin(hashes))
        around = lambda k: _between(F.greatest(k * size + (size - n), F.lit(0)), F.least(k * size, total - n))
        starts = F.array_distinct(F.flatten(F.transform(found, around)))
    return F.transform(starts, lambda s: F.struct(s.alias("start"), F.lit(n).alias("n"), F.slice("words", s + 1, n).alias("window")))


def find_contamination(docs: DataFrame, benchmark: DataFrame, size: int = 10, set_limit: int = 100_000) -> DataFrame:
    """(doc_id, text_key, n_words, n_hit, n_items, items_sha256, contaminated) of every document.

    ``n_hit`` counts the words inside any occurrence of a window; the items with
    such a window are counted and, sorted as strings and joined by commas,
    digested. ``text_key`` is the MD5 of the text. A null text has no words. Items
    without an id count for ``n_hit`` alone. Repeated rows stay repeated.

    With more than ``set_limit`` windows the benchmark is neither put into the
    plan nor broadcast: all windows of the documents are shuffled to it instead.
    """
    windows = saved(item_windows(benchmark, size), "item-windows")
    lengths = {r["n"]: r["count"] for r in windows.groupBy("n").count().collect()}
    small = sum(lengths.values()) <= set_limit
    found = []
    for n in sorted(lengths):
        found.append(_candidates(n, _block_hashes(windows, n) if small else None))
    none = F.array().cast("array<struct<start:int,n:int,window:array<string>>>")
    tokenized = docs.select("doc_id", F.md5(F.coalesce("text", F.lit(""))).alias("text_key"), words_of("text").alias("words"))
    rows = tokenized.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        "text_key",
        F.size("words").cast("long").alias("n_words"),
        F.concat(none, *found).alias("windows"),
    )
    rows = saved(rows, "document-windows")

    own = rows.select("row", F.inline("windows"))
    hits = own.join(F.broadcast(windows) if small else windows, ["n", "window"])
    # A word is hit once, however many windows cover it.
    covered = F.sequence(F.col("start"), F.col("start") + F.col("n") - 1)
    words = hits.select("row", F.explode(covered).alias("at")).distinct().groupBy("row").agg(F.count("at").alias("n_hit"))
    names = hits.groupBy("row").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    out = rows.drop("windows").join(words, "row", "left").join(names, "row", "left")
    items = F.coalesce("items", F.array().cast("array<string>"))
    return out.select(
        "doc_id",
        "text_key",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """``docs`` without the documents that hold a window of a test item."""
    found = find_contamination(docs, benchmark, size).where("contaminated").select("text_key").distinct()
    free = "_text_key" + "_" * max(map(len, docs.columns))
    keyed = docs.withColumn(free, F.md5(F.coalesce("text", F.lit(""))))
    return keyed.join(found.withColumnRenamed("text_key", free), free, "left_anti").select(docs.columns)
