"""Quality rules with an isolation forest over their statistics.

Each whole text is measured by a few rule statistics. Two fixed rules reject
texts outright; the rest go through an isolation forest: trees of random splits
in which unusual rows end after few splits. The forest is grown on a bounded
sample of labelled rows, and the path length at which a text counts as unusual
is calibrated on all labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill.plans.workspace import saved

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_punctuation")
STRUCT = ", ".join(f"{name} long" for name in STATISTICS)
WHITE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
PUNCTUATION = bytes(c for c in range(33, 127) if not chr(c).isalnum())
#: Words of the windows whose repetition is counted.
WINDOW = 8


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many words lie in a window of words that occurs twice or more."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    number = {w: i for i, w in enumerate(dict.fromkeys(words))}
    if len(number) == len(words):
        return 0
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    span = 1
    while span < window:  # equal ids: equal runs of ``span`` words
        step = min(span, window - span)
        ids = np.unique(ids[: len(ids) - step] * (ids.max() + 1) + ids[step:], return_inverse=True)[1]
        span += step
    starts = np.flatnonzero(np.bincount(ids)[ids] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int((np.cumsum(edges) > 0).sum())


def statistics_of(text: str | None) -> tuple[int, ...]:
    """The values of ``STATISTICS`` for one text; all 0 for null."""
    text = text or ""
    data = text.encode()
    words = data.split()
    count = lambda chars: len(data) - len(data.translate(None, chars))
    lines = [x for x in data.split(b"\n") if x.strip(WHITE)]
    return (
        len(words),
        len(text) - count(WHITE),
        count(SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(words),
        count(PUNCTUATION),
    )


def statistics(text: str = "text") -> Column:
    """The rule statistics of a text column, as a struct of counts."""

    def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = np.array([statistics_of(t.as_py()) for t in texts], np.int64).reshape(-1, len(STATISTICS))
            yield pa.StructArray.from_arrays([pa.array(c) for c in rows.T], list(STATISTICS))

    return F.arrow_udf(measured, STRUCT)(F.col(text))


def features(rows: np.ndarray) -> np.ndarray:
    """From rows of ``STATISTICS``, the shares that do not depend on a text's length:
    symbols a word, repeated words, punctuation a character."""
    n_words, word_chars, symbols, _, repeated, punctuation = rows.T.astype(float)
    words = np.maximum(n_words, 1)
    return np.stack([symbols / words, repeated / words, punctuation / np.maximum(word_chars, 1)], 1)


def _usual_path(n: np.ndarray | float) -> np.ndarray:
    """Mean path length of an unsuccessful search in a binary tree of n rows."""
    n = np.maximum(n, 1.0)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / n, n - 1.0)


@dataclass
class Forest:
    """Trees as arrays over nodes: ``column`` is -1 at a leaf, whose ``value`` is its path length."""

    column: np.ndarray
    value: np.ndarray
    child: np.ndarray
    roots: np.ndarray
    usual: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Anomaly of each row, from 0 to 1: short paths give high values."""
        total, rows = np.zeros(len(x)), np.arange(len(x))
        for root in self.roots:
            at = np.full(len(x), root)
            while (inner := self.column[at] >= 0).any():
                left = x[rows, np.maximum(self.column[at], 0)] < self.value[at]
                at = np.where(inner, self.child[at] + ~left, at)
            total += self.value[at]
        return 2.0 ** (-total / (len(self.roots) * self.usual))


def grow_forest(x: np.ndarray, trees: int, rows_per_tree: int, seed: int) -> Forest:
    """Grow ``trees`` trees, each on its own random rows of ``x``, by random splits of random columns."""
    rng = np.random.default_rng(seed)
    size = min(rows_per_tree, len(x))
    column, value, child, roots = [], [], [], []
    deepest = int(np.ceil(np.log2(max(size, 2))))
    for _ in range(trees):
        roots.append(len(column))
        column.append(-1), value.append(0.0), child.append(0)
        todo = [(roots[-1], x[rng.choice(len(x), size, replace=False)], 0)]
        while todo:
            node, part, depth = todo.pop()
            low, high = part.min(0), part.max(0)
            varied = np.flatnonzero(high > low)
            if depth == deepest or not len(varied):
                value[node] = depth + float(_usual_path(len(part)))
                continue
            c = rng.choice(varied)
            column[node], value[node], child[node] = c, rng.uniform(low[c], high[c]), len(column)
            left = part[:, c] < value[node]
            for rows in (part[left], part[~left]):
                todo.append((len(column), rows, depth + 1)) if len(rows) else None
                column.append(-1), value.append(float(depth + 1)), child.append(0)
    return Forest(np.array(column), np.array(value), np.array(child), np.array(roots), float(_usual_path(size)))


@dataclass
class QualityModel:
    """``forest`` is None when no row was labelled; the fixed rules then decide alone."""

    forest: Forest | None
    threshold: float = 1.0
    min_words: int = 20
    max_repeated_percent: int = 30

    def base_failed(self, s: Column) -> Column:
        return (s.n_words < self.min_words) | (100 * s.n_repeat_words > self.max_repeated_percent * s.n_words)

    def anomaly(self, s: Column) -> Column:
        """The forest's score of a struct of statistics, from 0 to 1."""
        return _anomaly(self.forest, s) if self.forest else F.lit(0.0)

    def kept(self, s: Column) -> Column:
        return ~self.base_failed(s) & (self.anomaly(s) <= self.threshold)


def _anomaly(forest: Forest, s: Column) -> Column:
    def scored(rows: pa.Array) -> pa.Array:
        counts = np.stack([rows.field(i).to_numpy(zero_copy_only=False) for i in range(len(STATISTICS))], 1)
        return pa.array(forest.scores(features(counts)), pa.float64())

    return F.arrow_udf(scored, "double")(s)


def fit_quality(
    measured: DataFrame,
    labels: DataFrame,
    trees: int = 200,
    rows_per_tree: int = 256,
    sample: int = 20_000,
    bad_share: float = 0.01,
    max_good_lost: float = 0.004,
    bins: int = 10_000,
    seed: int = 7,
) -> QualityModel:
    """Grow and calibrate the forest from ``measured`` (doc_id, s) and ``labels`` (doc_id, quality 0 or 1).

    At most ``sample`` labelled rows grow the trees: good ones, and a share of
    ``bad_share`` bad ones, so that what is unusual stays rare among them. The
    threshold uses all labelled rows, counted by score: of those that reject
    no more than ``max_good_lost`` of the good rows, it is the one that rejects
    most bad rows, and the highest of equals. Rows without a label are left
    out, and so are those that the fixed rules reject anyway.
    """
    rules = QualityModel(None)
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    judged = measured.select("doc_id", "s").where(~rules.base_failed(F.col("s")))
    rows = saved(judged.join(known, "doc_id"), "labelled-statistics")
    by_hash = F.xxhash64("doc_id")
    sizes = {r["quality"]: r["count"] for r in rows.groupBy("quality").count().collect()}
    taken = {}
    for label, most in ((1, round(sample * (1 - bad_share))), (0, round(sample * bad_share))):
        # Every task sends its first rows to the driver: leave out all hashes but the lowest, about twice the rows wanted.
        share = min(1.0, (2 * most + 100) / max(sizes.get(label, 0), 1))
        low = rows.where((F.col("quality") == label) & (by_hash.cast("double") <= (share - 0.5) * 2.0**64))
        picked = low.orderBy(by_hash, "s").limit(most).select("s.*").toPandas()
        taken[label] = picked.to_numpy(np.int64).reshape(-1, len(STATISTICS))
    good, bad = taken[1], taken[0]
    if not len(good):
        return rules
    x = features(np.concatenate([good, bad[: max(1, round(len(good) * bad_share / (1 - bad_share)))]]))
    forest = grow_forest(x, trees, rows_per_tree, seed)
    counted = rows.groupBy(F.floor(_anomaly(forest, F.col("s")) * bins).cast("int").alias("bin"), "quality").count()
    above = np.zeros((2, bins + 2))
    for r in counted.collect():
        above[int(r["quality"] > 0), r["bin"]] += r["count"]
    above = above[:, ::-1].cumsum(1)[:, ::-1]  # rows with a score in this bin or higher
    allowed = np.flatnonzero(above[1] <= max_good_lost * above[1, 0])
    best = allowed[above[0, allowed] == above[0, allowed].max()].max()
    return QualityModel(forest, float(best) / bins)


def quality_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, the rule statistics, anomaly, base_failed, kept) of every document.

    A null text has no words, so it fails. Repeated rows stay repeated. An
    empty table gives an empty result.
    """
    measured = saved(docs.select("doc_id", statistics().alias("s")), "statistics")
    model = fit_quality(measured, labels)
    s = F.col("s")
    return measured.select(
        "doc_id", "s.*", model.anomaly(s).alias("anomaly"), model.base_failed(s).alias("base_failed"), model.kept(s).alias("kept")
    )


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the fixed rules and the forest keep, with their columns.

    Texts are measured twice, once to fit and once to filter, so that whole
    texts need no shuffle.
    """
    model = fit_quality(docs.select("doc_id", statistics().alias("s")), labels)
    free = "_statistics" + "_" * max(map(len, docs.columns))
    return docs.withColumn(free, statistics()).where(model.kept(F.col(free))).drop(free)
