"""Language-model scores from a probabilistic suffix tree over words.

A state of the tree is a context, the last words before a position. A context
is retained if its next-word distribution diverges from that of its own suffix
by more than the state and its probabilities cost that describe it, or if it is
the suffix of a retained one. Next-word distributions are smoothed: each leaves
a weight of ``SMOOTHING`` tokens to the next shorter suffix, and the root gives
``ADDED`` to the count of each word. No context is left out for being rare.
Contexts grow by a word at a time, until none of ``IDLE`` lengths in a row
diverges.

A text's probability is the product over its words and a closing end token,
each given by the longest retained suffix of the words before it. Runs of words
are as many as the corpus makes them; they stay in tables, known by 64-bit
hashes, and are joined to the texts that hold them. Only the most frequent ones
are sent to every task, which spares most of that join and keeps it even.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill.llm.batches import by_bytes
from textmill.llm.membership import filter_of, may_hold
from textmill.plans.workspace import saved

#: Added to each word's count at the root.
ADDED = 0.1
#: Weight of the shorter suffix in each state, in tokens.
SMOOTHING = 10.0
#: Lengths without a diverging context after which longer ones are not looked for.
IDLE = 3
#: Different words whose hashes a task remembers.
HELD = 500_000
#: Tokens that a task handles at once.
BLOCK = 1 << 20
END = xxhash.xxh3_64_intdigest(b" ")
#: Hashes of runs are polynomials in an odd number, which has an inverse.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Tells a context from the same words as a run.
AS_CONTEXT = np.uint64(0xD6E8FEB86659FD93)


class _Hashes(dict):
    """Hashes of words, and of None for the end of a text."""

    def __missing__(self, word: bytes | None) -> int:
        if len(self) >= HELD:
            self.clear()
        self[word] = found = END if word is None else xxhash.xxh3_64_intdigest(word)
        return found


_known = _Hashes()


def word_hashes(text: str | None) -> np.ndarray:
    """The hash of each lower-case word of a text; tasks remember those of frequent words."""
    return np.array([*map(_known.__getitem__, (text or "").encode().lower().split())], np.uint64)


def _as_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The last column's texts as the hashes of their lower-case words and of the end."""
    hashes = _Hashes()
    for batch in batches:
        texts = batch.column(batch.num_columns - 1)
        for part in by_bytes(texts):
            words: list[int] = []
            ends = [0]
            for text in texts[part].to_pylist():
                words += map(hashes.__getitem__, (*(text or "").encode().lower().split(), None))
                ends.append(len(words))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.array(words, np.uint64).view(np.int64)))
            yield pa.RecordBatch.from_arrays([*(c[part] for c in batch.columns[:-1]), lists], [*batch.schema.names[:-1], "words"])


@dataclass
class _Block:
    """The words of some texts in a row, and the start of each text."""

    words: np.ndarray
    starts: np.ndarray

    def __post_init__(self) -> None:
        n = len(self.words)
        powers = lambda base: np.cumprod(np.where(np.arange(n) > 0, np.uint64(base), np.uint64(1)))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.words * powers(BASE))])
        self.inverse = powers(INVERSE)
        self.before = np.arange(n) - np.repeat(self.starts, np.diff(np.append(self.starts, n)))

    def runs(self, length: int, at: np.ndarray) -> np.ndarray:
        """Hashes of the ``length`` words that end at each of the positions; 0 for no words."""
        return (self.sums[at + 1] - self.sums[at + 1 - length]) * self.inverse[at + 1 - length] if length else np.zeros(len(at), np.uint64)


def _blocks(lists: pa.ListArray) -> Iterator[tuple[slice, _Block]]:
    """Row ranges of about ``BLOCK`` words; every text has at least its end."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    words = lists.values.to_numpy().view(np.uint64)
    edges = [0, *(np.flatnonzero(np.diff((offsets[1:] - offsets[0]) // BLOCK)) + 1).tolist(), len(lists)]
    for a, b in zip(edges, edges[1:], strict=False):
        if b > a:
            yield slice(a, b), _Block(words[offsets[a] : offsets[b]], offsets[a:b] - offsets[a])


def _counted_runs(words: DataFrame, length: int, grown: np.ndarray | None = None, repeated: np.ndarray | None = None) -> DataFrame:
    """(run, context, suffix, shorter, n) of the runs of a context of ``length`` words and the next one.

    ``suffix`` is the run without its first word and ``shorter`` the context
    without it. Where the filters are given, only contexts count that
    ``repeated`` may hold and whose ``shorter`` ``grown`` may hold.
    """
    names = ["run", "context", "suffix", "shorter", "n"]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, block in _blocks(batch.column(0)):
                at = np.flatnonzero(block.before >= length)
                if grown is not None:
                    at = at[may_hold(grown, block.runs(length - 1, at - 1))]
                if repeated is not None:
                    at = at[may_hold(repeated, block.runs(length, at - 1))]
                runs, first, n = np.unique(block.runs(length + 1, at), return_index=True, return_counts=True)
                at = at[first]
                others = [block.runs(length, at - 1), block.runs(length, at), block.runs(length - 1, at - 1)] if length else [np.zeros(len(at), np.uint64)] * 3
                yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (runs, *others, n.astype(np.int64))], names)

    rows = words.mapInArrow(counted, ", ".join(f"{x} long" for x in names))
    return rows.groupBy("run").agg(*(F.max(x).alias(x) for x in names[1:4]), F.sum("n").alias("n"))


@dataclass
class SuffixTree:
    """What each run adds to the log10 probability of a text that holds it.

    ``values`` has the columns key, n, word and value. A word adds to that of an
    unknown word, a retained context to that of its suffix, and a run seen
    there to that of an unseen one. ``retained`` has a filter of the retained
    contexts of each length, from one word on.
    """

    values: DataFrame
    retained: list[np.ndarray]
    total: int
    unknown: float


def grow_tree(words: DataFrame) -> SuffixTree:
    """The tree of the texts whose hashed words are the only column."""
    counts = saved(_counted_runs(words, 0).select("run", "n"), "word-counts")
    total, distinct = counts.agg(F.sum("n"), F.count(F.lit(1))).first()
    total = total or 0
    size = total + ADDED * (distinct + 1)
    cost = float(np.log10(max(total, 2)) / 2)
    n, seen = F.col("n"), F.col("seen")
    values = counts.select(F.col("run").alias("key"), "n", F.lit(True).alias("word"), F.log10(1 + n / ADDED).alias("value"))
    chances, grown = counts.select("run", ((n + ADDED) / size).alias("chance")), None
    # A context seen once never diverges. All runs of two words that repeat are counted; of longer ones only some.
    repeated = filter_of(counts.where("n > 1"), "run")
    levels: list[tuple[DataFrame, DataFrame]] = []
    idle = 0
    while idle < IDLE:
        suffixes = chances.select(F.col("run").alias("suffix"), F.col("chance").alias("before"))
        runs = _counted_runs(words, len(levels) + 1, grown, repeated).withColumnRenamed("n", "seen")
        runs = saved(runs.join(suffixes, "suffix").select("run", "context", "shorter", "seen", "before"), "runs")
        weight = F.log10(F.col("n") + SMOOTHING)
        contexts = runs.groupBy("context").agg(
            F.max("shorter").alias("shorter"),
            F.sum("seen").alias("n"),
            F.count(F.lit(1)).alias("words"),
            F.sum(seen * F.log10(seen / F.col("before") + SMOOTHING)).alias("gain"),
            F.sum(seen * F.log10(seen)).alias("order"),
        )
        # What longer contexts gain is at most what telling each next word apart would: below the least cost, none can diverge.
        contexts = contexts.select(
            "context", "shorter", "n", (F.col("gain") - n * weight > cost * (1 + F.col("words"))).alias("diverges"), (n * weight - F.col("order") > 2 * cost).alias("grows")
        )
        contexts = saved(contexts, "contexts")
        levels.append((runs, contexts))
        diverges, grows = contexts.agg(F.max("diverges"), F.max("grows")).first()
        idle = 0 if diverges else idle + 1
        if not grows:
            break
        growing = contexts.where("grows")
        repeated = filter_of(runs.where("seen > 1"), "run") if len(levels) == 1 else None
        grown = filter_of(growing, "context")
        chances = runs.join(growing.select("context", "n"), "context").select("run", ((seen + SMOOTHING * F.col("before")) / (n + SMOOTHING)).alias("chance"))

    retained, longer = [], None
    for runs, contexts in reversed(levels[: len(levels) - idle]):
        kept = contexts.where("diverges")
        if longer is not None:  # a tree: the suffix of a retained state is retained
            kept = kept.unionByName(contexts.where("not diverges").join(longer.select(F.col("shorter").alias("context")), "context", "left_semi"))
        longer = saved(kept.select("context", "shorter", "n"), "states")
        retained.insert(0, filter_of(longer, "context"))
        as_context = F.col("context").bitwiseXOR(F.lit(int(AS_CONTEXT.view(np.int64))))
        states = longer.select(as_context.alias("key"), "n", F.lit(False).alias("word"), (np.log10(SMOOTHING) - F.log10(n + SMOOTHING)).alias("value"))
        seen_there = runs.join(longer, "context", "left_semi")
        seen_there = seen_there.select(F.col("run").alias("key"), seen.alias("n"), F.lit(False).alias("word"), F.log10(1 + seen / (SMOOTHING * F.col("before"))).alias("value"))
        values = values.unionByName(states).unionByName(seen_there)
    return SuffixTree(values, retained, total, float(np.log10(ADDED / size)))


def score_documents(docs: DataFrame, held_out: Column, share: float = 2e-6) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) of every document.

    The tree learns from the rows that are not held out. ``n_known`` counts the
    tokens found there, ``base_score`` is the log10 probability by single words.
    A null text is the end token alone. Repeated rows stay repeated; an empty
    table gives an empty result. Runs that make up ``share`` of the tokens are
    sent to every task; the scores do not depend on it.
    """
    kind = dict(docs.dtypes)["doc_id"]
    marked = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    texts = saved(marked.mapInArrow(_as_hashes, f"doc_id {kind}, held_out boolean, words array<long>"), "hashed-texts")
    tree = grow_tree(texts.where(~F.col("held_out")).select("words"))
    values = saved(tree.values, "run-values")
    frequent = values.where(F.col("n") >= max(share * tree.total, 1)).select("key", "word", "value").toArrow()
    keys = frequent["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    keys, value = keys[order], frequent["value"].to_numpy()[order]
    retained, unknown = tree.retained, tree.unknown

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, block in _blocks(batch.column(2)):
                every = np.arange(len(block.words))
                rare: list[tuple[np.ndarray, np.ndarray]] = []

                def add(to: np.ndarray, at: np.ndarray, wanted: np.ndarray, rare: list = rare) -> np.ndarray:
                    """Add the values of frequent runs, note the others, and tell which are which."""
                    place = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
                    found = keys[place] == wanted if len(keys) else np.zeros(len(wanted), bool)
                    to[at[found]] += value[place[found]]
                    rare.append((at[~found], wanted[~found]))
                    return found

                root, longer = np.full(len(every), unknown), np.zeros(len(every))
                known = add(root, every, block.words)
                at = every
                for k, bits in enumerate(retained, 1):
                    at = at[block.before[at] >= k]
                    contexts = block.runs(k, at - 1)
                    inside = may_hold(bits, contexts)
                    at = at[inside]
                    add(longer, at, contexts[inside] ^ AS_CONTEXT)
                    add(longer, at, block.runs(k + 1, at))
                places, others = (np.concatenate(x) for x in zip(*rare, strict=True))
                order = np.argsort(places, kind="stable")
                ends = np.append(block.starts, len(every))
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(places[order], ends).astype(np.int32)), pa.array(others[order].view(np.int64)))
                sums = [pa.array(np.add.reduceat(x, block.starts)) for x in (known.astype(np.int64), root, root + longer)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[part], batch.column(1)[part], pa.array(np.diff(ends)), *sums, lists], names)

    names = ["doc_id", "held_out", "n_tokens", "known", "root", "tree", "rare"]
    kinds = f"doc_id {kind}, held_out boolean, n_tokens long, known long, root double, tree double, rare array<long>"
    rows = saved(texts.mapInArrow(scored, kinds).withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    rare = rows.select("row", F.explode("rare").alias("key")).join(values.where(F.col("n") < max(share * tree.total, 1)), "key")
    sums = rare.groupBy("row").agg(
        F.count_if("word").alias("rare_known"), F.sum(F.when(F.col("word"), F.col("value"))).alias("rare_root"), F.sum("value").alias("rare_tree")
    )
    more = lambda name: F.coalesce(name, F.lit(0))
    return rows.drop("rare").join(sums, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("known") + more("rare_known")).alias("n_known"),
        F.lit(tree.total).cast("long").alias("train_tokens"),
        (F.col("root") + more("rare_root")).alias("base_score"),
        (F.col("tree") + more("rare_tree")).alias("score"),
    )
