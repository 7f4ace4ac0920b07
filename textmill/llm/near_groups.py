"""Groups of similar items, from an index of keys that similar items share.

Comparing all pairs below one key would grow with the square of its items. As
only the groups are wanted, every item is compared with the first one below its
key. Where all are similar to it, the key is settled. Sketches may only estimate
how similar items are; a key is then settled once the exact comparison agrees.
The items of the other keys are compared with each other only where earlier
links have not joined them yet, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.operators.components import connected_components
from textmill.plans.workspace import saved

#: Whether items with these two sketches may be similar, row by row. A sketch is a number, or some numbers in a row.
Close = Callable[[np.ndarray, np.ndarray], np.ndarray]

#: Items that a task compares with each other at once.
BLOCK = 4096
#: Keys of more items are left whole before sketches are joined to them.
FEW = 256
#: Ranges of keys for each task that looks for repeated ones; a task holds one range at once.
RANGES = 8
#: Keys that a task sorts at once before they are moved.
DEALT = 1 << 20


@dataclass
class Exact:
    """The comparison that decides where sketches only estimate.

    ``texts`` gives (item, text) for a table of different items, whose column is
    item; a text may be anything. ``pair`` compares two texts; ``among`` takes a
    list of texts and gives a function that tells which of some of them are
    similar to one, all named by number. ``long_texts`` says that finding the
    fewest texts to move costs less than moving some more.
    """

    texts: Callable[[DataFrame], DataFrame]
    pair: Callable[[Any, Any], bool]
    among: Callable[[list], Callable[[int, np.ndarray], np.ndarray]]
    long_texts: bool = False

    def compared(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` (a, b) with the column similar."""
        pair = self.pair
        similar = F.arrow_udf(lambda a, b: pa.array([pair(x.as_py(), y.as_py()) for x, y in zip(a, b, strict=True)], pa.bool_()), "boolean")
        pairs = saved(pairs, "pairs")
        # Few items are in any pair: only their texts are to be moved for each pair.
        items = saved(pairs.select(F.explode(F.array("a", "b")).alias("item")).distinct(), "paired-items")
        texts = saved(self.texts(items), "paired-texts")
        side = lambda name: texts.select(F.col("item").alias(name), F.col("text").alias(f"text_{name}"))
        return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", similar("text_a", "text_b").alias("similar"))


def in_common(a: np.ndarray, b: np.ndarray) -> int:
    """How many numbers two sets have in common, given as sorted arrays that are not empty."""
    both = np.concatenate((a, b))
    both.sort(kind="stable")  # merges the two, as each is in order
    return int(np.count_nonzero(both[1:] == both[:-1]))


def _numbers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Numbers as an array, equally long lists of numbers as the rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1) if pa.types.is_list(column.type) else column.to_numpy()


def _column(numbers: np.ndarray) -> pa.Array:
    """The inverse of :func:`_numbers`."""
    if numbers.ndim == 1:
        return pa.array(numbers)
    ends = np.arange(len(numbers) + 1, dtype=np.int32) * numbers.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(numbers.ravel()))


def _stars(close: Close) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Over rows sorted by key: links (a, b) of each item to the first one of its key.

    Keys of more than two items, and those that go on in another part, come
    whole, with key and sketch; b is null where the item is not close to the
    first one. They are open if links to the first item cannot settle them.
    """

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[np.ndarray] | None = None
        first = True
        for batch in batches:
            rows = [_numbers(c) for c in batch.columns]
            rows = rows if rest is None else [np.concatenate(x) for x in zip(rest, rows, strict=True)]
            # A key's items stay together up to the size of a block; a longer run is cut and left open.
            cut = np.searchsorted(rows[0], rows[0][-1]) if len(rows[0]) else 0
            whole = len(rows[0]) - cut <= BLOCK
            cut = cut if whole else len(rows[0])
            yield compared([r[:cut] for r in rows], first, not whole)
            rest, first = [r[cut:] for r in rows], first and not cut or not whole
        if rest is not None:
            yield compared(rest, first, True)

    def compared(rows: list[np.ndarray], open_start: bool, open_end: bool) -> pa.RecordBatch:
        key, item, sketch = rows
        n = len(key)
        starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if n else np.empty(0, np.int64)
        sizes = np.diff(np.append(starts, n))
        head = np.repeat(starts, sizes)
        near = close(sketch, sketch[head])
        unsettled = (np.add.reduceat(~near, starts) > 0) & (sizes > 2) if n else np.empty(0, bool)
        if n and open_start:
            unsettled[0] = True
        if n and open_end:
            unsettled[-1] = True
        left = np.repeat(unsettled, sizes)
        whole = left | np.repeat(sizes > 2, sizes)
        out = whole | near & (head != np.arange(n))
        masked = lambda values, keep: pa.array(values[out], mask=~keep[out])
        columns = [masked(key, whole), pa.array(item[out]), masked(item[head], near), _column(sketch[out]), pa.array(left[out])]
        return pa.RecordBatch.from_arrays(columns, ["key", "a", "b", "sketch", "open"])

    return linked


def _per_block(rows: DataFrame, work: Callable[[pa.Table, np.ndarray], np.ndarray], names: tuple[str, ...]) -> DataFrame:
    """What ``work`` finds within the blocks (key, i, j) of the rows, as columns of numbers.

    It gets whole blocks, many at once, and where each begins and the last one ends.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None
        for batch in chain(batches, [None]):
            if batch is not None and batch.num_rows:
                rest = pa.Table.from_batches([*(rest.to_batches() if rest else []), batch]).combine_chunks()
            if not rest:
                continue
            block = np.stack([rest.column(c).to_numpy() for c in ("key", "i", "j")])
            edges = np.flatnonzero(np.append(True, (block[:, 1:] != block[:, :-1]).any(0)))
            edges = np.append(edges, len(rest)) if batch is None else edges
            if len(edges) > 1:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in work(rest.slice(0, edges[-1]), edges)], names)
            rest = rest.slice(edges[-1])

    laid = rows.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")
    return laid.mapInArrow(run, ", ".join(f"{n} long" for n in names))


def _near_pairs(close: Close, sketch: np.ndarray, group: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The pairs of rows of different groups that may be similar, within the blocks of up to ``FEW`` rows."""
    sizes = np.diff(edges)
    after = np.repeat(edges[1:], sizes)
    at, step = np.flatnonzero(np.repeat(sizes <= FEW, sizes)), 1
    found: list[np.ndarray] = [np.empty((2, 0), np.int64)]
    while len(at := at[at + step < after[at]]):
        apart = at[group[at] != group[at + step]]
        near = apart[close(sketch[apart], sketch[apart + step])]
        found.append(np.stack([near, near + step]))
        step += 1
    return np.concatenate(found, 1)


def _large(edges: np.ndarray) -> Iterator[slice]:
    """The blocks of more than ``FEW`` rows."""
    return (slice(edges[i], edges[i + 1]) for i in np.flatnonzero(np.diff(edges) > FEW))


def _with_partner(close: Close) -> Callable[[pa.Table, np.ndarray], np.ndarray]:
    """(key, a) of the items that may be similar to one of another group, within one block."""

    def partners(rows: pa.Table, edges: np.ndarray) -> np.ndarray:
        sketch, group = _numbers(rows.column("sketch")), _numbers(rows.column("component"))
        found = np.zeros(len(group), bool)
        found[_near_pairs(close, sketch, group, edges)] = True
        for block in _large(edges):
            own, within = sketch[block], found[block]
            _, at, sizes = np.unique(group[block], return_inverse=True, return_counts=True)
            for i in np.flatnonzero(at != sizes.argmax()):
                near = close(own, own[i]) & (at != at[i])
                within |= near
                within[i] |= near.any()
        return np.stack([_numbers(rows.column(c))[found] for c in ("key", "a")])

    return partners


def _pairs(close: Close) -> Callable[[pa.Table, np.ndarray], np.ndarray]:
    """(key, a, b) of items of different groups that may be similar, within one block; each item of a large block with itself."""

    def pairs(rows: pa.Table, edges: np.ndarray) -> np.ndarray:
        key, item, group, sketch = (_numbers(rows.column(c)) for c in ("key", "a", "component", "sketch"))
        sizes = np.diff(edges)
        large = np.flatnonzero(np.repeat(sizes > FEW, sizes))
        x, y = np.append(_near_pairs(close, sketch, group, edges), [large, large], 1)
        return np.stack([key[x], np.minimum(item[x], item[y]), np.maximum(item[x], item[y])])

    return pairs


def _across(close: Close, among: Callable[[list], Callable[[int, np.ndarray], np.ndarray]] | None) -> Callable[[pa.Table, np.ndarray], np.ndarray]:
    """Links that join all groups with similar items within a block."""

    def links(rows: pa.Table, edges: np.ndarray) -> np.ndarray:
        sketch, group = _numbers(rows.column("sketch")), _numbers(rows.column("component"))
        # An item is in several blocks; its text is taken once.
        _, first, item = np.unique(_numbers(rows.column("a")), return_index=True, return_inverse=True)
        similar = among(rows.column("text").take(pa.array(first)).to_pylist()) if among else None
        joined: dict[int, int] = {}  # what groups have become part of, in any block
        unlike: set[tuple[int, int]] = set()
        found: list[tuple[int, int]] = []

        def whole(name: int) -> int:
            while name in joined:
                above = joined[name]
                joined[name] = joined.get(above, above)
                name = above
            return name

        x, y = _near_pairs(close, sketch, group, edges)
        for a, b, i, j in zip(group[x].tolist(), group[y].tolist(), item[x].tolist(), item[y].tolist(), strict=True):
            a, b, pair = whole(a), whole(b), (i, j) if i < j else (j, i)
            if a == b or pair in unlike:
                continue
            if similar and not similar(i, np.array([j]))[0]:
                unlike.add(pair)
            else:
                joined[a] = b
                found.append((a, b))
        several = [_links(close, sketch[b], group[b], item[b], similar) for b in _large(edges)]
        return np.concatenate([np.array(found, np.int64).reshape(-1, 2).T, *several], 1)

    return links


def _links(close: Close, sketch: np.ndarray, group: np.ndarray, item: np.ndarray, similar: Callable[[int, np.ndarray], np.ndarray] | None) -> np.ndarray:
    """Links that join all groups with similar items of one large block."""
    names, at, sizes = np.unique(group, return_inverse=True, return_counts=True)
    largest, place = at == sizes.argmax(), np.arange(len(at))
    joined = np.arange(len(names))  # what each group has become part of
    found: list[np.ndarray] = [np.empty((2, 0), np.int64)]
    for i in np.flatnonzero(~largest):
        # Each pair once: with the largest group from outside it, else from the earlier item.
        own = joined[at[i]]
        near = np.flatnonzero(close(sketch, sketch[i]) & (joined[at] != own) & (largest | (place > i)))
        if similar and len(near):
            near = near[similar(item[i], item[near])]
        groups = np.unique(joined[at[near]])
        if len(groups):
            found.append(np.stack([np.full(len(groups), names[own]), names[groups]]))
            joined[np.isin(joined, groups)] = own
    return np.concatenate(found, 1)


def repeated_keys(items: DataFrame) -> DataFrame:
    """(key, item) for each key that several of the ``items`` (item, keys) have; keys and items are long.

    An item's keys are an array, or the bytes of one, which cost less to move.
    Most keys have one item. Without them, what the comparison needs can be
    joined to the few rows left. Keys are moved as arrays, each to the task of
    its range. Of a key's items that a task reads together, only two have to
    meet those of other tasks; the rest are dealt evenly.
    """
    ranges = RANGES * int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in chain(batches, [None]):
            if batch is not None:
                lists = batch.column(1)
                if pa.types.is_binary(lists.type):
                    own, sizes = np.frombuffer(b"".join(lists.to_pylist()), np.int64), pc.binary_length(lists).to_numpy() // 8
                else:
                    own, sizes = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
                held.append((own, np.repeat(batch.column(0).to_numpy(), sizes)))
            if not held or batch is not None and sum(len(k) for k, _ in held) < DEALT:
                continue
            key, item = (np.concatenate(x) for x in zip(*held, strict=True))
            held.clear()
            order = np.argsort(key)
            key, item = key[order], item[order]
            third = np.append([False, False], key[2:] == key[:-2])[: len(key)]
            meeting, others = np.flatnonzero(~third), np.flatnonzero(third)
            place = ((key[meeting] >> 32) + (1 << 31)) * ranges >> 32
            edges = np.searchsorted(place, np.arange(ranges + 1))
            several = [(r, False, meeting[a:b]) for r, (a, b) in enumerate(pairwise(edges.tolist())) if a < b]
            several += [(int(item[x[0]]) % ranges, True, x) for x in np.split(others, range(BLOCK, len(others), BLOCK)) if len(x)]
            if several:
                numbers, known, rows = zip(*several, strict=True)
                ends, rows = pa.array(np.append(0, np.cumsum([len(r) for r in rows])).astype(np.int32)), np.concatenate(rows)
                lists = (pa.ListArray.from_arrays(ends, pa.array(x[rows])) for x in (key, item))
                yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array(known), *lists], ["range", "known", "keys", "items"])

    def several(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        last = None

        def repeated() -> pa.RecordBatch:
            key, item = (np.concatenate(x) for x in zip(*held, strict=True))
            order = np.argsort(key)
            key, item = key[order], item[order]
            equal = key[1:] == key[:-1]
            keep = np.append(False, equal) | np.append(equal, False)
            return pa.RecordBatch.from_arrays([pa.array(key[keep]), pa.array(item[keep])], ["key", "item"])

        for batch in batches:
            for number, known, keys, items in zip(*batch.columns, strict=True):
                if held and number != last:
                    yield repeated()
                    held.clear()
                if known.as_py():
                    yield pa.RecordBatch.from_arrays([keys.values, items.values], ["key", "item"])
                else:
                    held.append((keys.values.to_numpy(), items.values.to_numpy()))
                last = number
        if held:
            yield repeated()

    rows = items.select("item", "keys").mapInArrow(dealt, "range int, known boolean, keys array<long>, items array<long>")
    laid = rows.repartition("range").sortWithinPartitions("range")
    return saved(laid.mapInArrow(several, "key long, item long"), "repeated-keys")


def meeting_items(index: DataFrame, close: Close) -> DataFrame:
    """The rows (key, item, sketch) of ``index`` that are close to another one of their key.

    Keys of more than ``FEW`` items, and those that go on in another task, stay
    whole. What is left grows with the similar items, and not with those that
    only share a key.
    """

    def kept(rows: list[np.ndarray], open_start: bool, open_end: bool) -> pa.RecordBatch:
        key, _, sketch = rows
        starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        sizes = np.diff(np.append(starts, len(key)))
        whole = sizes > FEW
        whole[0] |= open_start
        whole[-1] |= open_end
        keep, after = np.repeat(whole, sizes), np.repeat(starts + sizes, sizes)
        at, step = np.flatnonzero(~keep), 1
        while len(at := at[at + step < after[at]]):
            near = at[close(sketch[at], sketch[at + step])]
            keep[near] = keep[near + step] = True
            step += 1
        return pa.RecordBatch.from_arrays([_column(r[keep]) for r in rows], ["key", "item", "sketch"])

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[np.ndarray] | None = None
        first = True
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = [_numbers(c) for c in batch.columns]
            rows = rows if rest is None else [np.concatenate(x) for x in zip(rest, rows, strict=True)]
            # A key's items stay together until there are too many; a longer run is cut and left whole.
            cut = int(np.searchsorted(rows[0], rows[0][-1]))
            ends = len(rows[0]) - cut <= FEW
            cut = cut if ends else len(rows[0])
            if cut:
                yield kept([r[:cut] for r in rows], first, not ends)
                first = not ends
            rest = [r[cut:] for r in rows] if ends else None
        if rest is not None:
            yield kept(rest, first, True)

    laid = index.select("key", "item", "sketch").repartitionByRange("key", "item").sortWithinPartitions("key")
    return saved(laid.mapInArrow(met, f"key long, item long, sketch {dict(index.dtypes)['sketch']}"), "meeting-items")


def least_ids(items: DataFrame, groups: DataFrame) -> DataFrame:
    """(item, component_id) for ``items`` (item, first): the least ``first`` of all items in the group."""
    known = items.join(groups, items["item"] == groups["node"], "left").withColumn("group", F.coalesce("component", "item"))
    known = saved(known.select("item", "first", "group"), "item-groups")
    least = saved(known.groupBy("group").agg(F.min("first").alias("component_id")), "group-ids")
    return known.join(least, "group").select("item", "component_id")


def _in_blocks(rows: DataFrame) -> DataFrame:
    """Each row once for every block (i, j) of two parts of its key's items that holds its own part."""
    part, other = F.pmod(F.xxhash64("a"), F.col("parts")), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    blocks = rows.select("*", part.alias("own"), other.alias("other"))
    return blocks.withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")}).drop("parts", "own", "other")


def _one_key_each(rows: DataFrame) -> DataFrame:
    """The ``rows`` (key, a, sketch, ...) without keys that hold the same items as another one.

    Items that have much in common meet below many keys; one of them is enough.
    Of such keys that with the least sketches stays.
    """
    hashes = [F.xxhash64("a"), F.xxhash64("a", F.lit(1))]
    halves = [half for h in hashes for half in (h.bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(h, 32))]
    same = [f"same_{i}" for i in range(len(halves))]
    keys = rows.groupBy("key").agg(F.count(F.lit(1)).alias("items"), F.min_by("sketch", "a").alias("least"), *(F.sum(h).alias(s) for h, s in zip(halves, same, strict=True)))
    return rows.join(keys.groupBy("items", *same).agg(F.min_by("key", "least").alias("key")).select("key"), "key", "left_semi")


def _one_key_a_pair(rows: DataFrame, close: Close) -> DataFrame:
    """The ``rows`` (key, a, sketch, component, parts) that keep any two items that may be similar together below one key.

    Blocks of more than ``FEW`` rows stay whole, as their pairs may be too many to list.
    """
    pairs = _per_block(_in_blocks(rows), _pairs(close), ("key", "a", "b"))
    kept = pairs.groupBy("a", "b", F.when(F.col("a") == F.col("b"), F.col("key")).alias("whole")).agg(F.min("key").alias("key"))
    return rows.join(kept.select("key", F.explode(F.array("a", "b")).alias("a")), ["key", "a"], "left_semi")


def similar_groups(index: DataFrame, close: Close, exact: Exact | None = None) -> DataFrame:
    """(node, component) of every item with a similar one, linked through any number of similar items.

    ``index`` has the columns key and item, both long, and sketch, with a row
    for each key of an item. ``close`` compares sketches; items are similar if
    they are close and, where ``exact`` is given, similar by that too. An item's
    sketches may differ by key if those of its first key in common with a
    similar item are close to each other and the least of all they share.
    """
    laid = index.select("key", "item", "sketch").repartitionByRange("key", "item").sortWithinPartitions("key", "item")
    found = saved(laid.mapInArrow(_stars(close), f"key long, a long, b long, sketch {dict(index.dtypes)['sketch']}, open boolean"), "stars")
    left = found.where("open").select("key", "a", "sketch")
    # Keys cut by a partition's end: link all parts to the key's first item.
    heads = saved(left.groupBy("key").agg(F.min_by("sketch", "a").alias("head_sketch"), F.min("a").alias("head")), "heads")
    near = F.arrow_udf(lambda x, y: pa.array(close(_numbers(x), _numbers(y))), "boolean")
    more = left.join(heads, "key").where("a <> head").where(near("sketch", "head_sketch")).select("a", F.col("head").alias("b"))
    links = found.where("a <> b").select("a", "b").unionByName(more).distinct()
    if exact:
        compared = saved(exact.compared(links), "compared-pairs")
        links, failed = compared.where("similar").select("a", "b"), compared.where("not similar")
        # Items that are only close to the first one of their key may be similar to each other.
        settled = found.where("key is not null and not open")
        again = saved(settled.join(failed, ["a", "b"], "left_semi").select("key").distinct(), "reopened-keys")
        left = left.unionByName(settled.join(again, "key", "left_semi").select("key", "a", "sketch"))
    else:
        links = saved(links, "similar-pairs")
    groups = connected_components(links)

    left = _one_key_each(saved(left, "open-keys"))
    joined = left.join(groups, left["a"] == groups["node"], "left").withColumn("component", F.coalesce("component", "a")).drop("node")
    joined = saved(joined, "unsettled")
    several = joined.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("x"), F.max("component").alias("y"))
    several = saved(several.where("x <> y and n > 2").select("key", F.ceil(F.col("n") / (BLOCK // 2)).alias("parts")), "unsettled-keys")
    if several.isEmpty():
        return groups
    rows = joined.join(several, "key")
    if exact:  # texts are moved only for items that may still find a similar one
        partners = saved(_per_block(_in_blocks(rows), _with_partner(close), ("key", "a")).distinct(), "partners")
        rows = _one_key_each(saved(rows.join(partners, ["key", "a"], "left_semi"), "partner-rows"))
        rows = _one_key_a_pair(saved(rows, "partner-keys"), close) if exact.long_texts else rows
        texts = exact.texts(saved(partners.select(F.col("a").alias("item")).distinct(), "partner-items"))
        rows = rows.join(saved(texts, "partner-texts").withColumnRenamed("item", "a"), "a")
    across = saved(_per_block(_in_blocks(rows), _across(close, exact and exact.among), ("x", "y")), "group-links")
    merged = connected_components(across)
    if merged.isEmpty():
        return groups
    merged = merged.toDF("group", "least")
    known = groups.join(merged, groups["component"] == merged["group"], "left").select("node", F.coalesce("least", "component").alias("component"))
    alone = merged.join(groups, merged["group"] == groups["node"], "left_anti").toDF("node", "component")
    return saved(known.unionByName(alone), "similar-groups")
