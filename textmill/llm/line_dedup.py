"""Fuzzy deduplication of lines across documents by MinHash.

Lines are compared by their sets of five-character shingles. Each different line
gets a signature of least hashes; lines that agree in a whole band of it meet,
and meetings are verified by the exact Jaccard similarity. Similar lines form
components, and of each component only the first line in the order of doc_id
and position stays, in its document.

With 12 bands of 5 hashes, 99 of 100 pairs of similarity 0.8 meet, and nearly
all of those more alike.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill.llm.batches import by_bytes
from textmill.llm.membership import filter_of, may_hold
from textmill.llm.near_groups import Exact, in_common, repeated_keys, similar_groups
from textmill.plans.workspace import saved

SHINGLE = 5
BANDS, ROWS = 12, 5
SIMILARITY = 0.8
WHITE = " \t\n\x0b\x0c\r"
#: Of 64 one-bit hashes, lines of similarity 0.8 agree in 58 on average, and in fewer than this once in 700 pairs.
AGREEING = 51
#: Characters signed at once, few enough to stay in a processor's cache.
SIGNED = 1 << 16
#: Different lines that a task remembers to leave out their copies.
REMEMBERED = 200_000
#: Characters of such lines.
HELD = 16 << 20
#: Tells the lines of a document apart in a filter of places.
PLACE = 0x9E3779B1

_RNG = np.random.default_rng(11)
FACTORS = (_RNG.integers(0, 1 << 31, BANDS * ROWS, dtype=np.uint32) << np.uint32(1)) | np.uint32(1)
SHIFTS = _RNG.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)
MIX = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(256)  # pairs come sorted by one of their lines
def shingles(line: str) -> np.ndarray:
    """The set of all runs of five characters as sorted 64-bit hashes; a shorter line is one shingle."""
    codes = np.frombuffer(line.ljust(SHINGLE, "\0").encode("utf-32-le"), np.uint32).astype(np.uint64)
    hashes = codes[: len(codes) - SHINGLE + 1].copy()
    for i in range(1, SHINGLE):
        hashes *= MIX
        hashes += codes[i : i + len(hashes)]
    hashes.sort()
    new = np.ones(len(hashes), bool)
    np.not_equal(hashes[1:], hashes[:-1], out=new[1:])
    return hashes[new]


def _jaccard(x: np.ndarray, y: np.ndarray) -> float:
    both = in_common(x, y)
    return both / (len(x) + len(y) - both)


def _similar(x: np.ndarray, y: np.ndarray) -> bool:
    """Whether two sets are similar; sets of too different sizes need no comparison."""
    return min(len(x), len(y)) / max(len(x), len(y)) >= SIMILARITY and _jaccard(x, y) >= SIMILARITY


def jaccard(a: str, b: str) -> float:
    return _jaccard(shingles(a), shingles(b))


def similar_among(lines: list[str]) -> Callable[[int, np.ndarray], np.ndarray]:
    """A function that tells which of some lines are similar to one, all named by number, as :func:`jaccard` has it."""
    known: dict[int, np.ndarray] = {}

    def own(i: int) -> np.ndarray:
        if i not in known:
            known[i] = shingles(lines[i])
        return known[i]

    return lambda i, others: np.array([_similar(own(i), own(j)) for j in others.tolist()], bool)


def signatures(lines: list[str]) -> np.ndarray:
    """The least value of each hash function over each line's shingles."""
    padded = [x.ljust(SHINGLE, "\0") for x in lines]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    sizes = np.fromiter(map(len, padded), np.int64, len(padded))
    starts = np.cumsum(sizes) - sizes
    hashes = np.zeros(len(codes) - SHINGLE + 1, np.uint32)
    for i in range(SHINGLE):
        hashes *= np.uint32(0x01000193)
        hashes += codes[i : i + len(hashes)]
    hashes ^= hashes >> np.uint32(15)
    hashes *= np.uint32(0x85EBCA6B)
    hashes ^= hashes >> np.uint32(13)
    for i in range(1, SHINGLE):  # what reaches into the next line gives way to a shingle of the line itself
        hashes[starts[1:] - i] = hashes[starts[:-1]]
    least, values = np.empty((BANDS * ROWS, len(lines)), np.uint32), np.empty_like(hashes)
    for own, a, b in zip(least, FACTORS, SHIFTS, strict=True):
        np.multiply(hashes, a, out=values)
        np.add(values, b, out=values)
        np.minimum.reduceat(values, starts, out=own)
    return np.ascontiguousarray(least.T)


def band_keys(signed: np.ndarray) -> np.ndarray:
    """One key for each band of each signature."""
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(signed), 1))
    for row in range(ROWS):
        keys = (keys ^ signed[:, row::ROWS]) * MIX
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64)


def sketches(signed: np.ndarray) -> np.ndarray:
    """64 bits, each from one hash of the signature: the more alike two lines are, the more bits agree."""
    mixed = signed * np.uint32(0xC2B2AE35)
    bits = np.concatenate([mixed >> np.uint32(31), (mixed[:, : 64 - mixed.shape[1]] >> np.uint32(30)) & np.uint32(1)], 1)
    return np.packbits(bits.astype(np.uint8), axis=1, bitorder="little").view("<i8")[:, 0]


def _may_be_similar(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(np.bitwise_xor(a, b).view(np.uint64)) <= 64 - AGREEING


def _document_key() -> Column:
    """Names a document by id and text, so that rows that share an id are told apart."""
    return F.unhex(F.md5(F.concat_ws(":", F.col("doc_id").cast("string"), "text")))


def _different_lines(docs: DataFrame) -> DataFrame:
    """Every different line that is not blank, by its digest, at its first place, with the keys of its bands and its sketch.

    Lines are signed where they are read: places, keys and sketches are moved, and texts are not.
    The keys are given as their bytes.
    """

    kinds = "digest binary, doc_id long, doc_key binary, at int, keys binary, sketch long"

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first: dict[bytes, tuple] = {}
        order = lambda row: (row[1] is not None, row[1] or 0, row[2], row[3])

        def signed() -> Iterator[pa.RecordBatch]:
            columns = list(zip(*first.values(), strict=True)) or [()] * 5
            types = (pa.binary(), pa.int64(), pa.binary(), pa.int32(), pa.string())
            *places, lines = (pa.array(c, t) for c, t in zip(columns, types, strict=True))
            for part in by_bytes(lines, SIGNED):
                own = signatures(lines[part].to_pylist())
                keys = pa.FixedSizeBinaryArray.from_buffers(pa.binary(8 * BANDS), len(own), [None, pa.py_buffer(band_keys(own))]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([*(p[part] for p in places), keys, pa.array(sketches(own))], [k.split()[0] for k in kinds.split(", ")])

        held = 0
        for part in (b.slice(p.start, p.stop - p.start) for b in batches for p in by_bytes(b.column(2))):
            for doc_id, key, text in zip(*(c.to_pylist() for c in part.columns), strict=True):
                for at, line in enumerate((text or "").split("\n")):
                    if line.strip(WHITE):
                        digest = xxhash.xxh3_128_digest(line)
                        row, old = (digest, doc_id, key, at, line), first.get(digest)
                        if old is None or order(row) < order(old):
                            first[digest] = row
                            held += len(line) if old is None else 0
                if len(first) > REMEMBERED or held > HELD:
                    yield from signed()
                    first.clear()
                    held = 0
        yield from signed()

    lines = docs.select(F.col("doc_id").cast("long"), _document_key().alias("doc_key"), "text").mapInArrow(found, kinds)
    laid = lines.repartition("digest").sortWithinPartitions("digest", "doc_id", "doc_key", "at")

    def once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            digests = batch.column(0).to_pylist()
            new = [a != b for a, b in zip(digests, [last, *digests[:-1]], strict=True)]
            last = digests[-1] if digests else last
            yield batch.filter(pa.array(new, pa.bool_()))

    return laid.mapInArrow(once, kinds)


def _read_again(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """(item, text) of some different lines (item, doc_key, at), out of the documents."""
    place = F.xxhash64("doc_key").bitwiseXOR(F.col("at").cast("long") * PLACE)
    bits = filter_of(lines.select(place.alias("place")), "place")

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(p.start, p.stop - p.start) for b in batches for p in by_bytes(b.column(2))):
            texts = batch.column(2).to_pylist()
            sizes = np.fromiter(((t or "").count("\n") + 1 for t in texts), np.int64, len(texts))
            own = np.repeat(np.arange(len(texts)), sizes)
            at = np.arange(len(own)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            held = may_hold(bits, (batch.column(0).to_numpy()[own] ^ at * PLACE).view(np.uint64))
            own, at = own[held], at[held]
            split = {i: (texts[i] or "").split("\n") for i in np.unique(own).tolist()}
            line = [split[i][j] for i, j in zip(own.tolist(), at.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(1).take(pa.array(own)), pa.array(at, pa.int32()), pa.array(line, pa.string())], ["doc_key", "at", "text"])

    keyed = docs.select(_document_key().alias("doc_key"), "text").select(F.xxhash64("doc_key"), "doc_key", "text")
    texts = keyed.mapInArrow(found, "doc_key binary, at int, text string").join(lines, ["doc_key", "at"])
    return texts.groupBy("item").agg(F.first("text").alias("text"))


def _index(lines: DataFrame) -> DataFrame:
    """(key, item, sketch) for each band of each line that another line shares."""
    shared = repeated_keys(lines)
    return shared.join(lines.select("item", "sketch"), "item")


def _lines_and_groups(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(item, doc_id, doc_key, at) of the first place of every different line, and (node, component) of the items with a similar one."""
    lines = saved(_different_lines(docs).drop("digest").withColumn("item", F.monotonically_increasing_id()), "different-lines")
    texts = lambda items: _read_again(docs, saved(lines.select("item", "doc_key", "at").join(items, "item", "left_semi"), "wanted-lines"))
    exact = Exact(texts, lambda a, b: _similar(shingles(a), shingles(b)), similar_among)
    return lines.select("item", "doc_id", "doc_key", "at"), similar_groups(_index(lines), _may_be_similar, exact)


def line_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, doc_key, at, item, component): the first place of every different line, and its component."""
    lines, groups = _lines_and_groups(docs)
    places = lines.join(groups, lines["item"] == groups["node"], "left")
    return places.select("doc_id", "doc_key", "at", "item", F.coalesce("component", "item").alias("component"))


def dedup_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with each text cut down to the lines that are the first of their component.

    Blank lines stay. A text none of whose other lines stay becomes empty; no
    document is dropped, and a null text stays null. Rows that repeat both
    doc_id and text count as one document and keep the same lines. Rows without
    a doc_id come first in the order.
    """
    lines, groups = _lines_and_groups(docs)
    place = F.struct(F.col("doc_id").isNotNull(), "doc_id", "doc_key", "at")
    # Most lines are like no other: only those of a group are to be put in order.
    grouped = saved(lines.join(groups, lines["item"] == groups["node"]).select("item", "component", place.alias("place")), "grouped-lines")
    first = grouped.groupBy("component").agg(F.min_by("item", "place").alias("first"))
    later = grouped.select("item", "component").join(first, "component").where("item <> first").select("item")
    kept = lines.join(saved(later, "later-lines"), "item", "left_anti")
    kept = saved(kept.groupBy("doc_key").agg(F.collect_list("at").alias("lines")), "kept-lines")

    def shortened(texts: pa.Array, lines: pa.Array) -> pa.Array:
        found = []
        for text, keep in zip(texts, lines, strict=True):
            text, keep = text.as_py(), set(keep.as_py() or ())
            if text is not None:
                own = text.split("\n")
                text = "\n".join(x for i, x in enumerate(own) if i in keep or not x.strip(WHITE)) if keep else ""
            found.append(text)
        return pa.array(found, pa.string())

    width = "_" * max(map(len, docs.columns))
    key, lines = f"_key{width}", f"_lines{width}"
    joined = docs.withColumn(key, _document_key()).join(kept.toDF(key, lines), key, "left")
    return joined.withColumn("text", F.arrow_udf(shortened, "string")("text", lines)).select(docs.columns)
