"""Near-duplicate documents by SimHash and an inverted index on positional bytes.

Two fingerprints of 64 bits that differ in at most d bits have at least 8 - d of
their 8 bytes in common, position by position. The index has an entry for every
choice of that many positions with the bytes found there: a pair meets below one
key if it shares the guaranteed minimum of bytes, and otherwise never. Single
bytes would serve too, but each of their lists would hold a 256th of all
fingerprints. Pairs that meet are verified by their differing bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill.llm.near_groups import least_ids, similar_groups
from textmill.plans.workspace import saved

BYTES = 8
SEED = 42


def shingle_hashes(text: str | None, shingle_words: int) -> np.ndarray:
    """A hash of each run of words in lower case, repeats included; a text of fewer words is one run."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    line, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    spans = zip(starts[: len(words) - last].tolist(), ends[last:].tolist(), strict=True)
    return np.array([digest(line[a:b], SEED) for a, b in spans], np.uint64)


def fingerprint_of(text: str | None, shingle_words: int) -> int:
    """Each bit as in most of the shingles' hashes; 0 for a text without words."""
    hashes = shingle_hashes(text, shingle_words)
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, BYTES), axis=1, bitorder="little")
    ones = bits.sum(0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(ones, bitorder="little").view("<i8")[0])


def fingerprint(text: str = "text", shingle_words: int = 4) -> Column:
    """The SimHash of a text column, as a signed 64-bit number."""

    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([fingerprint_of(t.as_py(), shingle_words) for t in texts], pa.int64())

    return F.arrow_udf(hashed, "long")(F.col(text))


def _index(prints: DataFrame, max_bits: int) -> DataFrame:
    """(key, item, sketch): a row for each choice of positions of each fingerprint."""
    chosen = list(combinations(range(BYTES), BYTES - max_bits))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy()
            columns = np.ascontiguousarray(own).view(np.uint8).reshape(-1, BYTES)
            for number, positions in enumerate(chosen):
                key = np.full(len(own), number, np.uint64)
                for p in positions:  # with more than seven bytes and a number, keys are mixed to fit
                    key = key * np.uint64(0x100000001B3) + columns[:, p]
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), batch.column(0), batch.column(0)], ["key", "item", "sketch"])

    return prints.mapInArrow(keyed, "key long, item long, sketch long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits (up to 7); ``component_id`` is the smallest doc_id that links lead to.
    Null and blank texts have fingerprint 0 and are linked like any other. Rows
    without a doc_id name no component unless a linked row has one.
    """
    rows = saved(docs.select("doc_id", fingerprint("text", shingle_words).alias("print")), "fingerprints")
    prints = saved(rows.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    close = lambda a, b: np.bitwise_count(np.bitwise_xor(a, b).view(np.uint64)) <= max_bits
    groups = similar_groups(_index(prints.select("print"), max_bits), close)
    named = saved(least_ids(prints.withColumnRenamed("print", "item"), groups).withColumnRenamed("item", "print"), "named-fingerprints")
    return rows.join(named, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` without those that have a near-duplicate with a smaller doc_id.

    Of rows that repeat a doc_id one stays. Rows without a doc_id stay.
    """
    found = saved(near_duplicates(docs, shingle_words, max_bits).where("doc_id is not null"), "near-duplicates")
    gone = found.where("doc_id <> component_id").select("doc_id").distinct()
    left = docs.join(gone, "doc_id", "left_anti")
    repeated = saved(found.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if not repeated.isEmpty():
        once = left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
        left = left.join(repeated, "doc_id", "left_anti").unionByName(once)
    return left.select(docs.columns)
