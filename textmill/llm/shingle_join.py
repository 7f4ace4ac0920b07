"""Documents that share nearly all of their word shingles, by an exact similarity join.

Two sets whose Jaccard similarity reaches a limit have a member in common among
the first few of each, in any order of all shingles. With rare shingles first,
those prefixes seldom meet by chance. Only they are indexed. Sets that meet are
ruled out by their sizes, then by what can follow the place where they meet,
then by how their members spread over classes; the others are compared.

Documents with equal words are one item of the join. Shingles are known by 64-bit
hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.llm.membership import rows_of
from textmill.llm.near_groups import Exact, in_common, least_ids, meeting_items, similar_groups
from textmill.llm.suffix_tree import BASE, word_hashes
from textmill.llm.vectors import summed
from textmill.plans.workspace import saved

#: Shingles are counted in so many slots, by hash. The count only orders them, so shared slots cost time, not links.
SLOTS = 1 << 18
#: Classes of shingles by which two sets are compared before their members are.
CLASSES = 1 << 8
#: Fewer classes, which are moved with every key.
COARSE = 1 << 4


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(SLOTS)).astype(np.int64)


def _shingles(text: str | None, words: int) -> np.ndarray:
    """The set of a text's runs of words, as sorted hashes made of those of their words."""
    own = word_hashes(text)
    length = min(words, len(own))
    runs = np.zeros(len(own) - length + 1 if length else 0, np.uint64)
    for i in range(length):
        runs = runs * np.uint64(BASE) + own[i : i + len(runs)]
    runs.sort()
    return runs[np.append(True, runs[1:] != runs[:-1])] if length else runs


@lru_cache(256)  # pairs come sorted by one of their texts
def _set_of(text: str, words: int) -> np.ndarray:
    return _shingles(text, words)


def _words_key(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Names a text by its words in lower case; null for a text without words."""
    for texts in batches:
        words = [(t.as_py() or "").encode().lower().split() for t in texts]
        yield pa.array([xxhash.xxh3_128_digest(b" ".join(w)) if w else None for w in words], pa.binary())


def _prefixes(texts: DataFrame, words: int, counts: np.ndarray, percent: int) -> DataFrame:
    """(text_key, keys, size, spread, coarse) for texts (text_key, text): each set's rarest shingles, as many as a similar set cannot all lack."""

    def rarest(own: np.ndarray) -> np.ndarray:
        kept = len(own) + (-percent * len(own)) // 100 + 1
        return own[np.lexsort((own, counts[_slot(own)]))[:kept]].view(np.int64)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [_shingles(t.as_py(), words) for t in batch.column(1)]
            keys, spread, coarse = (pa.array([of(x) for x in own], pa.list_(pa.int64())) for of in (rarest, _spread, lambda x: _spread(x, COARSE)))
            sizes = pa.array([len(x) for x in own], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), keys, sizes, spread, coarse], ["text_key", "keys", "size", "spread", "coarse"])

    return texts.mapInArrow(keyed, "text_key binary, keys array<long>, size long, spread array<long>, coarse array<long>")


def _may_share_enough(percent: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Filter by sketches: a set's size, the place of the key in it, and how its members spread over classes.

    What two sets have from where they meet on has to be enough. By how much
    their counts of a class differ, so many of its members they do not share.
    """

    def close(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        both = a[:, 0] + b[..., 0]
        left = np.minimum(a[:, 0] - a[:, 1], b[..., 0] - b[..., 1])
        found = (100 + percent) * left >= percent * both
        at = np.flatnonzero(found)
        more = a[at, 2:].view(np.uint8) - (b[at, 2:] if b.ndim > 1 else b[2:]).view(np.uint8)
        apart = np.minimum(more, -more).sum(-1, dtype=np.int64)  # counts are known up to multiples of 256
        found[at] = (100 + percent) * (both[at] - apart) >= 2 * percent * both[at]
        return found

    return close


def _spread(shingles: np.ndarray, classes: int = CLASSES) -> np.ndarray:
    """The last byte of the number of members in each class of shingles."""
    members = np.bincount(((shingles >> np.uint64(32)) % np.uint64(classes)).astype(np.int64), minlength=classes)
    return members.astype(np.uint8).view(np.int64)


def _similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    both = in_common(x, y)
    return 100 * both >= percent * (len(x) + len(y) - both)


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    Documents are linked if the sets of their runs of ``words`` words in lower
    case have a Jaccard similarity of ``percent`` or more; no such pair is
    missed. ``component_id`` is the smallest doc_id that links lead to. A text
    of fewer words is one run; null and blank texts have no runs and are linked
    with nothing. Repeated rows are linked. Rows without a doc_id name no
    component unless a linked row has one. An empty table gives no rows.
    """
    text_key = F.unhex(F.md5("text")).alias("text_key")
    rows = docs.select("doc_id", text_key, F.arrow_udf(_words_key, "binary")("text").alias("words"))
    rows = saved(rows.withColumn("item", F.monotonically_increasing_id()), "text-keys")
    items = rows.where("words is not null").groupBy("words").agg(F.min("item").alias("item"), F.min("doc_id").alias("first"), F.min_by("text_key", "item").alias("text_key"))
    items = saved(items, "different-texts")
    # Texts stay in the documents and are read there again.
    texts = docs.where("text is not null").select(text_key, "text")

    def counted(batch: pa.RecordBatch) -> np.ndarray:
        hashes = [_shingles(t.as_py(), words) for t in batch.column(0)]
        return np.bincount(_slot(np.concatenate(hashes)), minlength=SLOTS)

    counts = summed(texts.select("text"), counted)
    # Copies of a text count above, but only the first one is an item.
    prefixes = _prefixes(texts, words, counts, percent).dropDuplicates(["text_key"])
    prefixes = saved(prefixes.join(items.select("text_key", "item"), "text_key").drop("text_key"), "prefixes")
    close = _may_share_enough(percent)
    keys = prefixes.select(F.posexplode("keys").alias("place", "key"), "item", "size", "coarse")
    # Most items that meet below a key are ruled out by few classes; only the others get all.
    index = meeting_items(keys.select("key", "item", F.concat(F.array("size", F.col("place").cast("long")), "coarse").alias("sketch")), close)
    index = index.join(prefixes.select("item", "spread"), "item").select("key", "item", F.concat(F.slice("sketch", 1, 2), "spread").alias("sketch"))

    def among(block: list[str]) -> Callable[[int, np.ndarray], np.ndarray]:
        own = [_shingles(t, words) for t in block]
        return lambda i, others: np.array([_similar(own[i], own[j], percent) for j in others], bool)

    def texts_of(wanted: DataFrame) -> DataFrame:
        named = saved(items.select("text_key", "item").join(wanted, "item", "left_semi"), "wanted-texts")
        return rows_of(texts, named.select("text_key"), "text_key").dropDuplicates(["text_key"]).join(named, "text_key").select("item", "text")

    exact = Exact(texts_of, lambda a, b: _similar(_set_of(a, words), _set_of(b, words), percent), among, long_texts=True)
    groups = similar_groups(index, close, exact)
    named = least_ids(items.select("item", "first"), groups).join(items.select("item", "words"), "item").join(prefixes.select("item", "size"), "item")
    named = saved(named.select("words", "component_id", "size"), "named-texts")
    return rows.join(named, "words", "left").select(
        "doc_id", F.coalesce("size", F.lit(0)).alias("n_shingles"), F.when(F.col("words").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )
