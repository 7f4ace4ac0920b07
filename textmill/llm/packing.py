"""Packing of tokenized documents into fixed-length training sequences.

Shortest-pack-first over the histogram of lengths: lengths are placed longest
first, each into the packs that are filled least, and packs with the same
content are one pattern with a count. The histogram has at most one entry a
length, however many documents there are, so the plan is made on the driver.
Documents then find their places by their rank among the pieces of their length.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textmill.llm.batches import by_bytes
from textmill.plans.workspace import saved

#: Words whose ids a task remembers.
REMEMBERED = 500_000
#: The first character behind the precomposed Latin letters.
LATIN_END = "\u0250"


class _Numbers(dict):
    """Numbers words as they are first asked for; ``new`` has those not encoded yet."""

    def __init__(self) -> None:
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number


class WordEncoder:
    """Token ids of whole texts, by a tokenizer that drops white space.

    Such a tokenizer gives a text the ids of its words one after another, so
    each word is encoded once and remembered. Whether that holds is tried out
    first; texts are encoded whole if it does not.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        self.as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.tokenizer = Tokenizer.from_str(definition)
        self.by_word = self._ids("ab, c\n d") == self._ids("ab,") + self._ids("c") + self._ids("d")
        self.plain = True
        self.plain = all(self._word_ids(w.encode()) == self._ids(w) for w in ("the", "Xqzvk", "Éßñ...", "a.,"))
        self._forget()

    def _forget(self) -> None:
        self.number = _Numbers()
        self.flat, self.ends = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _word_ids(self, word: bytes) -> list[int]:
        """A word of Latin letters, with or without full stops or commas behind, is made of the model's own units."""
        letters = word.rstrip(b".,")
        text = letters.decode().lower()
        if self.plain and text.isalpha() and max(text) < LATIN_END:
            units = text if text.isascii() else self.as_bytes.pre_tokenize_str(text)[0][0]
            parts = (units, word[len(letters) :].decode())
            return [t.id for part in parts if part for t in self.tokenizer.model.tokenize(part)]
        return self._ids(word.decode())

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        if not self.by_word:
            yield from (np.array(self._ids(t), np.uint32) for t in texts)
            return
        if len(self.number) > REMEMBERED:
            self._forget()
        number = self.number.__getitem__
        found = [np.fromiter(map(number, words), np.int64, len(words)) for words in (t.encode().split() for t in texts)]
        if self.number.new:
            new = [self._word_ids(w) for w in self.number.new]
            self.number.new.clear()
            self.flat = np.concatenate([self.flat, np.array([i for ids in new for i in ids], np.uint32)])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(ids) for ids in new])])
        for at in found:
            starts, sizes = self.ends[at], self.ends[at + 1] - self.ends[at]
            before = np.cumsum(sizes) - sizes
            yield self.flat[np.repeat(starts - before, sizes) + np.arange(sizes.sum())]


PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, task int, rank long"


def tokenized_pieces(docs: DataFrame, tokenizer: str, length: int, end_id: int = 1, with_ids: bool = False) -> DataFrame:
    """Documents as token ids with ``end_id`` behind, cut into pieces of at most ``length`` ids.

    ``tokenizer`` is the content of a tokenizer's ``.json`` file. ``rank``
    numbers the pieces of each length within their ``task``. ``with_ids`` adds
    the ids themselves. A null text is a document of the end id alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen, task = WordEncoder(tokenizer), np.zeros(length + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            texts = batch.column(1)
            for part in by_bytes(texts):
                rows = []
                for doc_id, ids in zip(batch.column(0)[part].to_pylist(), encoder.encode([t or "" for t in texts[part].to_pylist()]), strict=True):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    for start in range(0, len(ids), length):
                        piece = ids[start : start + length]
                        row = (doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids), task, int(seen[len(piece)]))
                        rows.append((*row, piece) if with_ids else row)
                        seen[len(piece)] += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    kinds = [pa.int64()] * 5 + [pa.int32(), pa.int64(), pa.list_(pa.int32())]
    names = [x.split()[0] for x in PIECE.split(", ")] + ["ids"]
    schema = pa.schema(list(zip(names, kinds, strict=True))[: len(names) - (not with_ids)])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE + ", ids array<int>" * with_ids)


def shortest_pack_first(histogram: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Patterns of lengths that fill packs of ``capacity``, each with the number of packs that have it.

    From the longest length to the shortest, all pieces of a length go to the
    packs with most room, as many at once as there are packs of one pattern.
    """
    room: list[tuple[int, int, int, tuple[int, ...]]] = []  # (- room, order, packs, lengths)
    done, order = [], 0
    for size in sorted(histogram, reverse=True):
        left = histogram[size]
        while left:
            if room and -room[0][0] >= size:
                free, _, packs, lengths = heapq.heappop(room)
            else:
                free, packs, lengths = -capacity, left, ()
            used = min(left, packs)
            for n, key, content in ((used, free + size, (*lengths, size)), (packs - used, free, lengths)):
                if n and key:
                    order += 1
                    heapq.heappush(room, (key, order, n, content))
                elif n:
                    done.append((n, content))
            left -= used
    return done + [(packs, lengths) for _, _, packs, lengths in room]


def places(patterns: list[tuple[int, tuple[int, ...]]]) -> np.ndarray:
    """Where ranks go: rows (length, first rank, first sequence, offset), sorted; following ranks take following sequences."""
    rows, taken, first = [], {}, 0
    for packs, lengths in patterns:
        offset = 0
        for size in lengths:
            rows.append((size, taken.get(size, 0), first, offset))
            taken[size] = taken.get(size, 0) + packs
            offset += size
        first += packs
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def packed(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in sequences of at most ``capacity`` ids.

    Pieces are numbered within their length by adding up the tasks' counts, so
    no length, however common, is numbered in one task.
    """
    pieces = saved(pieces, "pieces")
    counts = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    counts = saved(counts.withColumn("before", F.coalesce(before, F.lit(0))), "piece-counts")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    table = places(shortest_pack_first(histogram, capacity))

    def placed(length: pa.Array, rank: pa.Array) -> pa.Array:
        size, number = length.to_numpy(), rank.to_numpy()
        key = lambda a, b: a << 48 | b
        row = table[np.searchsorted(key(table[:, 0], table[:, 1]), key(size, number), "right") - 1]
        return pa.StructArray.from_arrays([pa.array(row[:, 2] + number - row[:, 1]), pa.array(row[:, 3])], ["sequence_id", "offset"])

    place = F.arrow_udf(placed, "sequence_id long, offset long")
    ranked = pieces.join(counts.drop("n"), ["length", "task"]).withColumn("place", place("length", F.col("rank") + F.col("before")))
    kept = [c for c in pieces.columns if c not in ("task", "rank")]
    return ranked.select(*kept, "place.sequence_id", "place.offset")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, with_ids: bool = False) -> DataFrame:
    """One row per piece of a document: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    Each token id lies in exactly one piece. Repeated rows are packed as often
    as they occur; an empty table gives an empty result.
    """
    return packed(tokenized_pieces(docs, tokenizer, capacity, with_ids=with_ids), capacity)
