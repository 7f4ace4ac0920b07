"""Language identification by rank-order profiles.

A profile is the list of a language's most frequent character n-grams, best
first. A document's own list is compared with each profile by its out-of-place
distance: how far each n-gram stands from its place in the profile, and the
full list length for one that the profile lacks. The nearest profile wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bits of a code point in a packed n-gram of up to three characters.
BITS = 21
SPACE = 32


def letter_table() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def ngrams(text: str, is_letter: np.ndarray) -> np.ndarray:
    """All 1- to 3-grams of the words of ``text``, packed; other characters count
    as one space, which stands only at the start or end of an n-gram."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    letters = is_letter[codes]
    keep = letters.copy()
    keep[1:] |= letters[:-1]  # the first character after a word
    keep[0] = True
    c = np.where(letters, codes, SPACE)[keep].astype(np.int64)
    if len(c) < 3:
        return np.empty(0, np.int64)
    inner = c != SPACE
    two = c[:-1] << BITS | c[1:]
    three = (c[:-2] << 2 * BITS | c[1:-1] << BITS | c[2:])[inner[1:-1]]
    return np.concatenate([c[inner], two[inner[:-1] | inner[1:]], three])


def most_frequent(grams: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` most frequent n-grams, best first, the smaller code first among equals."""
    values, counts = np.unique(grams, return_counts=True)
    if len(values) > length:
        least = np.partition(counts, -length)[-length]
        values, counts = values[counts >= least], counts[counts >= least]
    return values[np.argsort(-counts, kind="stable")][:length]


@dataclass
class Profiles:
    """``places[i, j]``: the place of n-gram ``grams[i]`` in the profile of ``languages[j]``."""

    languages: list[str]
    grams: np.ndarray
    places: np.ndarray
    length: int

    def nearest(self, own: np.ndarray) -> tuple[str, float]:
        """The language with the least out-of-place distance, and 1 less that distance as a share of the largest one."""
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        places = np.where((self.grams[at] == own)[:, None], self.places[at], -1)
        apart = np.where(places < 0, self.length, np.abs(places - np.arange(len(own))[:, None]))
        distance = apart.sum(0)
        best = int(distance.argmin())
        return self.languages[best], 1 - float(distance[best]) / (self.length * len(own))


def learn_profiles(docs: DataFrame, length: int = 400) -> Profiles:
    """Profiles from the whole texts of all ``docs`` with a ``lang``.

    Each task counts n-grams by language before anything is shuffled. Only
    ``length`` n-grams a language reach the driver. Rows with a null text or
    lang teach nothing.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_letter = letter_table()
        for batch in batches:
            by_lang: dict[str, list[np.ndarray]] = {}
            for text, lang in zip(batch.column(0), batch.column(1), strict=True):
                grams, counts = np.unique(ngrams(text.as_py(), is_letter), return_counts=True)
                by_lang.setdefault(lang.as_py(), []).append(np.stack([grams, counts]))
            for lang, found in by_lang.items():
                both = np.concatenate(found, 1)
                grams, at = np.unique(both[0], return_inverse=True)
                counts = np.bincount(at, both[1], len(grams)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], ["lang", "gram", "n"])

    taught = docs.where("text is not null and lang is not null").select("text", "lang")
    counts = taught.mapInArrow(counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counts.withColumn("rank", rank).where(F.col("rank") <= length).toPandas()
    languages = sorted(top["lang"].unique())
    grams = np.unique(top["gram"].to_numpy(np.int64))
    places = np.full((len(grams), len(languages)), -1)
    places[np.searchsorted(grams, top["gram"]), np.searchsorted(languages, top["lang"])] = top["rank"] - 1
    return Profiles(languages, grams, places, length)


def nearest_language(profiles: Profiles, text: str = "text") -> Column:
    """(lang_pred, score) of a text column; ``und`` and 0 for a text without a letter."""

    def identified(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        is_letter = letter_table()
        for texts in batches:
            found = []
            for text in texts:
                own = most_frequent(ngrams(text.as_py() or "", is_letter), profiles.length)
                found.append(profiles.nearest(own) if len(own) and profiles.languages else ("und", 0.0))
            names, scores = zip(*found, strict=True) if found else ((), ())
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return F.arrow_udf(identified, "lang_pred string, score double")(F.col(text))


def identify_languages(docs: DataFrame, held_out: Column) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) of every document, learned from the rows that are not held out.

    Only the text decides a prediction. Repeated rows stay repeated; an empty
    table gives an empty result.
    """
    marked = docs.select("doc_id", "text", "lang", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    profiles = learn_profiles(marked.where(~F.col("held_out")))
    return marked.select("doc_id", "held_out", nearest_language(profiles).alias("p")).select("doc_id", "held_out", "p.*")
