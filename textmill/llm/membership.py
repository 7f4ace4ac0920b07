"""Filters of fixed size that tell which rows may have one of many keys, so that only few others are moved to a join."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a filter.
FILTER = 1 << 26


def filter_of(hashes: DataFrame, name: str) -> np.ndarray:
    """Bits that are set for all hashes in a column, and by chance for others; its size does not grow with them."""
    place = F.col(name).bitwiseAND(FILTER - 1) + 1
    parts = hashes.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).toArrow()
    bits = np.zeros((FILTER >> 15, 4096), np.uint8)
    for part, own in zip(parts["part"].to_pylist(), parts["bits"].to_pylist(), strict=True):
        bits[part - 1] = np.frombuffer(own, np.uint8)
    return bits.ravel()


def may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the hashes may be among those of the filter."""
    place = hashes & np.uint64(FILTER - 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def rows_of(rows: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """The ``rows`` whose key is among ``keys``, both in the column ``name``; wide rows with other keys stay where they are."""
    bits = filter_of(keys.select(F.xxhash64(name).alias("hash")), "hash")
    held = F.arrow_udf(lambda hashes: pa.array(may_hold(bits, hashes.to_numpy().view(np.uint64))), "boolean")
    return rows.where(held(F.xxhash64(name))).join(keys, name, "left_semi")
