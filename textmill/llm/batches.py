"""Arrow batches of texts cut to about equal bytes, so that memory follows bytes and not rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def by_bytes(texts: pa.Array, most: int = 4 << 20) -> Iterator[slice]:
    """Row ranges that cover ``texts`` in order, each of at most ``most`` bytes or one row more."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // most)) + 1
    edges = [0, *cuts.tolist(), len(texts)]
    return (slice(a, b) for a, b in zip(edges, edges[1:], strict=False) if b > a)
