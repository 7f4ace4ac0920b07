"""Token counts of whole texts, as a SentencePiece model gives them.

Only lengths leave the Python workers. A text is cut at safe boundaries, so the
encoder never sees a long input and a segment that occurred before in the same
task is not encoded again. New segments go to the encoder in batches of about
equal bytes, however long or short the texts are.

A boundary is a space that follows another character. No merge can cross it as
long as no piece of the vocabulary holds a space after another character; this
is checked when the model is loaded, and texts stay whole if it does not hold.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.llm.batches import by_bytes

#: How a model writes a space inside its pieces.
SPACE = "▁"
#: Bytes given to the encoder at once, and segments remembered by a task.
ENCODE_BYTES = 1 << 20
REMEMBERED = 500_000


def segments(text: str) -> list[str]:
    """``text`` cut at its safe boundaries; the space at each cut is dropped,
    since the encoder puts one before every input."""
    if text[:1] == " " or "  " in text or SPACE in text:
        return re.split(f"(?<=[^ {SPACE}]) ", text)
    return text.split(" ")


def _encoded_lengths(encoder, parts: list[str]) -> Iterator[int]:
    batch: list[str] = []
    size = 0
    for part in parts:
        batch.append(part)
        size += len(part)
        if size >= ENCODE_BYTES:
            yield from map(len, encoder.encode(batch, num_threads=1))
            batch, size = [], 0
    if batch:
        yield from map(len, encoder.encode(batch, num_threads=1))


def count_tokens(encoder, texts: list[str | None], known: dict[str, int], cut: bool = True) -> list[int]:
    """The number of tokens of each text; ``known`` keeps lengths of segments between calls."""
    parts = [(segments(t) if cut else [t]) if t else [] for t in texts]
    new = list({p for ps in parts for p in ps if p not in known})
    known.update(zip(new, _encoded_lengths(encoder, new), strict=True))
    if cut:
        known[""] = 1  # a text's last space, which nothing follows
    counts = [sum(map(known.__getitem__, ps)) for ps in parts]
    if len(known) > REMEMBERED:
        known.clear()
    return counts


def token_counts(docs: DataFrame, model: bytes, text: str = "text", limit: int = 4096) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``model`` is the content of a SentencePiece ``.model`` file. Begin and end
    tokens are not counted. A null text counts as empty: 0 bytes and tokens.
    Every input row gives one row, repeated rows included; columns of ``docs``
    named like a new column are replaced.
    """

    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import sentencepiece

        encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        cut = not any(re.search(f"[^{SPACE}]{SPACE}", encoder.id_to_piece(i)) for i in range(encoder.vocab_size()))
        known: dict[str, int] = {}
        for texts in batches:
            n_bytes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            n_tokens = [n for part in by_bytes(texts) for n in count_tokens(encoder, texts[part].to_pylist(), known, cut)]
            yield pa.StructArray.from_arrays([n_bytes, pa.array(n_tokens, pa.int64())], ["n_bytes", "n_tokens"])

    counts = F.arrow_udf(counted, "n_bytes long, n_tokens long")(F.col(text))
    free = "_counts" + "_" * max(map(len, docs.columns))
    out = docs.withColumn(free, counts)
    return out.withColumns(
        {
            "n_bytes": F.col(f"{free}.n_bytes"),
            "n_tokens": F.col(f"{free}.n_tokens"),
            "over_limit": F.col(f"{free}.n_tokens") > limit,
        }
    ).drop(free)
