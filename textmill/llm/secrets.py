"""Secret scanning with multipart credential linking.

Three patterns find strong spans: assigned secrets, access key ids and long hex
runs. Weaker candidates, which alone would mostly be false alarms, are reported
only where complementary parts stand together: an access identifier, a secret
and an endpoint each have an interval around them, their scope, and an interval
join finds the parts whose scopes meet.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Span = tuple[str, int, int]

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Strong kinds first, in the order in which spans with equal starts are listed.
KINDS = ("assign", "access", "hex", "identifier", "secret", "endpoint")
#: Weak parts: a named user or client, an address with a host, a long mixed string.
IDENTIFIER = re.compile(r"""\b(?:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?([\w.@+-]{3,})""", re.IGNORECASE | re.ASCII)
ENDPOINT = re.compile(r"\b[a-z][a-z0-9+]{1,15}://[^\s\"'<>|]{4,}|\b(?:host|endpoint|server)\x20*[:=]\x20*[\w.-]{4,}", re.ASCII)
OPAQUE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}(?![A-Za-z0-9+/_=-])", re.ASCII)
#: Characters on each side of a part that belong to its scope.
REACH = 100


def strong_spans(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of each strong pattern, those too short dropped."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return found


def _is_mixed(value: str) -> bool:
    """Upper and lower case and digits, as in generated keys, unlike words and paths."""
    return bool(re.search("[A-Z]", value) and re.search("[a-z]", value) and re.search("[0-9]", value))


def meeting(parts: list[Span], others: list[Span], reach: int = REACH) -> list[Span]:
    """Those of ``parts`` whose scope meets one of ``others``: a join of intervals by sorted ends."""
    starts, ends = sorted(x[1] for x in others), sorted(x[2] for x in others)
    # Of all others, those not wholly after the scope, less those wholly before it.
    return [p for p in parts if bisect_right(starts, p[2] + reach) > bisect_left(ends, p[1] - reach)]


def apart(parts: list[Span], others: list[Span]) -> list[Span]:
    """Those of ``parts`` that overlap none of ``others``."""
    overlapping = set(meeting(parts, others, -1))
    return [p for p in parts if p not in overlapping]


def linked_spans(text: str, strong: list[Span], reach: int = REACH) -> list[Span]:
    """Weak parts that stand in one scope with the parts that make them usable.

    A secret needs an identifier or an endpoint near it; an identifier or an
    endpoint needs a secret. Strong spans count as parts: access ids as
    identifiers, assigned values and hex runs as secrets. A weak part that
    overlaps a strong span is left out, being reported already.
    """
    ids = apart([("identifier", *m.span()) for m in IDENTIFIER.finditer(text)], strong)
    ends = apart([("endpoint", *m.span()) for m in ENDPOINT.finditer(text)], strong)
    keys = apart([("secret", *m.span()) for m in OPAQUE.finditer(text) if _is_mixed(m[0])], strong + ends)
    all_ids = ids + [s for s in strong if s[0] == "access"]
    all_keys = keys + [s for s in strong if s[0] != "access"]
    return meeting(keys, all_ids + ends, reach) + meeting(ids, all_keys, reach) + meeting(ends, all_keys, reach)


def listed(spans: list[Span]) -> str:
    """``kind:start:end`` by start, then kind, joined by commas; ends are exclusive, in code points."""
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2])))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_sha256, spans) of every document.

    ``base_sha256`` is the digest of the strong spans as ``spans`` lists them;
    ``spans`` has the linked weak ones as well. A null text has no spans.
    Repeated rows stay repeated; an empty table gives an empty result.
    """
    fields = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"

    def scanned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = []
            for text in texts:
                text = text.as_py() or ""
                strong = strong_spans(text)
                kinds = [s[0] for s in strong]
                rows.append(
                    {f"n_{k}": kinds.count(k) for k in KINDS[:3]}
                    | {"base_sha256": hashlib.sha256(listed(strong).encode()).hexdigest(), "spans": listed(strong + linked_spans(text, strong))}
                )
            yield pa.array(rows, pa.struct([(f"n_{k}", pa.int64()) for k in KINDS[:3]] + [("base_sha256", pa.string()), ("spans", pa.string())]))

    found = F.arrow_udf(scanned, fields)(F.col("text"))
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")
