"""Line shapes and parsers for integer, edge, factory and address records.

The patterns are Java regular expressions evaluated by Spark's built-in
``rlike`` and ``regexp_extract``. ``(?s)`` lets ``.`` cross any character and
``\\A``/``\\z`` anchor the whole line (``$`` would also match before a final
line terminator). Blanks are spaces and tabs only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whole line is an optional sign then ASCII digits.
INTEGER = r"\A[+-]?[0-9]+\z"

# child<blanks>parent: the child is the first run of non-blanks, the parent the
# rest of the line without trailing blanks (inner blanks kept).
EDGE = r"(?s)\A[ \t]*+([^ \t]++)[ \t]++(.*[^ \t])[ \t]*\z"

# First field of a line, used to spot edge header lines.
FIRST_FIELD = r"\A[ \t]*+([^ \t]++)"

# id<blanks>name: an address record (the id leads).
LEADING_ID = r"(?s)\A[ \t]*+([0-9]++)[ \t]++(.*[^ \t])[ \t]*\z"

# name<blanks>id: a factory record (the id trails).
TRAILING_ID = r"(?s)\A[ \t]*+(.*[^ \t])[ \t]++([0-9]++)[ \t]*\z"

# Header markers of the mixed factory/address input (case-sensitive).
JOIN_HEADER_MARKERS = ("factoryname", "addressID")

# First field that marks an edge header line.
#: A date, blanks and a code, with an optional byte-order mark before and carriage returns behind.
DATED = r"\A(\x{FEFF}?)[ \t]*([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ \t]+([^ \t\r\n]+)[ \t\r]*\z"

EDGE_HEADER_FIELD = "child"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int32(line: Column | str) -> Column:
    """The line as a signed 32-bit integer, or null when it is not exactly one.

    ``+5`` is 5, ``-0`` is 0 and ``007`` is 7; padding, blanks, decimals,
    exponents, separators, non-ASCII digits and overflow give null.
    """
    c = _col(line)
    return F.when(c.rlike(INTEGER), c.try_cast("int"))


def first_field(line: Column | str) -> Column:
    return F.regexp_extract(_col(line), FIRST_FIELD, 1)


def is_edge_header(line: Column | str, field: str = EDGE_HEADER_FIELD) -> Column:
    """True for a line whose first blank-delimited field is exactly ``field``."""
    c = _col(line)
    return c.isNotNull() & (first_field(c) == F.lit(field))


def has_join_header_marker(line: Column | str, markers: tuple[str, ...] = JOIN_HEADER_MARKERS) -> Column:
    """True for a line containing any of ``markers`` (case-sensitive)."""
    c = _col(line)
    cond = F.lit(False)
    for marker in markers:
        cond = cond | c.contains(marker)
    return c.isNotNull() & cond


def is_address_shape(line: Column | str) -> Column:
    c = _col(line)
    return c.isNotNull() & c.rlike(LEADING_ID)


def is_factory_shape(line: Column | str) -> Column:
    c = _col(line)
    return c.isNotNull() & c.rlike(TRAILING_ID)


def parse_dated(line: str = "line") -> tuple[Column, Column]:
    """The date and the code of a line; the date is null unless the line fits and the day exists."""
    part = lambda i: F.regexp_extract(line, DATED, i)
    date = F.when(F.col(line).rlike(DATED) & (part(2) > "0000"), F.concat_ws("-", part(2), part(3), part(4)))
    return date.try_cast("date"), part(5)
