"""Column expressions for line-oriented text: tokens, line ends, byte-order marks.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token: a maximal run of characters other than space, tab, LF, CR and form
# feed (Java regex syntax). Vertical tab, no-break space and every other
# character belong to tokens.
TOKEN = r"[^ \t\n\r\f]+"

# A line ends at LF, CRLF or a lone CR.
LINE_END = r"\r\n|\r|\n"

BYTE_ORDER_MARK = "\ufeff"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def token_array(line: Column | str) -> Column:
    """The tokens of a line as an array, without empty strings; null for a null line."""
    return F.regexp_extract_all(_col(line), F.lit(TOKEN), 0)


def token(line: Column | str) -> Column:
    """Generator: one row per token occurrence of the line (use in a select)."""
    return F.explode(token_array(line))


def strip_byte_order_mark(text: Column | str) -> Column:
    """Drop one U+FEFF at the very start of a text."""
    c = _col(text)
    return F.when(c.startswith(BYTE_ORDER_MARK), F.substring(c, 2, 2147483647)).otherwise(c)


def split_lines(text: Column | str) -> Column:
    """Array of the lines of a whole text.

    Lines end at LF, CRLF or a lone CR and the line end is not part of the line.
    A last line without a line end counts; a final line end starts no extra line;
    an empty text has no lines.
    """
    c = _col(text)
    body = F.regexp_replace(c, r"(\r\n|\r|\n)\z", "")
    return (
        F.when(c.isNull(), F.lit(None))
        .when(c == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(body, LINE_END))
    )


def utc_day(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    micros = F.unix_micros(_col(ts))
    days = F.floor(micros / F.lit(86_400_000_000)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)
