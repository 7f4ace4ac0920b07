"""Turn tables of raw lines into typed records, quarantining malformed lines.

Each parser keeps ``path``, ``line_no`` and ``arrived_at`` so a quarantined
line can be traced to its file. ``on_error="drop"`` returns the malformed
lines as a second table; ``on_error="fail"`` raises :class:`MalformedLineError`
naming a malformed line, before any table is returned. With ``stored=True`` the
lines are parsed once: one write puts records and malformed lines side by side
in the shared folder and counts the latter, and both tables read what it wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from textmill.functions.records import (
    EDGE,
    EDGE_HEADER_FIELD,
    JOIN_HEADER_MARKERS,
    LEADING_ID,
    TRAILING_ID,
    has_join_header_marker,
    is_address_shape,
    is_edge_header,
    is_factory_shape,
    parse_dated,
    parse_int32,
)
from textmill.plans.workspace import saved

QUARANTINE_COLUMNS = ("path", "line_no", "line", "arrived_at")


class MalformedLineError(ValueError):
    """A line did not fit the expected record shape."""


def _check(on_error: str) -> None:
    if on_error not in ("drop", "fail"):
        raise ValueError(f"on_error must be 'drop' or 'fail', not {on_error!r}")


def _quarantine(df: DataFrame, malformed: Column) -> DataFrame:
    cols = [c for c in QUARANTINE_COLUMNS if c in df.columns]
    return df.where(malformed).select(*cols)


def fail_on_malformed(quarantine: DataFrame) -> None:
    """Raise naming one malformed line if the quarantine is not empty."""
    found = quarantine.limit(1).collect()
    if found:
        r = found[0].asDict()
        raise MalformedLineError(f"malformed line {r.get('path')}:{r.get('line_no')}: {r.get('line')!r}")


def _parsed_once(parsed: DataFrame, is_record: Column, malformed: Column) -> tuple[DataFrame, int]:
    """Records and malformed lines, written by one pass with their ``outcome``, and the number of the latter."""
    outcome = F.when(malformed, "malformed").when(is_record, "record").alias("outcome")
    raw = [F.when(malformed, F.col(c)).alias(c) for c in ("line", "arrived_at") if c in parsed.columns]
    rows = parsed.select(*[c for c in parsed.columns if c not in ("line", "arrived_at")], *raw, outcome).where("outcome is not null")
    seen = Observation()
    rows = saved(rows.observe(seen, F.count_if(F.col("outcome") == "malformed").alias("malformed")), "parsed-lines", ["outcome"])
    return rows, int(seen.get["malformed"])


def _split(
    parsed: DataFrame, is_record: Column, malformed: Column, columns: list, on_error: str, stored: bool
) -> tuple[DataFrame, DataFrame]:
    """The ``columns`` of the records, and the quarantine."""
    _check(on_error)
    found = None
    if stored:
        parsed, found = _parsed_once(parsed, is_record, malformed)
        is_record, malformed = F.col("outcome") == "record", F.col("outcome") == "malformed"
    bad = _quarantine(parsed, malformed)
    if on_error == "fail" and found != 0:
        fail_on_malformed(bad)
    known = [c for c in columns if not isinstance(c, str) or c in parsed.columns]
    return parsed.where(is_record).select(*known), bad


# Integers -------------------------------------------------------------------


def with_int_value(lines: DataFrame) -> DataFrame:
    return lines.withColumn("value", parse_int32("line"))


def valid_integers(lines: DataFrame) -> DataFrame:
    """The 32-bit values of the valid lines (malformed lines left out)."""
    return lines.select(parse_int32("line").alias("value")).where(F.col("value").isNotNull())


def integer_table(lines: DataFrame, on_error: str = "drop", stored: bool = False) -> tuple[DataFrame, DataFrame]:
    """(path, line_no, value) for valid lines, and the quarantine of the others."""
    parsed = with_int_value(lines)
    value = F.col("value")
    return _split(parsed, value.isNotNull(), value.isNull(), ["path", "line_no", "value"], on_error, stored)


def malformed_integer_lines(lines: DataFrame) -> DataFrame:
    """(path, line_no, line, arrived_at) of every line that is not a valid 32-bit integer."""
    return _quarantine(with_int_value(lines), F.col("value").isNull())


# Dates and codes -------------------------------------------------------------


def dated_table(lines: DataFrame, on_error: str = "drop", stored: bool = False) -> tuple[DataFrame, DataFrame]:
    """(record_date, code) for lines of a calendar day and a code, repeats kept, and the quarantine of the others."""
    date, code = parse_dated()
    parsed, date = lines.select("*", date.alias("record_date"), code.alias("code")), F.col("record_date")
    return _split(parsed, date.isNotNull(), date.isNull(), ["record_date", "code"], on_error, stored)


# Edges ----------------------------------------------------------------------


def _edge_columns(lines: DataFrame, header_field: str = EDGE_HEADER_FIELD) -> DataFrame:
    line = F.col("line")
    fits = line.isNotNull() & line.rlike(EDGE)
    return lines.select(
        *lines.columns,
        is_edge_header(line, header_field).alias("_header"),
        F.when(fits, F.regexp_extract(line, EDGE, 1)).alias("child"),
        F.when(fits, F.regexp_extract(line, EDGE, 2)).alias("parent"),
    )


def edge_table(
    lines: DataFrame, on_error: str = "drop", header_field: str = EDGE_HEADER_FIELD, stored: bool = False
) -> tuple[DataFrame, DataFrame]:
    """(path, line_no, child, parent) for edge lines, and the quarantine.

    Lines whose first field is exactly ``header_field`` are headers and are
    dropped wherever they stand.
    """
    parsed = _edge_columns(lines, header_field)
    body, child = parsed.where(~F.col("_header")).drop("_header"), F.col("child")
    return _split(body, child.isNotNull(), child.isNull(), ["path", "line_no", "child", "parent"], on_error, stored)


def parsed_edges(lines: DataFrame, header_field: str = EDGE_HEADER_FIELD) -> DataFrame:
    """(child, parent) of every well-formed non-header edge line; repeats kept."""
    parsed = _edge_columns(lines.select("line"), header_field)
    return parsed.where(~F.col("_header") & F.col("child").isNotNull()).select("child", "parent")


# Mixed factory and address lines ---------------------------------------------


def classify_mixed(lines: DataFrame, markers: tuple[str, ...] = JOIN_HEADER_MARKERS) -> DataFrame:
    """Add ``kind`` (header, right, left or null for malformed), ``name`` and ``id``.

    Lines containing any of ``markers`` are headers. A line fitting both
    record shapes is an address (``right``).
    """
    line = F.col("line")
    header = has_join_header_marker(line, markers)
    address = is_address_shape(line)
    factory = is_factory_shape(line)
    kind = (
        F.when(header, F.lit("header"))
        .when(address, F.lit("right"))
        .when(factory, F.lit("left"))
    )
    name = F.when(~header & address, F.regexp_extract(line, LEADING_ID, 2)).when(
        ~header & factory, F.regexp_extract(line, TRAILING_ID, 1)
    )
    ident = F.when(~header & address, F.regexp_extract(line, LEADING_ID, 1)).when(
        ~header & factory, F.regexp_extract(line, TRAILING_ID, 2)
    )
    return lines.select(*lines.columns, kind.alias("kind"), name.alias("name"), ident.alias("id"))


def mixed_records(
    lines: DataFrame, on_error: str = "drop", markers: tuple[str, ...] = JOIN_HEADER_MARKERS, stored: bool = False
) -> tuple[DataFrame, DataFrame]:
    """(side, name, id) for factory (left) and address (right) lines, and the quarantine."""
    parsed = classify_mixed(lines, markers)
    kind = F.col("kind")
    return _split(parsed, kind.isin("left", "right"), kind.isNull(), [kind.alias("side"), "name", "id"], on_error, stored)


def malformed_mixed_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither headers nor factory or address records."""
    return _quarantine(classify_mixed(lines), F.col("kind").isNull())


def address_records(lines: DataFrame) -> DataFrame:
    """(id, name) of address-shaped, non-header lines; other lines left out."""
    parsed = classify_mixed(lines.select("line"))
    return parsed.where(F.col("kind") == "right").select("id", "name")


def factory_stream_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Factory lines of a factory-only input: (name, id) and the quarantine.

    Headers are dropped; lines that are not factory-shaped, or also fit the
    address shape, are quarantined.
    """
    parsed = classify_mixed(lines)
    body = parsed.where(F.col("kind").isNull() | (F.col("kind") != "header"))
    good = body.where(F.col("kind") == "left").select("name", "id")
    bad = body.where(F.col("kind").isNull() | (F.col("kind") == "right"))
    cols = [c for c in QUARANTINE_COLUMNS if c in lines.columns]
    return good, bad.select(*cols)
