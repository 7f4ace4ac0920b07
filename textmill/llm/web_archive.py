"""WARC archives with a two-level capture index.

Records are gzip members of their own, so one can be read by its byte range. The
index lists captures by URL key, the host reversed, so that a site's pages are
neighbours. Its sorted lines lie in compressed blocks; beside each index file a
sparse directory names the first and last key of every block. A lookup finds the
file by the files' key ranges, the block by binary search in the directory, and
reads the block's bytes and then the records' bytes, nothing else.

Archives and index lie in a folder that all executors share, local, HDFS or an
object store; they are read and written there through pyarrow.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.plans.workspace import fresh_dir, qualified, saved

#: Index lines in a block, and bytes after which a new archive is begun.
BLOCK_LINES = 3000
ARCHIVE_BYTES = 1 << 30
CAPTURE = "key string, page_id long, file string, offset long, length long"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
#: Rows that leave a task at once.
ROWS = 1000


def url_key(url: str | None) -> str:
    """``http://Blog.example.com:80/a?b#c`` as ``com,example,blog)/a?b``; a text without a host as it is."""
    url = re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), url or "")
    try:
        parts = urlsplit(url)
        host = parts.hostname
    except ValueError:
        return url
    if not host:
        return url
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record as a gzip member; a revisit (``refers_to`` is given) holds the HTTP header alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        f"Content-Type: application/http;msgtype=response\r\nContent-Length: {len(block)}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\r\n]", lambda m: quote(m[0]), url))
    if revisit:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def parse_record(data: bytes) -> dict:
    """The columns of ``RECORD`` from a record's bytes; raises if a payload does not match its digest."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    number = lambda name: int(m[1]) if (m := re.search(r"<urn:page:(-?\d+)>", fields.get(name, ""))) else None
    response = fields["WARC-Type"] == "response"
    if response and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
    return {
        "page_id": number("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "payload_digest": digest,
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload": payload if response else None,
    }


@contextmanager
def _new_file(folder: str, suffix: str) -> Iterator[tuple[str, pa.NativeFile]]:
    """A file with a name of its own, so that repeated attempts of a task never meet; removed if the attempt fails."""
    store, root = fs.FileSystem.from_uri(folder)
    name = f"{uuid.uuid4().hex}{suffix}"
    store.create_dir(root, recursive=True)
    try:
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            yield name, out
    except BaseException:
        store.delete_file(f"{root}/{name}")
        raise


def _batches(rows: Iterator[dict | tuple], kinds: str) -> Iterator[pa.RecordBatch]:
    types = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(n, types[t]) for n, t in (k.split() for k in kinds.split(", "))])
    held: list[dict] = []
    size = 0
    for row in rows:
        held.append(row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True)))
        size += len(held[-1].get("payload") or b"")
        if len(held) == ROWS or size > 32 << 20:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist(held, schema)


def slices(batch: pa.RecordBatch, rows: int = 100) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def write_archives(pages: DataFrame, folder: str, date: str, least_revisit: int = 0) -> DataFrame:
    """Write a record for every row (page_id, url, html); returns its capture: key, page_id, file, offset, length.

    Of pages with equal payloads of at least ``least_revisit`` bytes, the one
    with the smallest page_id is a response and the others revisit it. A null
    html is an empty payload. Rows that repeat the smallest page_id are
    responses too; a page without an id revisits the others, if there are any.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("sha", F.sha1("html"))
    long = rows.where(F.octet_length("html") >= least_revisit)
    first = saved(long.groupBy("sha").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "first-payloads")
    refers = F.when(F.coalesce(F.col("page_id") != F.col("first"), F.col("first").isNotNull()), F.col("first"))
    typed = rows.join(first, "sha", "left").select("page_id", "url", "html", refers.alias("refers_to"))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = (row for batch in batches for part in slices(batch) for row in part.to_pylist())
        following = next(pages, None)
        while following:
            captures = []
            with _new_file(folder, ".warc.gz") as (name, out):
                while following and out.tell() < ARCHIVE_BYTES:
                    r, offset = following, out.tell()
                    out.write(record_bytes(r["page_id"], r["url"], r["html"].encode(), r["refers_to"], date))
                    captures.append((url_key(r["url"]), r["page_id"], name, offset, out.tell() - offset))
                    following = next(pages, None)
            yield from _batches(iter(captures), CAPTURE)

    return saved(typed.mapInArrow(written, CAPTURE), "captures")


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Write the sorted index of ``captures``; returns its files with their first and last keys."""

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines: list[list] = []
        directory: list[tuple[str, str, int, int]] = []
        with _new_file(folder, ".cdx.gz") as (name, out):

            def end_block(block: list[list]) -> None:
                offset = out.tell()
                out.write(gzip.compress("\n".join(map(json.dumps, block)).encode(), 6, mtime=0))
                directory.append((block[0][0], block[-1][0], offset, out.tell() - offset))

            for batch in batches:
                lines += zip(*(c.to_pylist() for c in batch.columns), strict=True)
                while len(lines) >= BLOCK_LINES:
                    end_block(lines[:BLOCK_LINES])
                    lines = lines[BLOCK_LINES:]
            if lines:
                end_block(lines)
            store, root = fs.FileSystem.from_uri(folder)
            with store.open_output_stream(f"{root}/{name}.directory", compression=None) as beside:
                beside.write(json.dumps(directory).encode())
        yield from _batches(iter([(name, directory[0][0], directory[-1][1])] if directory else []), "file string, first string, last string")

    laid = captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    return saved(laid.mapInArrow(written, "file string, first string, last string"), "index-files")


class _Reader:
    """Byte ranges of files in one folder; the last file stays open."""

    def __init__(self, folder: str) -> None:
        self.store, self.root = fs.FileSystem.from_uri(folder)
        self.name, self.file = "", None

    def read(self, name: str, offset: int = 0, length: int | None = None) -> bytes:
        if name != self.name:
            if self.file:
                self.file.close()
            self.name, self.file = name, self.store.open_input_file(f"{self.root}/{name}")
        return self.file.read_at(self.file.size() if length is None else length, offset)


def find_captures(files: DataFrame, folder: str, keys: DataFrame) -> DataFrame:
    """The captures of each different key in ``keys`` (one column), by the index in ``folder`` with these ``files``.

    Only the files' key ranges go to all tasks, one for each index partition.
    """
    ranges = sorted((r["first"].encode(), r["last"].encode(), r["file"]) for r in files.collect())
    firsts, lasts = [r[0] for r in ranges], [r[1] for r in ranges]

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [k or "" for k in batch.column(0).to_pylist()]
            rows = ((ranges[i][2], k) for k in keys for i in range(bisect_left(lasts, k.encode()), bisect_right(firsts, k.encode())))
            yield from _batches(rows, "file string, key string")

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[list]:
            index, name, at, lines = _Reader(folder), None, None, []
            for batch in batches:
                for file, key in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    key = key.encode()
                    if file != name:
                        directory = json.loads(index.read(f"{file}.directory"))
                        heads, tails = ([row[i].encode() for row in directory] for i in (0, 1))
                        name, at = file, None
                    for block in range(bisect_left(tails, key), bisect_right(heads, key)):
                        if block != at:
                            lines = [json.loads(x) for x in gzip.decompress(index.read(file, *directory[block][2:])).decode().split("\n")]
                            at = block
                        own = lambda line: line[0].encode()
                        yield from lines[bisect_left(lines, key, key=own) : bisect_right(lines, key, key=own)]

        yield from _batches(map(tuple, found()), CAPTURE)

    routes = keys.distinct().mapInArrow(routed, "file string, key string")
    laid = routes.repartitionByRange("file", "key").sortWithinPartitions("file", "key")
    return laid.mapInArrow(searched, CAPTURE)


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """The records at the byte ranges of ``captures``; see ``RECORD`` for the columns."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archives = _Reader(folder)
        places = (place for b in batches for place in zip(*(b.column(c).to_pylist() for c in ("file", "offset", "length")), strict=True))
        yield from _batches((parse_record(archives.read(*place)) for place in places), RECORD)

    return captures.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset").mapInArrow(read, RECORD)


def archive_and_read(pages: DataFrame, date: str) -> DataFrame:
    """Archive ``pages`` in a new shared folder, index them, and read every page back by its URL's key."""
    spark = pages.sparkSession
    folder = qualified(spark, fresh_dir(spark, "web-archive"))
    files = write_index(write_archives(pages, folder, date), folder)
    key = F.arrow_udf(lambda urls: pa.array([url_key(u.as_py()) for u in urls], pa.string()), "string")
    return read_records(find_captures(files, folder, pages.select(key("url").alias("key"))), folder)
