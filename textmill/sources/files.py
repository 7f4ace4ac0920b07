"""Whole files as rows, and text files as lines.

Spark's file sources skip names starting with ``.`` or ``_``, the
``binaryFile`` source also skips empty files, and modification times come in
milliseconds. Whole files are therefore listed and read by tasks through
pyarrow's file systems (local, HDFS, S3, GCS). Lines come from Spark's text
reader, which splits large files, and only those of skipped names from whole files.
"""

from __future__ import annotations

import gzip
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textmill.functions.text import split_lines, strip_byte_order_mark
from textmill.plans.workspace import checkpointed, qualified

FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modified_at", T.TimestampType(), False),
        T.StructField("content", T.BinaryType(), False),
    ]
)

_LISTING = "path string, n_bytes long, modified_us long"

# Upper bound on the bytes one output batch of the reader holds.
_BATCH_BYTES = 64 << 20


def filesystem_of(root: str):
    """A pyarrow file system and the path on it for a Hadoop-style location with a scheme."""
    from pyarrow import fs as pafs

    if root.startswith("file:"):
        local = root[len("file:"):]
        while local.startswith("//"):
            local = local[1:]
        return pafs.LocalFileSystem(), local
    if "://" not in root:
        return pafs.LocalFileSystem(), root
    for legacy in ("s3a://", "s3n://"):
        if root.startswith(legacy):
            root = "s3://" + root[len(legacy):]
    return pafs.FileSystem.from_uri(root)


def _list_folders(root: str, entries: int):
    """Lists each folder it is given and those below it. Once that has brought
    ``entries`` entries, the folders still to do come back as rows without a size."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs

        fs, base = filesystem_of(root)
        base = base.rstrip("/")
        for pdf in batches:
            for first in pdf["path"]:
                waiting, rows, listed = [first], [], 0
                while waiting and listed < entries:
                    infos = fs.get_file_info(pafs.FileSelector(base + waiting.pop()))
                    listed += len(infos) + 1
                    waiting += [i.path[len(base):] for i in infos if i.type == pafs.FileType.Directory]
                    rows += [(i.path[len(base):], i.size, i.mtime_ns // 1000) for i in infos if i.type == pafs.FileType.File]
                rows += [(folder, None, None) for folder in waiting]
                yield pd.DataFrame(rows, columns=["path", "n_bytes", "modified_us"]).astype({"n_bytes": "Int64", "modified_us": "Int64"})

    return run


def list_files(spark: SparkSession, folder: str, entries_a_task: int = 10_000) -> DataFrame:
    """Every file below ``folder``, hidden names included: (path, n_bytes, modified_us).

    ``path`` is relative to ``folder`` with a leading ``/``. Tasks list the
    tree in rounds: a folder whose tree holds more than ``entries_a_task``
    entries hands its unlisted sub-folders back, and the next round deals them
    out. Each round is checkpointed, so the listing is one snapshot however
    often it is read. A missing folder raises :class:`FileNotFoundError`.
    """
    from pyarrow import fs as pafs

    folder = qualified(spark, folder)
    fs, base = filesystem_of(folder)
    if fs.get_file_info(base).type == pafs.FileType.NotFound:
        raise FileNotFoundError(f"source folder does not exist: {folder}")
    listing = None
    waiting, n = spark.createDataFrame([("",)], "path string"), 1
    while n:
        tasks = min(n, 4 * spark.sparkContext.defaultParallelism)
        found = checkpointed(waiting.repartition(tasks).mapInPandas(_list_folders(folder, entries_a_task), _LISTING))
        files = found.where("n_bytes is not null")
        listing = files if listing is None else listing.unionByName(files)
        waiting = found.where("n_bytes is null").select("path")
        n = waiting.count()
    return listing


def _arrow_file_schema():
    import pyarrow as pa

    return pa.schema([("path", pa.string()), ("modified_at", pa.timestamp("us", tz="UTC")), ("content", pa.binary())])


def _read_bytes(root: str):
    def run(batches):
        import pyarrow as pa

        fs, base = filesystem_of(root)
        base = base.rstrip("/")
        schema = _arrow_file_schema()
        paths, stamps, contents = [], [], []
        held = 0
        for batch in batches:
            listing = batch.to_pydict()
            for path, n_bytes, modified_us in zip(listing["path"], listing["n_bytes"], listing["modified_us"]):
                with fs.open_input_stream(base + path, compression=None) as f:
                    data = f.read()
                if len(data) != n_bytes:
                    raise OSError(f"short read of {path}: {len(data)} of {n_bytes} bytes")
                paths.append(path)
                stamps.append(modified_us)
                contents.append(data)
                held += len(data)
                if held >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(paths), pa.array(stamps, pa.timestamp("us", tz="UTC")), pa.array(contents, pa.binary())],
                        schema=schema,
                    )
                    paths, stamps, contents, held = [], [], [], 0
        if paths:
            yield pa.RecordBatch.from_arrays(
                [pa.array(paths), pa.array(stamps, pa.timestamp("us", tz="UTC")), pa.array(contents, pa.binary())],
                schema=schema,
            )

    return run


def read_files(spark: SparkSession, folder: str, bytes_per_task: int | None = None) -> DataFrame:
    """All files under ``folder`` as (path, modified_at, content), byte for byte.

    Empty files, hidden names, binary and compressed files are all included;
    nothing is decoded. ``path`` is relative to ``folder`` with a leading
    ``/``, and ``modified_at`` is exact to the microsecond where the file
    system is. Each task reads about ``bytes_per_task`` bytes (default
    ``spark.sql.files.maxPartitionBytes``).
    """
    return read_listed_files(spark, folder, list_files(spark, folder), bytes_per_task)


def relative_path(spark: SparkSession, folder: str, uri_col: str) -> F.Column:
    """The path of a file URI written by Spark's file sources, relative to ``folder``."""
    root = _root_path(spark, folder)
    uri = F.col(uri_col)
    encoded = uri.substr(F.locate(root, uri) + F.lit(len(root)), F.lit(1 << 30))
    # File URIs are percent-encoded; '+' is literal in a URI path, so protect it from url_decode.
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def _gunzip_one(data: bytes | None) -> bytes | None:
    if data is None:
        return None
    try:
        return gzip.decompress(data)
    except (OSError, EOFError, zlib.error):
        return None


@F.pandas_udf(T.BinaryType())
def gunzip(content: pd.Series) -> pd.Series:
    """Gzip-decompress each value; null where the bytes are not a valid gzip stream."""
    return content.map(_gunzip_one)


def decoded_content(path_col: str = "path", content_col: str = "content") -> F.Column:
    """The bytes a text reader sees: gzip files (name ends in ``.gz``) decompressed.

    Null when a ``.gz`` file fails to decompress.
    """
    is_gz = F.col(path_col).endswith(".gz")
    # Only gzip contents travel to Python; other rows send a null.
    return F.when(is_gz, gunzip(F.when(is_gz, F.col(content_col)))).otherwise(F.col(content_col))


def file_text(files: DataFrame) -> DataFrame:
    """Per file: ``path``, ``raw`` (decompressed bytes), ``is_text`` and ``text``.

    ``is_text`` is true when the decompressed bytes are valid UTF-8; ``text``
    is the decoded content (invalid sequences replaced) without a leading
    byte-order mark.
    """
    raw = files.select("path", decoded_content().alias("raw"))
    return raw.select(
        "path",
        "raw",
        (F.col("raw").isNotNull() & F.is_valid_utf8(F.col("raw").cast("string"))).alias("is_text"),
        strip_byte_order_mark(F.make_valid_utf8(F.col("raw").cast("string"))).alias("text"),
    )


def lines_of_files(files: DataFrame) -> DataFrame:
    """One row per line of each file: path, line_no (from 1), line.

    A ``.gz`` file that does not decompress fails the job.
    """
    texts = file_text(files)
    raw = F.coalesce(F.col("raw"), F.raise_error(F.concat(F.lit("cannot decompress "), F.col("path"))))
    texts = texts.withColumn("text", F.when(raw.isNotNull(), F.col("text")))
    return texts.select("path", F.posexplode(split_lines("text")).alias("pos", "line")).select(
        "path", (F.col("pos") + 1).cast("long").alias("line_no"), "line"
    )


def skipped_by_file_sources(path: str | F.Column = "path") -> F.Column:
    """True for a relative path that Spark's file sources do not list.

    Spark leaves out every file or folder whose name starts with ``.``, or with
    ``_`` unless the name holds ``=``, and names ending in ``._COPYING_``.
    """
    c = F.col(path) if isinstance(path, str) else path
    parts = F.filter(F.split(c, "/"), lambda part: part != F.lit(""))

    def hidden(part):
        return (part.startswith("_") & ~part.contains("=")) | part.startswith(".") | part.endswith("._COPYING_")

    return F.exists(parts, hidden)


def read_listed_files(spark: SparkSession, folder: str, listing: DataFrame, bytes_per_task: int | None = None) -> DataFrame:
    """The files of ``listing`` (relative paths under ``folder``) as (path, modified_at, content)."""
    if bytes_per_task is None:
        size = spark.conf.get("spark.sql.files.maxPartitionBytes", "128m")
        bytes_per_task = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)
    stats = listing.agg(F.count(F.lit(1)), F.sum("n_bytes")).first()
    n_files, total = int(stats[0]), int(stats[1] or 0)
    n_tasks = max(1, min(n_files, total // max(1, bytes_per_task) + 1))
    return listing.repartition(n_tasks, "path").mapInArrow(_read_bytes(qualified(spark, folder)), FILE_SCHEMA)


def _root_path(spark: SparkSession, folder: str) -> str:
    """The URI-encoded path part of ``folder`` as Spark's file index writes it."""
    jvm = spark._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.makeQualified(root).toUri().getRawPath().rstrip("/")


def text_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of text files, plain or gzip-compressed, into (path, line).

    Every file counts, hidden names and empty files included. Lines end at LF,
    CRLF or a lone CR; a byte-order mark at the start of a file is removed.
    ``path`` is relative to ``folder`` with a leading ``/``.

    Files that Spark's file sources list are read with Spark's text reader,
    which splits large plain files across tasks and decompresses gzip; the
    names it skips (starting with ``.`` or ``_``) are read whole, one task per
    group of files.
    """
    listing = list_files(spark, folder)
    native = spark.read.option("recursiveFileLookup", "true").text(folder)
    native_lines = native.select(
        relative_path(spark, folder, "_metadata.file_path").alias("path"), F.col("value").alias("line")
    )
    skipped = listing.where(skipped_by_file_sources("path"))
    hidden_lines = lines_of_files(read_listed_files(spark, folder, skipped)).select("path", "line")
    return native_lines.unionByName(hidden_lines)
