"""Path-to-path batch jobs: read lines, compute, write text or tables.

Every job takes its input as a table of lines or as folders: one path or several,
which are read as one input, in the format ``fmt`` (see :func:`read_input`). Its
output path is a parameter too; an existing output folder is refused unless
``overwrite`` is set, and folders are checked before any work starts.
Jobs that parse records take ``on_error``: ``"fail"``, the default, stops before
writing anything, naming a malformed line; ``"drop"`` writes malformed lines to
the quarantine folder, which it therefore needs. Jobs that write text return the
rows they wrote, since text cannot hold every name or line unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.operators import graph, joins, lines as line_ops, numbers, records, words
from textmill.operators.skew import ROWS_A_TASK
from textmill.plans.workspace import saved
from textmill.sources.sinks import write_lines, write_tsv, write_tsv_with_header


def read_text_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Lines of text files (or folders of them) as (path, line); blank lines kept.

    Several input folders are read as one input.
    """
    raw = spark.read.text(list(paths))
    return raw.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))


def read_input(spark: SparkSession, paths: list[str], fmt: str = "text") -> DataFrame:
    """The lines of one or more input folders as one input.

    ``fmt="text"`` reads text files (see :func:`read_text_lines`); ``"parquet"``
    reads line tables with ``path``, ``line_no``, ``line`` and ``arrived_at``.
    """
    if fmt == "text":
        return read_text_lines(spark, paths)
    if fmt == "parquet":
        return spark.read.parquet(*paths)
    raise ValueError(f"unknown input format {fmt!r}")


Input = DataFrame | str | list[str]


def _lines(source: Input, fmt: str) -> DataFrame:
    """The lines of a job's input."""
    if isinstance(source, DataFrame):
        return source
    return read_input(SparkSession.active(), [source] if isinstance(source, str) else source, fmt)


def _mode(overwrite: bool) -> str:
    return "overwrite" if overwrite else "errorifexists"


def _check_folders(
    spark: SparkSession, outputs: list[str], overwrite: bool, on_error: str = "fail", quarantine_path: str | None = None
) -> None:
    """Refuse existing folders, and dropping malformed lines without a place for them."""
    if on_error == "drop" and not quarantine_path:
        raise ValueError("on_error='drop' needs a quarantine_path for the malformed lines")
    for folder in [] if overwrite else [*outputs, *filter(None, [quarantine_path])]:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        if path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
            raise FileExistsError(f"output folder {folder} exists already")


def _quarantine(bad: DataFrame, on_error: str, quarantine_path: str | None, overwrite: bool) -> None:
    if on_error == "drop":
        bad.write.mode(_mode(overwrite)).parquet(quarantine_path)


def word_count_job(lines: Input, out: str, overwrite: bool = False, fmt: str = "text") -> DataFrame:
    """Write ``word<TAB>n`` part files in UTF-8 byte order of the word."""
    lines = _lines(lines, fmt)
    _check_folders(lines.sparkSession, [out], overwrite)
    counts = saved(words.word_count(lines), "word-count")
    write_tsv(counts.orderBy("word"), out, ["word", "n"], overwrite)
    return counts


def dedup_lines_job(lines: Input, out: str, overwrite: bool = False, fmt: str = "text") -> DataFrame:
    """Write each distinct non-null line once, alone, in UTF-8 byte order."""
    lines = _lines(lines, fmt)
    _check_folders(lines.sparkSession, [out], overwrite)
    distinct = saved(line_ops.distinct_lines(lines), "distinct-lines")
    write_lines(distinct.orderBy("line"), out, "line", overwrite)
    return distinct


def merge_folders_job(
    spark: SparkSession, first: list[str], second: list[str], out: str, fmt: str = "text", overwrite: bool = False
) -> DataFrame:
    """Write the distinct lines of two inputs as text; returns (line, in_first, in_second)."""
    _check_folders(spark, [out], overwrite)
    merged = saved(line_ops.merged_lines(read_input(spark, first, fmt), read_input(spark, second, fmt)), "merged-lines")
    write_lines(merged.orderBy("line"), out, "line", overwrite)
    return merged


def file_keywords_job(lines: Input, out: str, top: int = 10, overwrite: bool = False, fmt: str = "text") -> None:
    """Write (path, pos, word, n, score), the ``top`` keywords of every file, as Parquet."""
    lines = _lines(lines, fmt)
    _check_folders(lines.sparkSession, [out], overwrite)
    words.file_keywords(lines, top).write.mode(_mode(overwrite)).parquet(out)


def family_groups_job(
    lines: Input, out: str, on_error: str = "fail", quarantine_path: str | None = None, overwrite: bool = False, fmt: str = "text"
) -> None:
    """Write (name, family, n_names) of every name of the child-parent lines as Parquet."""
    lines = _lines(lines, fmt)
    _check_folders(lines.sparkSession, [out], overwrite, on_error, quarantine_path)
    table, bad = records.edge_table(lines, on_error, stored=True)
    _quarantine(bad, on_error, quarantine_path, overwrite)
    graph.family_groups(table.select("child", "parent")).write.mode(_mode(overwrite)).parquet(out)


def related_parents_job(
    lines: Input, out: str, on_error: str = "fail", quarantine_path: str | None = None, overwrite: bool = False, fmt: str = "text"
) -> None:
    """Write (child, parent_1, parent_2, distance) of every child of related parents as Parquet."""
    lines = _lines(lines, fmt)
    _check_folders(lines.sparkSession, [out], overwrite, on_error, quarantine_path)
    table, bad = records.edge_table(lines, on_error, stored=True)
    _quarantine(bad, on_error, quarantine_path, overwrite)
    graph.related_parents(table).write.mode(_mode(overwrite)).parquet(out)


def numbered_sort_job(
    lines: Input,
    out: str,
    on_error: str = "fail",
    quarantine_path: str | None = None,
    overwrite: bool = False,
    fmt: str = "text",
    rows_per_partition: int | None = None,
) -> None:
    """Write ``pos<TAB>value`` lines in position order, positions 1..N over the whole input."""
    lines = _lines(lines, fmt)
    _check_folders(lines.sparkSession, [out], overwrite, on_error, quarantine_path)
    table, bad = records.integer_table(lines, on_error, stored=True)
    _quarantine(bad, on_error, quarantine_path, overwrite)
    numbered = numbers.numbered_sort(table.select("value"), rows_per_partition)
    write_tsv(numbered, out, ["pos", "value"], overwrite)


def range_sharded_sort_job(
    lines: Input,
    out: str,
    n: int = numbers.DEFAULT_SHARDS,
    max_value: int = numbers.DEFAULT_MAX_VALUE,
    overwrite: bool = False,
    fmt: str = "text",
    rows_per_partition: int | None = None,
) -> None:
    """Write one folder ``bucket=i`` per shard holding ``pos<TAB>value`` lines in position order.

    Malformed lines are left out.
    """
    lines = _lines(lines, fmt)
    values = records.valid_integers(lines)
    sharded = numbers.range_sharded_sort(values, n, max_value, rows_per_partition)
    text = F.concat_ws("\t", F.col("pos").cast("string"), F.col("value").cast("string"))
    out_df = sharded.select("bucket", "pos", text.alias("value"))
    (
        out_df.sortWithinPartitions("bucket", "pos")
        .select("bucket", "value")
        .write.mode(_mode(overwrite))
        .partitionBy("bucket")
        .text(out)
    )


def range_partition_job(
    lines: Input,
    out: str,
    n: int = numbers.DEFAULT_SHARDS,
    max_value: int = numbers.DEFAULT_MAX_VALUE,
    overwrite: bool = False,
    fmt: str = "text",
) -> None:
    """Write one Parquet folder ``bucket=i`` per shard, rows sorted by value."""
    lines = _lines(lines, fmt)
    laid = numbers.range_partition(records.valid_integers(lines), n, max_value)
    laid.write.mode(_mode(overwrite)).partitionBy("bucket").parquet(out)


def integer_table_job(
    lines: Input, out: str, on_error: str = "fail", quarantine_path: str | None = None, overwrite: bool = False, fmt: str = "text"
) -> None:
    """Write (path, line_no, value) as a typed Parquet table."""
    lines = _lines(lines, fmt)
    _check_folders(lines.sparkSession, [out], overwrite, on_error, quarantine_path)
    table, bad = records.integer_table(lines, on_error, stored=True)
    _quarantine(bad, on_error, quarantine_path, overwrite)
    table.write.mode(_mode(overwrite)).parquet(out)


def edge_table_job(
    lines: Input, out: str, on_error: str = "fail", quarantine_path: str | None = None, overwrite: bool = False, fmt: str = "text"
) -> None:
    """Write (path, line_no, child, parent) as a typed Parquet table."""
    lines = _lines(lines, fmt)
    _check_folders(lines.sparkSession, [out], overwrite, on_error, quarantine_path)
    table, bad = records.edge_table(lines, on_error, stored=True)
    _quarantine(bad, on_error, quarantine_path, overwrite)
    table.write.mode(_mode(overwrite)).parquet(out)


def split_mixed_records_job(
    lines: Input,
    factories_out: str,
    addresses_out: str,
    on_error: str = "fail",
    quarantine_path: str | None = None,
    overwrite: bool = False,
    fmt: str = "text",
) -> None:
    """Write the factory records (name, id) and the address records (id, name) as two tables."""
    lines = _lines(lines, fmt)
    _check_folders(lines.sparkSession, [factories_out, addresses_out], overwrite, on_error, quarantine_path)
    recs, bad = records.mixed_records(lines, on_error, stored=True)
    _quarantine(bad, on_error, quarantine_path, overwrite)
    recs.where(F.col("side") == "left").select("name", "id").write.mode(_mode(overwrite)).parquet(factories_out)
    recs.where(F.col("side") == "right").select("id", "name").write.mode(_mode(overwrite)).parquet(addresses_out)


def dated_records_job(
    lines: Input, out: str, on_error: str = "fail", quarantine_path: str | None = None, overwrite: bool = False, fmt: str = "text"
) -> DataFrame:
    """Write (record_date, code, n_lines), each record of a date and a code once, as a Parquet table laid out by date.

    ``n_lines`` is the number of lines that state the record, however they are
    written. Returns the table.
    """
    lines = _lines(lines, fmt)
    _check_folders(lines.sparkSession, [out], overwrite, on_error, quarantine_path)
    table, bad = records.dated_table(lines, on_error, stored=True)
    _quarantine(bad, on_error, quarantine_path, overwrite)
    counts = table.groupBy("record_date", "code").agg(F.count(F.lit(1)).alias("n_lines"))
    # Few files for each date, unless a date has many records.
    counts.hint("rebalance", "record_date").write.mode(_mode(overwrite)).partitionBy("record_date").parquet(out)
    return lines.sparkSession.read.schema("record_date date, code string, n_lines long").parquet(out).select("record_date", "code", "n_lines")


def grandparent_job(
    lines: Input,
    out: str,
    on_error: str = "fail",
    quarantine_path: str | None = None,
    overwrite: bool = False,
    fmt: str = "text",
    rows_a_task: int = ROWS_A_TASK,
) -> DataFrame:
    """Write tab-separated (grandchild, grandparent) files, one header line per part file."""
    lines = _lines(lines, fmt)
    _check_folders(lines.sparkSession, [out], overwrite, on_error, quarantine_path)
    table, bad = records.edge_table(lines, on_error, stored=True)
    _quarantine(bad, on_error, quarantine_path, overwrite)
    pairs = saved(graph.grandparents(table.select("child", "parent"), rows_a_task), "pairs")
    write_tsv_with_header(pairs, out, ["grandchild", "grandparent"], overwrite)
    return pairs


def factory_address_job(
    lines: Input,
    out: str,
    on_error: str = "fail",
    quarantine_path: str | None = None,
    overwrite: bool = False,
    fmt: str = "text",
    rows_a_task: int = ROWS_A_TASK,
    compression: str = "none",
) -> DataFrame:
    """Write tab-separated (factoryname, addressname) files, one header line per part file.

    An id of many factories and addresses makes far more pairs than lines. They
    are stored only in these files, which ``compression`` (such as ``gzip``)
    makes much smaller; the pairs returned are joined anew from the parsed lines.
    """
    lines = _lines(lines, fmt)
    _check_folders(lines.sparkSession, [out], overwrite, on_error, quarantine_path)
    recs, bad = records.mixed_records(lines, on_error, stored=True)
    _quarantine(bad, on_error, quarantine_path, overwrite)
    pairs = joins.factory_address_pairs(recs, rows_a_task)
    write_tsv_with_header(pairs, out, ["factoryname", "addressname"], overwrite, compression)
    return pairs


def file_upload_job(spark: SparkSession, src: str, dest: str, overwrite: bool = False) -> DataFrame:
    """Land every file under ``src`` byte for byte into a Parquet table at ``dest``.

    The table holds (path, modified_at, content, digest), with the SHA-256 of the
    bytes that were read. The returned manifest (path, n_bytes, digest) is
    computed from the landed content, so it describes what was written. A missing source or any read or write error fails the
    job; an existing destination is an error unless ``overwrite`` is set.
    """
    from textmill.operators.files import manifest
    from textmill.sources.files import read_files

    read_files(spark, src).withColumn("digest", F.sha2("content", 256)).write.mode(_mode(overwrite)).parquet(dest)
    return manifest(spark.read.parquet(dest))


def large_file_upload_job(spark: SparkSession, src: str, dest: str, piece_bytes: int = 64 << 20, overwrite: bool = False) -> DataFrame:
    """Land one file of any size byte for byte as a Parquet table of pieces at ``dest``.

    The table holds (piece, start, content). The manifest returned, (piece,
    start, n_bytes, digest), is computed from it and so describes what was
    written; the pieces in order of their number are the file.
    """
    from textmill.sources.pieces import file_pieces

    _check_folders(spark, [dest], overwrite)
    file_pieces(spark, src, piece_bytes).write.mode(_mode(overwrite)).parquet(dest)
    landed = spark.read.parquet(dest)
    return landed.select("piece", "start", F.length("content").cast("long").alias("n_bytes"), F.sha2("content", 256).alias("digest"))


def landed_word_count_job(files: DataFrame, out: str, rejects_out: str, overwrite: bool = False) -> None:
    """Write (word, n) over the text of landed files, and (path, reason) of the files that are not text, as Parquet."""
    from textmill.operators.files import landed_word_count

    _check_folders(files.sparkSession, [out, rejects_out], overwrite)
    counts, rejects = landed_word_count(files)
    rejects.write.mode(_mode(overwrite)).parquet(rejects_out)
    counts.write.mode(_mode(overwrite)).parquet(out)


def pack_small_files_job(spark: SparkSession, src: str, out: str, max_bytes: int = 1 << 20) -> DataFrame:
    """Pack the files below ``src`` into containers of at most ``max_bytes`` in ``out/containers``.

    The index, (path, container, start, n_bytes) of every file, is written to
    ``out/index`` and returned. A file larger than ``max_bytes`` has a container
    of its own.
    """
    from textmill.sources.containers import pack_files

    _check_folders(spark, [out], False)
    pack_files(spark, src, f"{out}/containers", max_bytes).write.parquet(f"{out}/index")
    return spark.read.parquet(f"{out}/index")
