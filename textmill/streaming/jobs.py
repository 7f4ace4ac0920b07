"""Streaming jobs over line tables and landing folders.

Every job reads its input as a stream, keeps its progress (and any state) in
the checkpoint folder it is given, and writes to an exactly-once sink, so it
can be stopped and restarted any number of times without losing or repeating
input. Nothing expires: there is no watermark, because late rows must still
count. The ``start_*`` functions return the running queries; the ``read_*``
functions read what the sinks hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from textmill.functions.text import token
from textmill.operators import records
from textmill.operators.files import manifest
from textmill.operators.skew import HotKeys, salted_join
from textmill.plans.increments import read_word_totals, update_word_totals
from textmill.plans.versions import newest_version
from textmill.plans.workspace import qualified
from textmill.streaming import landing

LINE_SCHEMA = "path string, line_no bigint, line string, arrived_at timestamp"


def line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet line files appearing in ``source`` as a stream of lines."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def _start(spark: SparkSession, writer, trigger: dict | None, state_partitions: int | None) -> StreamingQuery:
    """Start a query; ``state_partitions`` sets its number of state partitions.

    Spark fixes that number from ``spark.sql.shuffle.partitions`` when the
    checkpoint is first created and keeps it on every restart, so it should
    match the expected state size rather than the batch jobs' setting.
    """
    if not state_partitions:
        return _trigger(writer, trigger).start()
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return _trigger(writer, trigger).start()
    finally:
        spark.conf.set(key, before)


# Word counts ----------------------------------------------------------------


def start_word_count(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Running word counts kept in the checkpoint's state store.

    Each micro-batch publishes the new counts of its words as a new version of
    ``table``, which rewrites only the buckets that hold them; a retried batch
    publishes the same counts again. The first batch of a new checkpoint starts
    the totals anew. :func:`read_word_counts` gives the current totals.
    """
    counts = (
        line_stream(spark, source)
        .select(token("line").alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        last = newest_version(spark, table) if batch_id else None
        update_word_totals(spark, table, batch, None, last, replace=True)

    writer = counts.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return _start(spark, writer, trigger, state_partitions)


def read_word_counts(spark: SparkSession, table: str) -> DataFrame:
    """(word, n): the totals after the last complete micro-batch."""
    if newest_version(spark, table) is None:
        return spark.createDataFrame([], "word string, n long")
    return read_word_totals(spark, table)


# Distinct lines ---------------------------------------------------------------


def start_distinct_lines(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append each distinct non-null line to ``output`` the first time it is seen.

    The seen lines live in the checkpoint's state store and never expire.
    """
    firsts = line_stream(spark, source).where(F.col("line").isNotNull()).select("line").dropDuplicates(["line"])
    writer = (
        firsts.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _start(spark, writer, trigger, state_partitions)


# Grandparents -----------------------------------------------------------------


def _quarantine_query(bad: DataFrame, output: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = (
        bad.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint).outputMode("append")
    )
    return _trigger(writer, trigger).start()


def start_grandparents(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str,
    checkpoint: str,
    trigger: dict | None = None,
    hot_names: HotKeys | None = None,
    salts: int = 1,
    state_partitions: int | None = None,
) -> list[StreamingQuery]:
    """Keep (grandchild, grandparent) pairs as edge lines arrive in any order.

    A stream-stream inner join of the edges with themselves on
    ``a.parent == b.child``: both sides stay in state with no expiry, so an
    edge matches partners that arrived days earlier or later, and each path is
    emitted once, when its second edge arrives. Malformed lines go to
    ``quarantine`` through a second query.

    Join state is partitioned by the middle name. Names known to be hot (for
    example ``graph.middle_hot_keys`` of past edges) can be passed as
    ``hot_names`` with ``salts`` > 1: their larger side is spread over
    ``salts`` state partitions and the other side copied to each, as in the
    batch join. The set must stay the same across restarts of one checkpoint.
    """
    good_a, bad = records.edge_table(line_stream(spark, source), "drop")
    good_b, _ = records.edge_table(line_stream(spark, source), "drop")
    a = good_a.select(F.col("child").alias("grandchild"), F.col("parent").alias("a_parent"))
    b = good_b.select(F.col("child").alias("b_child"), F.col("parent").alias("grandparent"))
    joined = salted_join(a, b, "a_parent", "b_child", hot_names or HotKeys(), salts)
    pairs = joined.select("grandchild", "grandparent")
    writer = (
        pairs.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", f"{checkpoint}/pairs")
        .outputMode("append")
    )
    return [
        _start(spark, writer, trigger, state_partitions),
        _quarantine_query(bad, quarantine, f"{checkpoint}/quarantine", trigger),
    ]


# Factory lines against a fixed address table ----------------------------------


def start_factory_address(
    spark: SparkSession,
    source: str,
    addresses: DataFrame,
    output: str,
    quarantine: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Pair streamed factory lines with a fixed table of address lines.

    ``addresses`` is a batch frame of raw address lines; address-shaped
    non-header lines are parsed once per micro-batch into (id, name). Factory
    lines that are not factory-shaped, or also fit the address shape, go to
    ``quarantine``.
    """
    factories, bad = records.factory_stream_records(line_stream(spark, source))
    table = records.address_records(addresses).select(F.col("id").alias("a_id"), F.col("name").alias("right_name"))
    pairs = factories.join(table, F.col("id") == F.col("a_id"), "inner").select(
        F.col("name").alias("left_name"), "right_name"
    )
    writer = (
        pairs.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", f"{checkpoint}/pairs")
        .outputMode("append")
    )
    return [_trigger(writer, trigger).start(), _quarantine_query(bad, quarantine, f"{checkpoint}/quarantine", trigger)]


# Landing files ------------------------------------------------------------------


def start_file_ingest(
    spark: SparkSession, source: str, dest: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Land files appearing in ``source`` byte for byte into a Parquet table at ``dest``.

    Every file is taken once, hidden names and empty files included, whatever
    its modification time and order of arrival; the checkpoint keeps the paths
    taken. See :mod:`textmill.streaming.landing`.
    """
    landing.register(spark)
    files = spark.readStream.format(landing.SOURCE_NAME).option("log", qualified(spark, f"{checkpoint}/taken-files")).load(qualified(spark, source))
    writer = (
        files.writeStream.format("parquet")
        .option("path", dest)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(writer, trigger).start()


def read_landed_manifest(spark: SparkSession, dest: str) -> DataFrame:
    """(path, n_bytes, digest) of every file landed in ``dest``."""
    return manifest(spark.read.parquet(dest))


def run_to_end(queries: StreamingQuery | list[StreamingQuery]) -> None:
    """Wait for queries started with the ``availableNow`` trigger to finish."""
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception():
            raise q.exception()
