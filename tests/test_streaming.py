"""Streaming jobs on small folders built by the tests, run to the end, stopped and restarted."""

from __future__ import annotations

import os
from collections import Counter

from textmill.sources.files import list_files
from textmill.streaming import jobs
from textmill.streaming.landing import LandingStreamReader


def local(folder: str) -> str:
    return folder[len("file:"):] if folder.startswith("file:") else folder


def put(folder: str, rel: str, data: bytes, mtime: float) -> None:
    target = os.path.join(local(folder), rel.lstrip("/"))
    os.makedirs(os.path.dirname(target), exist_ok=True)
    with open(target, "wb") as f:
        f.write(data)
    os.utime(target, (mtime, mtime))


def test_file_ingest_takes_each_file_once_across_restarts(spark, scratch):
    src, dest, ckpt = scratch + "/src", scratch + "/dest", scratch + "/ckpt"
    t = 1_767_225_600.0
    put(src, "/b.txt", b"bee", t)
    put(src, "/.hidden", b"", t - 5)
    jobs.run_to_end(jobs.start_file_ingest(spark, src, dest, ckpt))
    # A file with the same time as the newest one already taken, and a smaller name.
    put(src, "/a.txt", b"ay", t)
    jobs.run_to_end(jobs.start_file_ingest(spark, src, dest, ckpt))
    # Made up for the test: a gzip name whose bytes are not a valid gzip stream.
    put(src, "/sub/c.txt.gz", b"\x1f\x8b not really", t + 10)
    jobs.run_to_end(jobs.start_file_ingest(spark, src, dest, ckpt))
    # A file that lands after newer ones but keeps an older modification time.
    put(src, "/old/d.txt", b"dee", t - 3600)
    put(src, "/old/.none", b"", t - 3600.000001)
    jobs.run_to_end(jobs.start_file_ingest(spark, src, dest, ckpt))
    jobs.run_to_end(jobs.start_file_ingest(spark, src, dest, ckpt))
    got = Counter((r["path"], bytes(r["content"])) for r in spark.read.parquet(dest).collect())
    assert got == Counter(
        {
            ("/b.txt", b"bee"): 1,
            ("/.hidden", b""): 1,
            ("/a.txt", b"ay"): 1,
            ("/sub/c.txt.gz", b"\x1f\x8b not really"): 1,
            ("/old/d.txt", b"dee"): 1,
            ("/old/.none", b""): 1,
        }
    )
    times = {r["path"]: r["us"] for r in spark.read.parquet(dest).selectExpr("path", "unix_micros(modified_at) us").collect()}
    assert times == {r["path"]: r["modified_us"] for r in list_files(spark, src).collect()}
    assert times["/old/.none"] % 1000


def test_landing_takes_up_a_batch_noted_before_a_crash(scratch):
    put(scratch, "/in/a", b"a", 1.0)
    options = {"path": scratch + "/in", "log": scratch + "/log"}
    assert LandingStreamReader(options).latestOffset() == {"batch": 1}
    # The query never recorded that offset; after its restart there is one more file.
    put(scratch, "/in/b", b"b", 0.5)
    reader = LandingStreamReader(options)
    assert reader.latestOffset() == {"batch": 2} == reader.latestOffset()
    parts = reader.partitions(reader.initialOffset(), {"batch": 2})
    assert [row[0] for part in parts for row in reader.read(part)] == ["/a", "/b"]


def test_stream_word_count_survives_restarts(spark, scratch):
    src, table, ckpt = scratch + "/src", scratch + "/table", scratch + "/ckpt"
    schema = "path string, line_no bigint, line string, arrived_at timestamp"
    batches = [[("/f", 1, "a b a", None)], [("/f", 2, "b\tc", None), ("/g", 1, None, None)], [("/g", 2, "a", None)]]
    for rows in batches:
        spark.createDataFrame(rows, schema).write.mode("append").parquet(src)
        jobs.run_to_end(jobs.start_word_count(spark, src, table, ckpt, state_partitions=2))
    assert sorted(tuple(r) for r in jobs.read_word_counts(spark, table).collect()) == [("a", 3), ("b", 2), ("c", 1)]


def test_stream_distinct_lines_emit_once(spark, scratch):
    src, out, ckpt = scratch + "/src", scratch + "/out", scratch + "/ckpt"
    schema = "path string, line_no bigint, line string, arrived_at timestamp"
    for rows in ([("/f", 1, "x", None), ("/f", 2, "x", None)], [("/g", 1, "x", None), ("/g", 2, "x ", None), ("/g", 3, None, None)]):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(src)
        jobs.run_to_end(jobs.start_distinct_lines(spark, src, out, ckpt, state_partitions=2))
    assert sorted(r["line"] for r in spark.read.parquet(out).collect()) == ["x", "x "]
