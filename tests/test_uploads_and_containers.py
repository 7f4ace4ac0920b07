"""Packed files, uploads brought up to date, and related parents."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from textmill.operators.graph import related_parents
from textmill.plans import jobs, uploads
from textmill.plans.workspace import fresh_dir
from textmill.sources.files import list_files, read_files


def write_files(folder: str, files: dict[str, bytes]) -> None:
    for path, data in files.items():
        target = folder.removeprefix("file:") + path
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as f:
            f.write(data)


def test_packed_files_are_found_again(spark, scratch):
    files = {f"/d{i % 3}/f{i}": bytes([i]) * (i * 7 % 50) for i in range(60)} | {"/big": b"b" * 250, "/.half": b"h" * 50, "/empty": b""}
    write_files(scratch, files)
    out = fresh_dir(spark, "packed")
    index = jobs.pack_small_files_job(spark, scratch, out, max_bytes=100).collect()
    held = {}
    for name in {r["container"] for r in index}:
        with open(f"{out.removeprefix('file:')}/containers/{name}", "rb") as f:
            held[name] = f.read()
    assert {r["path"]: held[r["container"]][r["start"] : r["start"] + r["n_bytes"]] for r in index} == files
    assert sum(map(len, held.values())) == sum(map(len, files.values()))
    assert all(len(data) <= 100 or data == files["/big"] for data in held.values())
    assert len(held) <= 2 * sum(map(len, files.values())) / 100 + 1
    with pytest.raises(FileExistsError):
        jobs.pack_small_files_job(spark, scratch, out)


def test_sync_lands_changes_and_removes_what_is_gone(spark, scratch):
    earlier, dest = fresh_dir(spark, "earlier"), fresh_dir(spark, "upload")
    write_files(earlier, {"/same": b"1", "/changed": b"old", "/gone": b"x", "/sub/_hidden": b""})
    jobs.file_upload_job(spark, earlier, dest)
    files = {"/same": b"1", "/changed": b"new", "/added": b"", "/sub/_hidden": b""}
    write_files(scratch, files)
    actions = {r["path"]: r["action"] for r in uploads.sync_folder_job(spark, scratch, dest).collect()}
    assert actions == {"/same": "unchanged", "/changed": "changed", "/gone": "removed", "/added": "new", "/sub/_hidden": "unchanged"}
    assert {r["path"]: bytes(r["content"]) for r in uploads.uploaded_files(spark, dest).collect()} == files
    again = uploads.sync_folder_job(spark, scratch, dest).collect()
    assert {r["path"]: r["action"] for r in again} == dict.fromkeys(files, "unchanged")
    # A file that comes back after its removal is new.
    write_files(scratch, {"/gone": b"x"})
    assert {r["path"] for r in uploads.sync_folder_job(spark, scratch, dest).where("action = 'new'").collect()} == {"/gone"}
    with pytest.raises(FileNotFoundError):
        uploads.sync_folder_job(spark, scratch + "-missing", dest)


def test_sync_compares_with_stored_digests(spark, scratch):
    files = {"/a": b"1", "/b": b"2"}
    write_files(scratch, files)
    dest = fresh_dir(spark, "upload")
    # A digest that does not fit its content, made up for the test, shows what is compared; a row without one is hashed.
    landed = read_files(spark, scratch).withColumn("digest", F.when(F.col("path") == "/a", F.lit("other")))
    landed.write.parquet(dest)
    assert {r["path"]: r["action"] for r in uploads.sync_folder_job(spark, scratch, dest).collect()} == {"/a": "changed", "/b": "unchanged"}
    assert {r["action"] for r in uploads.sync_folder_job(spark, scratch, dest).collect()} == {"unchanged"}
    assert {r["path"]: bytes(r["content"]) for r in uploads.uploaded_files(spark, dest).collect()} == files


def test_related_parents(spark):
    edges = [
        ("sibling child", "a"), ("sibling child", "b"), ("a", "top"), ("b", "top"), ("b", "top"),
        ("child of own grandparent", "a"), ("child of own grandparent", "top"),
        ("cousin child", "c"), ("cousin child", "d"), ("c", "a"), ("d", "b"),
        ("unrelated", "a"), ("unrelated", "stranger"), ("three", "a"), ("three", "b"), ("three", "top"),
        ("loop child", "x"), ("loop child", "y"), ("x", "y"), ("y", "x"),
    ]
    got = {tuple(r) for r in related_parents(spark.createDataFrame(edges, "child string, parent string")).collect()}
    assert got == {
        ("sibling child", "a", "b", 2),
        ("child of own grandparent", "a", "top", 1),
        ("cousin child", "c", "d", 4),
        ("loop child", "x", "y", 1),
    }


def test_landed_word_count_reports_files_that_are_not_text(spark, scratch):
    files = spark.createDataFrame([("/a.txt", b"x y x"), ("/b.bin", b"\xff\xfe"), ("/c.gz", b"no gzip")], "path string, content binary")
    jobs.landed_word_count_job(files, f"{scratch}/counts", f"{scratch}/rejects")
    assert {tuple(r) for r in spark.read.parquet(f"{scratch}/counts").collect()} == {("x", 2), ("y", 1)}
    assert {r["path"] for r in spark.read.parquet(f"{scratch}/rejects").collect()} == {"/b.bin", "/c.gz"}


def test_paths_without_a_scheme_lie_on_the_default_file_system(spark, scratch):
    write_files(scratch, {"/a b.txt": b"x", "/_hidden": b"y"})
    plain = scratch.removeprefix("file:")
    conf = spark._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    conf.set("fs.defaultFS", "missing://cluster")
    try:
        with pytest.raises(Exception, match="missing"):
            list_files(spark, plain)
    finally:
        conf.set("fs.defaultFS", before)
    assert {r["path"] for r in list_files(spark, plain).collect()} == {"/a b.txt", "/_hidden"}
