"""Archives and their index, written and read back."""

import base64
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from textmill.llm import web_archive
from textmill.plans.workspace import fresh_dir, qualified


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(i, f"http://h{i % 7}.example.com/p/{i % 30}?q={i % 2}#x", f"<p>page {i % 50}</p>\r\n\r\nend") for i in range(200)]
    rows += [(200, None, None), (201, "not a url\n", ""), (None, "http://[bad", "<p>page 1</p>\r\n\r\nend"), (203, "http://ünï.example/ä", "é" * 5000), (5, rows[5][1], rows[5][2])]
    return spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)


def test_every_page_comes_back_with_its_digest_and_first_copy(pages):
    rows = web_archive.archive_and_read(pages, "2026-01-01T00:00:00Z").collect()
    source = pages.collect()
    first = {}
    for r in source:
        if r["page_id"] is not None:
            first[r["html"] or ""] = min(first.get(r["html"] or "", r["page_id"]), r["page_id"])

    def expected(r):
        data = (r["html"] or "").encode()
        refers = None if r["page_id"] == first[r["html"] or ""] else first[r["html"] or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        return (r["page_id"], len(data), digest, "response" if refers is None else "revisit", refers, data if refers is None else None)

    got = [(r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"], r["payload"] and bytes(r["payload"]) or (b"" if r["record_type"] == "response" else None)) for r in rows]
    assert sorted(got, key=str) == sorted(map(expected, source), key=str)


def test_lookup_of_single_keys_over_many_blocks(spark, pages):
    folder = qualified(spark, fresh_dir(spark, "test-archive"))
    captures = web_archive.write_archives(pages, folder, "2026-01-01T00:00:00Z")
    files = web_archive.write_index(captures, folder)
    keys = spark.createDataFrame([("com,example,h3)/p/3?q=1",), ("com,example,h3)/none",), (None,)], "key string")
    found = web_archive.find_captures(files, folder, keys)
    wanted = captures.where(F.col("key").isin("com,example,h3)/p/3?q=1", ""))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, wanted.collect()), key=str)
    assert wanted.count() >= 2


def test_small_payloads_are_never_revisits_and_archives_are_plain_gzip(spark, pages):
    folder = qualified(spark, fresh_dir(spark, "test-archive"))
    captures = web_archive.write_archives(pages.where("page_id < 100"), folder, "2026-01-01T00:00:00Z", least_revisit=1000)
    assert {r["record_type"] for r in web_archive.read_records(captures, folder).collect()} == {"response"}
    with gzip.open(f"{folder.removeprefix('file:')}/{captures.first()['file']}") as f:
        assert f.read().startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")


def test_empty_table(pages):
    assert web_archive.archive_and_read(pages.limit(0), "2026-01-01T00:00:00Z").count() == 0
