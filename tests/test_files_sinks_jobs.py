"""File landing, text scanning, text sinks and the path-to-path jobs."""

from __future__ import annotations

import gzip
import hashlib
import os
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from textmill.operators import files as file_ops
from textmill.operators import sketches
from textmill.plans import jobs
from textmill.sources.files import list_files, read_files, text_scan

LINE_SCHEMA = "path string, line_no bigint, line string, arrived_at timestamp"


def lines(spark, *values):
    return spark.createDataFrame([("/f.txt", i + 1, v, None) for i, v in enumerate(values)], LINE_SCHEMA)


def local(folder: str) -> str:
    return folder[len("file:"):] if folder.startswith("file:") else folder


def make_files(folder: str, files: dict[str, bytes]) -> None:
    for rel, data in files.items():
        target = os.path.join(local(folder), rel.lstrip("/"))
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as f:
            f.write(data)


# Files made up for the tests: line-end variants, hidden names, an empty file, gzip, random bytes and a
# deliberately broken gzip file.
SAMPLE_FILES = {
    "/plain.txt": b"one two\nthree",
    "/crlf.txt": b"\xef\xbb\xbfa\r\nb\r\n\r\nc\r\n",
    "/cr.txt": b"x\ry\r",
    "/.hidden.txt": b"h1\nh2\n",
    "/_under.txt": b"u\n",
    "/empty.txt": b"",
    "/sub/deep.txt.gz": gzip.compress(b"z1\nz2"),
    "/bin.bin": b"\xff\xfe\x00\x81 raw",
    "/broken.txt.gz": b"not gzip at all",
}


def test_read_files_lands_every_file_byte_for_byte(spark, scratch):
    make_files(scratch, SAMPLE_FILES)
    got = {r["path"]: bytes(r["content"]) for r in read_files(spark, scratch).collect()}
    assert got == SAMPLE_FILES


def test_landed_times_are_exact(spark, scratch):
    make_files(scratch, {"/a": b"1", "/sub/b": b""})
    for rel, ns in (("/a", 1_767_225_600_123_456_000), ("/sub/b", 1_000)):
        os.utime(local(scratch) + rel, ns=(ns, ns))
    got = read_files(spark, scratch).selectExpr("path", "unix_micros(modified_at) us").collect()
    assert {r["path"]: r["us"] for r in got} == {"/a": 1_767_225_600_123_456, "/sub/b": 1}


def test_a_deep_tree_below_one_folder_is_listed_by_several_tasks(spark, scratch):
    files = {f"/top/{i}/{j}/{k}.txt": b"x" * k for i in range(4) for j in range(3) for k in range(3)}
    make_files(scratch, files)
    for entries, several in ((5, True), (10_000, False)):
        listing = list_files(spark, scratch, entries)
        assert {r["path"]: r["n_bytes"] for r in listing.collect()} == {p: len(d) for p, d in files.items()}
        assert (listing.select(F.spark_partition_id()).distinct().count() > 2) == several


def test_file_upload_manifest_and_refusal(spark, scratch):
    src, dest = scratch + "/src", scratch + "/dest"
    make_files(src, SAMPLE_FILES)
    got = {r["path"]: (r["n_bytes"], r["digest"]) for r in jobs.file_upload_job(spark, src, dest).collect()}
    assert got == {p: (len(d), hashlib.sha256(d).hexdigest()) for p, d in SAMPLE_FILES.items()}
    with pytest.raises(AnalysisException):
        jobs.file_upload_job(spark, src, dest)
    assert jobs.file_upload_job(spark, src, dest, overwrite=True).count() == len(SAMPLE_FILES)


def test_file_upload_fails_on_missing_source(spark, scratch):
    with pytest.raises(Exception, match="(?i)file|exist"):
        jobs.file_upload_job(spark, scratch + "/missing", scratch + "/dest")


def test_text_scan_line_rules(spark, scratch):
    make_files(scratch, {k: v for k, v in SAMPLE_FILES.items() if k not in ("/bin.bin", "/broken.txt.gz")})
    got = Counter(tuple(r) for r in text_scan(spark, scratch).collect())
    assert got == Counter(
        [
            ("/plain.txt", "one two"), ("/plain.txt", "three"),
            ("/crlf.txt", "a"), ("/crlf.txt", "b"), ("/crlf.txt", ""), ("/crlf.txt", "c"),
            ("/cr.txt", "x"), ("/cr.txt", "y"),
            ("/.hidden.txt", "h1"), ("/.hidden.txt", "h2"),
            ("/_under.txt", "u"),
            ("/sub/deep.txt.gz", "z1"), ("/sub/deep.txt.gz", "z2"),
        ]
    )


def test_landed_word_count_rejects_binary_and_broken_gzip(spark):
    rows = [(p, None, d) for p, d in SAMPLE_FILES.items()]
    df = spark.createDataFrame(rows, "path string, modified_at timestamp, content binary")
    counts, rejects = file_ops.landed_word_count(df)
    assert {r["path"] for r in rejects.collect()} == {"/bin.bin", "/broken.txt.gz"}
    got = {r["word"]: r["n"] for r in counts.collect()}
    assert got["a"] == 1 and got["z1"] == 1 and got["h1"] == 1 and "\ufeffa" not in got


def test_duplicate_file_groups(spark):
    rows = [("/b", b"same"), ("/a", b"same"), ("/c", b"other"), ("/e1", b""), ("/e2", b"")]
    df = spark.createDataFrame([(p, None, d) for p, d in rows], "path string, modified_at timestamp, content binary")
    got = {r["digest"]: (r["n_bytes"], r["n_files"], tuple(r["paths"])) for r in file_ops.duplicate_file_groups(df).collect()}
    assert got == {
        hashlib.sha256(b"same").hexdigest(): (4, 2, ("/a", "/b")),
        hashlib.sha256(b"").hexdigest(): (0, 2, ("/e1", "/e2")),
    }


def test_word_count_job_writes_sorted_text(spark, scratch):
    jobs.word_count_job(lines(spark, "b a B", "é a", None, ""), scratch)
    text = [r[0] for r in spark.read.option("lineSep", "\n").text(scratch).collect()]
    assert text == ["B\t1", "a\t2", "b\t1", "é\t1"]


def test_dedup_job_keeps_exact_lines_in_byte_order(spark, scratch):
    jobs.dedup_lines_job(lines(spark, "x", "x ", "X", "x", "", "", "x\r", None), scratch)
    text = [r[0] for r in spark.read.option("lineSep", "\n").text(scratch).collect()]
    assert text == ["", "X", "x", "x\r", "x "]


def test_numbered_sort_job_fail_mode_writes_nothing(spark, scratch):
    with pytest.raises(Exception, match="1.5"):
        jobs.numbered_sort_job(lines(spark, "3", "1.5"), scratch, on_error="fail")
    assert not os.path.exists(local(scratch))


def test_numbered_sort_job_quarantines(spark, scratch):
    jobs.numbered_sort_job(lines(spark, "3", "x", "-1", "3"), scratch + "/out", "drop", scratch + "/bad")
    text = [r[0] for r in spark.read.text(scratch + "/out").collect()]
    assert text == ["1\t-1", "2\t3", "3\t3"]
    assert [r["line"] for r in spark.read.parquet(scratch + "/bad").collect()] == ["x"]


def test_grandparent_job_header_in_each_part_file(spark, scratch):
    df = lines(spark, "child parent", "a b", "b c", "c d", "b e").repartition(3)
    jobs.grandparent_job(df, scratch, rows_a_task=1)
    parts = [p for p in os.listdir(local(scratch)) if p.startswith("part-")]
    for p in parts:
        with open(os.path.join(local(scratch), p), encoding="utf-8") as f:
            body = f.read().splitlines()
        if body:
            assert body[0] == "grandchild\tgrandparent"
            assert "grandchild\tgrandparent" not in body[1:]
    back = spark.read.option("sep", "\t").option("header", True).csv(scratch)
    assert Counter(tuple(r) for r in back.collect()) == Counter([("a", "c"), ("a", "e"), ("b", "d")])


def test_factory_address_job(spark, scratch):
    df = lines(spark, "factoryname addressed", "Beijing Red Star 1", "Beijing Rising 2", "addressID addressname", "1 Beijing", "2 Guangzhou")
    jobs.factory_address_job(df, scratch)
    back = spark.read.option("sep", "\t").option("header", True).csv(scratch)
    assert back.columns == ["factoryname", "addressname"]
    assert Counter(tuple(r) for r in back.collect()) == Counter(
        [("Beijing Red Star", "Beijing"), ("Beijing Rising", "Guangzhou")]
    )


def test_factory_address_pairs_are_stored_once_and_small(spark, scratch):
    from textmill.plans.workspace import shared_dir

    stored = lambda: {n for n in os.listdir(local(shared_dir(spark)) + "/textmill") if n.startswith("pairs-")}
    os.makedirs(local(shared_dir(spark)) + "/textmill", exist_ok=True)
    before = stored()
    df = lines(spark, *(f"Factory {i % 5} 1" for i in range(200)), *(f"1 Address {i % 3}" for i in range(100)))
    pairs = jobs.factory_address_job(df, scratch, compression="gzip")
    back = spark.read.option("sep", "\t").option("header", True).csv(scratch)
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, pairs.collect()))
    assert back.count() == 20_000
    assert stored() == before
    assert sum(f.stat().st_size for f in os.scandir(local(scratch))) < 20_000


def test_range_sharded_sort_job_folders(spark, scratch):
    jobs.range_sharded_sort_job(lines(spark, "-5", "70000", "8153", "8152", "x"), scratch)
    got = {}
    for b in sorted(os.listdir(local(scratch))):
        if b.startswith("bucket="):
            got[b] = [r[0] for r in spark.read.text(os.path.join(scratch, b)).collect()]
    assert got == {"bucket=0": ["1\t-5", "2\t8152"], "bucket=1": ["3\t8153"], "bucket=7": ["4\t70000"]}


def test_heavy_hitters_among_more_words_than_are_tracked(spark):
    rare = spark.range(150_000).selectExpr("concat('rare', id, ' rare', id + 7, ' often', if(id % 50 = 0, '', cast(id as string))) as line")
    got = {r["word"]: r["n_est"] for r in sketches.heavy_hitters(rare, phi=0.005, eps=0.001).collect()}
    assert set(got) == {"often"}
    assert abs(got["often"] - 3_000) <= 450
    assert sketches.heavy_hitters(rare.limit(0)).count() == 0


def test_heavy_hitters_bounds(spark):
    # Invented text: one very common word, a few common ones and a long tail.
    words = ["the"] * 3000 + ["of"] * 400 + ["and"] * 50 + [f"w{i}" for i in range(20000)]
    text = [" ".join(words[i:i + 20]) for i in range(0, len(words), 20)]
    df = spark.createDataFrame([(t,) for t in text], "line string").repartition(4)
    total = len(words)
    got = {r["word"]: r["n_est"] for r in sketches.heavy_hitters(df, phi=0.01, eps=0.001).collect()}
    exact = Counter(words)
    for w, n in exact.items():
        if n >= 0.01 * total:
            assert w in got
        if n < 0.009 * total:
            assert w not in got
    for w, est in got.items():
        assert exact[w] - 0.001 * total <= est <= exact[w] + 0.001 * total


def test_approx_distinct_and_quantiles_bounds(spark):
    df = spark.createDataFrame([(f"t{i} t{i % 7}",) for i in range(5000)], "line string")
    n = sketches.approx_distinct_tokens(df).first()["n_words"]
    assert 0.97 * 5000 <= n <= 1.03 * 5000
    vals = list(range(-2000, 8000)) + [1024] * 500
    qs = sketches.value_quantiles(spark.createDataFrame([(v,) for v in vals], "value int")).orderBy("q").collect()
    assert len(qs) == 99 and qs[6]["q"] == 0.07
    ordered = sorted(vals)
    for r in qs:
        at_most = sum(1 for v in ordered if v <= r["value"])
        at_least = sum(1 for v in ordered if v >= r["value"])
        assert at_most >= (r["q"] - 0.001) * len(vals)
        assert at_least >= (1 - r["q"] - 0.001) * len(vals)
    assert [r["value"] for r in qs] == sorted(r["value"] for r in qs)


def test_union_all_keeps_duplicates(spark):
    from textmill.operators.lines import union_all, union_distinct

    a = lines(spark, "x", "x", None)
    b = lines(spark, "x")
    assert union_all(a, b).count() == 4
    assert union_distinct(a.select("line"), b.select("line")).count() == 2
    assert union_all(a, b).where(F.col("line").isNull()).count() == 1


@pytest.mark.parametrize("rows_a_task", [1, 5_000_000])
def test_latest_delivery_lines(spark, rows_a_task):
    from datetime import datetime, timezone

    from textmill.operators.deliveries import latest_delivery_lines, redelivered_files

    t1 = datetime(2026, 1, 2, tzinfo=timezone.utc)
    t2 = datetime(2026, 1, 9, tzinfo=timezone.utc)
    rows = [("/hot", i, f"h{i}", t1) for i in range(1, 40)] + [("/hot", i, f"H{i}", t2) for i in range(1, 30)]
    rows += [("/a", 1, "a", t1), ("/a", 1, "a", t1), ("/a", 2, None, t1)]
    df = spark.createDataFrame(rows, LINE_SCHEMA)
    got = Counter(tuple(r) for r in latest_delivery_lines(df, rows_a_task=rows_a_task).collect())
    want = Counter([("/hot", i, f"H{i}") for i in range(1, 30)] + [("/a", 1, "a"), ("/a", 2, None)])
    assert got == want
    assert [(r["path"], r["n_deliveries"]) for r in redelivered_files(df).collect()] == [("/hot", 2)]


def test_text_scan_reads_each_edge_name_once(spark, scratch):
    files = {
        "/_metadata.txt": b"m\n",
        "/_metadata": b"mm\n",
        "/_common_metadata_x.txt": b"c\n",
        "/_k=v/in.txt": b"kv\n",
        "/_x=1.txt": b"x1\n",
        "/_skip/in.txt": b"s\n",
        "/.dot/in.txt": b"d\n",
        "/part.txt._COPYING_": b"p\n",
        "/a b+c.txt": b"sp\n",
    }
    make_files(scratch, files)
    got = Counter(tuple(r) for r in text_scan(spark, scratch).collect())
    assert got == Counter({(p, d.decode().strip()): 1 for p, d in files.items()})


def test_a_small_batch_rewrites_only_its_buckets_of_the_totals(spark, scratch):
    from textmill.plans import increments

    table = scratch + "/totals"
    places = lambda: {r["bucket"]: r["folder"] for r in increments.newest_version(spark, table).where("folder is not null").collect()}
    many = [f"w{i}" for i in range(300)]
    increments.merge_word_counts(spark, table, lines(spark, " ".join(many)), "1", buckets=16)
    before = places()
    totals = increments.merge_word_counts(spark, table, lines(spark, "w7 w7 w7"), "2")
    after = places()
    assert len(before) == len(after) == 16
    assert sum(before[b] != after[b] for b in before) == 1
    assert {r["word"]: r["n"] for r in totals.collect()} == dict.fromkeys(many, 1) | {"w7": 4}
    assert increments.merge_word_counts(spark, table, lines(spark, None, ""), "3").count() == 300


def test_incremental_tables_retry_safely(spark, scratch):
    from textmill.operators.words import merge_counts
    from textmill.plans import increments

    first = lines(spark, "a b", "a")
    second = lines(spark, "b c", None)
    table = scratch + "/totals"
    increments.merge_word_counts(spark, table, first, "1")
    increments.merge_word_counts(spark, table, second, "2")
    again = increments.merge_word_counts(spark, table, second, "2")
    assert sorted(tuple(r) for r in again.collect()) == [("a", 2), ("b", 2), ("c", 1)]
    # A version that a failed attempt left without its marker is neither read nor written over.
    spark.createDataFrame([(0, 1, "totals/none", None)], increments.VERSION_SCHEMA).write.parquet(f"{table}/version=3")
    os.remove(f"{local(table)}/version=3/_SUCCESS")
    third = increments.merge_word_counts(spark, table, first, "3")
    assert sorted(tuple(r) for r in third.collect()) == [("a", 4), ("b", 3), ("c", 1)]
    merged = merge_counts(*(spark.createDataFrame(rows, "word string, n bigint") for rows in ([("a", 1)], [("a", 2), ("b", 1)])))
    assert {r["word"]: r["n"] for r in merged.collect()} == {"a": 3, "b": 1}

    seen = scratch + "/distinct"
    assert {r["line"] for r in increments.append_distinct_lines(spark, seen, first, "1").collect()} == {"a b", "a"}
    assert {r["line"] for r in increments.append_distinct_lines(spark, seen, second, "2").collect()} == {"b c"}
    assert increments.append_distinct_lines(spark, seen, second, "2").count() == 0
    assert sorted(r["line"] for r in increments.read_distinct_lines(spark, seen).collect()) == ["a", "a b", "b c"]


def test_folders_with_only_skipped_names(spark, scratch):
    make_files(scratch, {"/.only.txt": b"o1\no2", "/_also/x.txt": b"x\n"})
    got = Counter(tuple(r) for r in text_scan(spark, scratch).collect())
    assert got == Counter({("/.only.txt", "o1"): 1, ("/.only.txt", "o2"): 1, ("/_also/x.txt", "x"): 1})
    assert {r["path"] for r in read_files(spark, scratch).collect()} == {"/.only.txt", "/_also/x.txt"}


def test_read_input_formats(spark, scratch):
    make_files(scratch + "/txt", {"/a.txt": b"one two\n", "/_SUCCESS": b""})
    text = jobs.read_input(spark, [scratch + "/txt"], "text")
    assert sorted(r["line"] for r in text.collect()) == ["one two"]
    lines(spark, "x y").write.parquet(scratch + "/pq")
    assert [r["line"] for r in jobs.read_input(spark, [scratch + "/pq"], "parquet").collect()] == ["x y"]
    with pytest.raises(ValueError):
        jobs.read_input(spark, [scratch], "csv")


def test_dropping_malformed_lines_needs_a_quarantine(spark, scratch):
    with pytest.raises(ValueError, match="quarantine_path"):
        jobs.edge_table_job(lines(spark, "a b", "solo"), scratch, "drop")
    with pytest.raises(Exception, match="solo"):
        jobs.edge_table_job(lines(spark, "a b", "solo"), scratch)
    assert not os.path.exists(local(scratch))


def test_existing_output_is_refused_before_the_quarantine_is_written(spark, scratch):
    os.makedirs(local(scratch + "/out"))
    with pytest.raises(FileExistsError):
        jobs.grandparent_job(lines(spark, "a b", "solo"), scratch + "/out", "drop", scratch + "/bad")
    assert not os.path.exists(local(scratch + "/bad"))


def test_jobs_return_marks_and_carriage_returns_unchanged(spark, scratch):
    marked = [f"\ufeff{i}" for i in range(50)] + ["x\r"]
    out = jobs.dedup_lines_job(lines(spark, *marked).repartition(4), scratch + "/a")
    assert sorted(r["line"] for r in out.collect()) == sorted(marked)
    pairs = jobs.grandparent_job(lines(spark, "a\rx b", "b c\ry"), scratch + "/b")
    assert [tuple(r) for r in pairs.collect()] == [("a\rx", "c\ry")]


def test_retried_append_with_a_number_like_id_keeps_its_lines(spark, scratch):
    from textmill.plans import increments

    increments.append_distinct_lines(spark, scratch, lines(spark, "a", "b"), "001")
    os.rename(local(scratch + "/batch_id=001/_SUCCESS"), local(scratch + "-marker"))
    increments.append_distinct_lines(spark, scratch, lines(spark, "a", "b"), "001")
    assert sorted(r["line"] for r in increments.read_distinct_lines(spark, scratch).collect()) == ["a", "b"]


def test_merged_folders_mark_where_each_line_comes_from(spark, scratch):
    lines(spark, "a", "b", "b", None).write.parquet(scratch + "/one")
    lines(spark, "b", "c").write.parquet(scratch + "/two")
    merged = jobs.merge_folders_job(spark, [scratch + "/one"], [scratch + "/two"], scratch + "/out", "parquet")
    assert sorted(map(tuple, merged.collect())) == [("a", True, False), ("b", True, True), ("c", False, True)]
    assert [r[0] for r in spark.read.text(scratch + "/out").collect()] == ["a", "b", "c"]


@pytest.mark.parametrize("on_error", ["drop", "fail"])
def test_parsing_jobs_read_their_input_once(spark, scratch, on_error):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    good = lines(spark, "child parent", "a b", "b c", "c d")
    for number, (job, table) in enumerate(
        [
            (jobs.edge_table_job, good),
            (jobs.grandparent_job, good),
            (jobs.family_groups_job, good),
            (jobs.integer_table_job, lines(spark, "1", "2", "+3", "-4")),
            (jobs.factory_address_job, lines(spark, "factoryname addressed", "F 1", "1 A", "G 1")),
        ]
    ):
        before = read.value
        watched = table.mapInArrow(counted, table.schema)
        job(watched, f"{scratch}/{number}", on_error=on_error, quarantine_path=f"{scratch}/bad-{number}" if on_error == "drop" else None)
        assert read.value - before == 4


def test_jobs_take_several_folders_of_text(spark, scratch):
    for name, rows in (("a", ["b a", "x"]), ("b", ["a", "x"])):
        spark.createDataFrame([(r,) for r in rows], "value string").coalesce(1).write.text(f"{scratch}/{name}")
    folders = [f"{scratch}/a", f"{scratch}/b"]
    assert {tuple(r) for r in jobs.word_count_job(folders, f"{scratch}/counts").collect()} == {("a", 2), ("b", 1), ("x", 2)}
    assert {r["line"] for r in jobs.dedup_lines_job(folders, f"{scratch}/lines").collect()} == {"b a", "x", "a"}
    jobs.edge_table_job(folders[0], f"{scratch}/edges", "drop", f"{scratch}/bad")
    assert [(r["child"], r["parent"]) for r in spark.read.parquet(f"{scratch}/edges").collect()] == [("b", "a")]
    assert [r["line"] for r in spark.read.parquet(f"{scratch}/bad").collect()] == ["x"]


def test_a_file_lands_in_pieces(spark, scratch):
    os.makedirs(local(scratch))
    data = os.urandom(100_000) + b"\r\n\x00" * 7
    for name, content in (("some", data), ("even", data[:40_960]), ("none", b"")):
        with open(f"{local(scratch)}/{name}", "wb") as f:
            f.write(content)
        manifest = jobs.large_file_upload_job(spark, f"{scratch}/{name}", f"{scratch}/landed-{name}", 4096).orderBy("piece")
        pieces = [content[i : i + 4096] for i in range(0, len(content), 4096)]
        assert [tuple(r) for r in manifest.collect()] == [(i, i * 4096, len(p), hashlib.sha256(p).hexdigest()) for i, p in enumerate(pieces)]
        landed = spark.read.parquet(f"{scratch}/landed-{name}").orderBy("piece").collect()
        assert b"".join(r["content"] for r in landed) == content
    with pytest.raises(FileExistsError):
        jobs.large_file_upload_job(spark, f"{scratch}/some", f"{scratch}/landed-some")
    with pytest.raises(FileNotFoundError):
        jobs.large_file_upload_job(spark, f"{scratch}/missing", f"{scratch}/landed")


def test_dated_records_are_one_however_written(spark, scratch):
    same = ["2026-2-5 a", "2026-02-05  a ", "\ufeff 2026-2-5\ta\r", "2026-2-05 a\r \r"]
    bad = ["2026-2-30 a", "2026-2-5 a b", "0000-1-1 a", "2026-2-5", "26-2-5 a", "2026-2-5 a\n", "", None, "٢٠٢٦-2-5 a"]
    rows = jobs.dated_records_job(lines(spark, *same, "2026-2-5 A", "0001-1-1 x", *bad), f"{scratch}/out", "drop", f"{scratch}/bad")
    assert sorted((str(r["record_date"]), r["code"], r["n_lines"]) for r in rows.collect()) == [("0001-01-01", "x", 1), ("2026-02-05", "A", 1), ("2026-02-05", "a", 4)]
    assert {r["line"] for r in spark.read.parquet(f"{scratch}/bad").collect()} == set(bad)
    with pytest.raises(Exception, match="malformed line"):
        jobs.dated_records_job(lines(spark, *bad), f"{scratch}/other")
