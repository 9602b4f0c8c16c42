"""Archives written and read back; merging against sorting."""

import datetime as dt
import gzip
import hashlib
import io
import random

import pytest

from lakesync.llm.captures import capture_history, merge_runs, open_archive, read_records, write_archives


def test_merge_equals_sorting():
    rng = random.Random(3)
    for count in range(9):
        runs = [sorted((rng.randrange(20), i, j) for j in range(rng.randrange(6))) for i in range(count)]
        assert list(merge_runs(runs)) == sorted(r for run in runs for r in run)


def test_round_trip_and_order(spark, tmp_path):
    day = dt.datetime(2025, 1, 1)
    body = "é<p>\r\n\r\nWARC/1.1\r\n" * 100
    rows = [(i, f"http://www.b.org/{i % 3}", day + dt.timedelta(hours=-i), body, "x") for i in range(50)]
    rows += [(100, None, day, None, "x"), (101, "http://a.org/\r\n", day, "short", "x"), (102, "http://a.org/", day, "short", "x")]
    table = spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, payload string, digest string")
    folder = str(tmp_path / "archives")
    write_archives(table.repartition(4), folder)
    stored = [r for f in spark.read.format("binaryFile").load(folder).collect() for r in read_records(open_archive(bytes(f.content)))]
    assert sorted(c.decode() for _, _, c in stored if c) == sorted([body, "short", "short"])
    found = capture_history(spark, folder).collect()
    assert [(r.url_key, r.captured_at, r.record_id) for r in found] == sorted((r.url_key, r.captured_at, r.record_id) for r in found)
    assert {r.record_id: (r.record_type, r.refers_to) for r in found} == {
        i: ("revisit", 49) if i < 49 else ("response", None) for i in [*range(50), 100, 101, 102]
    }
    write_archives(table.limit(0), str(tmp_path / "none"))
    assert capture_history(spark, str(tmp_path / "none")).count() == 0


def test_captures_without_id_and_damaged_payloads(spark, tmp_path):
    day, big = dt.datetime(2025, 1, 1), 2**60 + 1
    rows = [(i, "http://a.org/", day, text) for i, text in ((None, "first"), (None, "other"), (5, "third"), (big, "x" * 2000), (7, "x" * 2000))]
    table = spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, payload string")
    write_archives(table.coalesce(1), str(tmp_path / "archives"))
    found = capture_history(spark, str(tmp_path / "archives")).collect()
    assert [r.record_id for r in found] == [None, None, 5, 7, big]
    assert [r.refers_to for r in found] == [None, None, None, big, None]
    # Damaged on purpose: one stored payload differs from its headers.
    (tmp_path / "damaged").mkdir()
    for file in (tmp_path / "archives").glob("part-*"):
        (tmp_path / "damaged" / file.name).write_bytes(gzip.decompress(file.read_bytes()).replace(b"third", b"thyrd"))
    digests = {r.record_id: r.payload_digest for r in capture_history(spark, str(tmp_path / "damaged")).collect()}
    assert digests[5] == hashlib.sha1(b"thyrd").hexdigest() and digests[7] == digests[big] == hashlib.sha1(b"x" * 2000).hexdigest()


def test_cut_archives_are_refused():
    record = b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nab\r\nc\r\n\r\n"
    whole = record * 2
    # One gzip member for each record, as crawlers write them.
    packed = gzip.compress(record) * 2
    assert list(read_records(open_archive(packed))) == list(read_records(open_archive(whole)))
    assert [(at, content) for at, _, content in read_records(io.BytesIO(whole))] == [(0, b"ab\r\nc"), (len(record), b"ab\r\nc")]
    for length in (len(whole) - 6, len(record) + 20):
        with pytest.raises(ValueError):
            list(read_records(io.BytesIO(whole[:length])))
