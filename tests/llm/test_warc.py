"""Archives: pages come back from the records written for them."""

import base64
import hashlib
import io
import random

import pytest
from pyspark.sql import functions as F

from tillroll.llm import warc

SCHEMA = "page_id long, url string, html string, record_type string"


def archived(spark, rows, path, only=None, **options):
    warc.write_archive(spark.createDataFrame(rows, SCHEMA), path, **options)
    return warc.read_archive(spark, path, only)


def test_pages_come_back_with_revisits_of_equal_payloads(spark, tmp_path):
    tricky = "WARC/1.1\r\nWARC-Type: response\r\n\r\n\r\n\r\né"  # made up: a page that looks like records
    rows = [(1, "http://a/", "same", "x"), (5, "http://b/\r\nWARC-Type: x", "same", "x"), (3, None, "same", "x")]
    rows += [(7, "u", None, "x"), (8, "u", "", "x"), (9, "u", tricky, "x"), (10, "u", "z" * 3_000_000, "x")]
    found = {r.record_id.split(":")[-1]: r for r in archived(spark, rows, f"{tmp_path}/a").collect()}
    refers = {"1": "5", "3": "5", "7": "8"}
    assert set(found) == {str(r[0]) for r in rows}
    for page, _, html, _ in rows:
        row, payload = found[str(page)], (html or "").encode()
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if str(page) in refers:
            assert (row.record_type, row.refers_to, row.payload) == ("revisit", f"urn:page:{refers[str(page)]}", None)
        else:
            assert (row.record_type, row.refers_to, bytes(row.payload)) == ("response", None, payload)


def test_small_payloads_are_never_revisits(spark, tmp_path):
    rows = [(1, "u", "ab", ""), (2, "u", "ab", ""), (3, "u", "abcd", ""), (4, "u", "abcd", "")]
    found = archived(spark, rows, f"{tmp_path}/a", least_bytes=3)
    assert {r.record_id[-1]: r.record_type for r in found.collect()} == {"1": "response", "2": "response", "3": "revisit", "4": "response"}


def test_repeated_rows_and_empty_tables(spark, tmp_path):
    twice = archived(spark, [(4, "u", "ab", "")] * 2 + [(None, "u", "ab", "")], f"{tmp_path}/a")
    assert sorted(r.record_type for r in twice.collect()) == ["response", "response", "revisit"]
    assert archived(spark, [], f"{tmp_path}/b").count() == 0


def test_queries_on_the_same_records_keep_their_filters_apart(spark, tmp_path):
    found = archived(spark, [(1, "u", "a", ""), (2, "u", "b", ""), (3, "u", "a", "")], f"{tmp_path}/a")
    revisits, responses = (found.where(F.col("record_type") == t) for t in ("revisit", "response"))
    assert [df.count() for df in (revisits, found, responses, responses.unionAll(revisits))] == [1, 3, 2, 3]
    with pytest.raises(Exception, match="no columns of headers"):
        warc.read_archive(spark, f"{tmp_path}/a", {"payload": ["a"]}).collect()


def test_unwanted_headers_skip_blocks(spark, tmp_path):
    rows = [(i, f"u{i % 2}", "same" if i < 5 else str(i), "") for i in range(10)]
    found = archived(spark, rows, f"{tmp_path}/a", {"record_type": ["revisit"], "target_uri": ["u1"]})
    assert sorted(r.record_id[-1] for r in found.collect()) == ["1", "3"]

    class Counted(io.BytesIO):
        taken = 0

        def read(self, n=-1):
            Counted.taken += n
            return super().read(n)

    record = b"WARC/1.1\r\nWARC-Type: %s\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    stream = Counted(record % b"request" + record % b"response")
    (row,) = warc.read_records(stream, {"record_type": {"response"}}, payloads=True)
    assert row["payload"] == b"hello" and Counted.taken == 5


def test_several_tasks_read_one_archive_and_skip_records_without_unpacking_them(spark, tmp_path):
    letters = random.Random(7)
    rows = [(i, "u", "".join(letters.choices("abcdefghijklmnop", k=200_000)), "") for i in range(6)]
    folder = f"{tmp_path}/a"
    warc.write_archive(spark.createDataFrame(rows, SCHEMA).coalesce(1), folder)
    (archive,) = (tmp_path / "a").glob("part-*.warc.gz")
    tasks = warc.read_archive(spark, folder, split_bytes=150_000)
    tasks = tasks.select("record_id", "payload", F.spark_partition_id().alias("task")).collect()
    assert sorted((int(r.record_id[-1]), bytes(r.payload).decode()) for r in tasks) == [r[:1] + r[2:3] for r in rows]
    assert len({r.task for r in tasks}) > 1

    # Made up: the middle of one record is damaged, which only those who unpack it notice.
    starts = memoryview((tmp_path / "a" / f"_{archive.name}.starts").read_bytes()).cast("q")
    data = bytearray(archive.read_bytes())
    damaged = warc.read_headers(io.BufferedReader(warc.PackedRecord(io.BytesIO(data[starts[2] :]), 10_000)))["warc-record-id"]
    middle = (starts[2] + starts[3]) // 2
    data[middle : middle + 1000] = bytes(1000)
    archive.write_bytes(data)
    others = [f"urn:page:{i}" for i in range(6) if f"<urn:page:{i}>" != damaged]
    assert len(warc.read_archive(spark, folder, {"record_id": others}).collect()) == 5
    assert len(warc.read_archive(spark, folder, payloads=False).collect()) == 6
    with pytest.raises(Exception, match="Error|digest"):
        warc.read_archive(spark, folder).collect()


def test_archives_from_elsewhere_and_unfinished_ones(spark, tmp_path):
    rows = [(1, "u", "one", ""), (2, "u", "two", "")]
    found = archived(spark, rows, f"{tmp_path}/a")
    (first, *_) = (tmp_path / "a").glob("part-*.warc.gz")
    (tmp_path / "a" / "_part-lost.warc.gz").write_bytes(first.read_bytes()[:50])  # as a lost task leaves it
    (tmp_path / "b").mkdir()
    for i, archive in enumerate((tmp_path / "a").glob("part-*.warc.gz")):
        (tmp_path / "b" / f"{i}.warc.gz").write_bytes(archive.read_bytes())
    elsewhere = warc.read_archive(spark, f"{tmp_path}/b")
    assert sorted(found.collect()) == sorted(elsewhere.collect()) and found.count() == 2
    warc.write_archive(spark.createDataFrame([(3, "u", "one", "")], SCHEMA), f"{tmp_path}/a")
    assert warc.read_archive(spark, f"{tmp_path}/a").count() == 3
