"""Web archives: exact round trips, also of records in segments and of payloads that look like records."""

import base64
from collections import Counter
import hashlib

import pytest
from pyspark.sql import functions as F

from feedlens.llm import queries, web_archive
from feedlens.session import fresh_run_id, job_dir

PAGES = [(1, "http://a/é b", "same"), (5, None, "same"), (3, "http://c", "same"), (4, "http://d", None), (6, "x\r\nWARC-Type: fake", "é" * 900),
         (7, "http://e", "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 20), (8, "http://f", "WARC/1.1\r\n" * 50)]


@pytest.mark.parametrize("segment", [300, web_archive.SEGMENT])
def test_archives_round_trip(spark, segment):
    path = job_dir(spark, "test/archives", fresh_run_id())
    web_archive.write_archives(spark.createDataFrame(PAGES, "page_id long, url string, html string"), path, segment=segment)
    records = {r.page: r for r in web_archive.read_archives(spark, path).select("*", web_archive.page_of(F.col("id")).alias("page"), web_archive.page_of(F.col("refers_to")).alias("refers")).collect()}
    assert len(records) == len(PAGES)
    for key, _, html in PAGES:
        record = records[str(key)]
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert record.stated_digest == digest
        if key in (1, 3):
            assert (record.type, record.refers, record.refers_to, record.payload) == ("revisit", "5", records["5"].id, None)
        else:
            assert (record.type, bytes(record.payload), record.payload_digest) == ("response", payload, digest)


def test_a_record_without_one_of_its_segments_has_no_payload(spark):
    path = job_dir(spark, "test/archives", fresh_run_id())
    web_archive.write_archives(spark.createDataFrame([(1, "u", "abc " * 400)], "page_id long, url string, html string"), path, segment=300, compression="none")
    lost = job_dir(spark, "test/archives", fresh_run_id())
    records = spark.read.option("lineSep", "\r\n\r\nWARC/1.1\r\n").text(path)
    records.where("value not like '%WARC-Segment-Number: 3%'").write.option("lineSep", "\r\n\r\nWARC/1.1\r\n").text(lost)
    assert [r.payload for r in web_archive.read_archives(spark, lost).collect()] == [None]


def test_no_pages_make_no_records(spark):
    path = job_dir(spark, "test/archives", fresh_run_id())
    web_archive.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert web_archive.read_archives(spark, path).count() == 0


def test_every_page_has_one_row(spark, monkeypatch):
    # page ids that repeat, with equal and with other texts, or are missing; also in segments
    monkeypatch.setattr(web_archive.write_archives, "__defaults__", ("page_id", "html", 300, "gzip"))
    long = "long text " * 200
    pages = [(1, "same"), (9, "same"), (1, "OTHER TEXT"), (9, "same"), (2, long), (2, long), (2, long + "!"), (3, None), (None, "same"), (None, "alone"), (4, ""), (5, long)]
    monkeypatch.setattr(queries, "_table", lambda *_: spark.createDataFrame([(k, "u", h) for k, h in pages], "page_id long, url string, html string"))
    found = Counter(tuple(r) for r in queries.page_archive(spark, "").collect())
    newest = {h or "": max((k for k, x in pages if (x or "") == (h or "") and k is not None), default=None) for _, h in pages}
    expected = Counter()
    for key, html in pages:
        payload = (html or "").encode()
        last = newest[html or ""]
        revisit = last is not None and key != last
        expected[key, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), "revisit" if revisit else "response", last if revisit else None] += 1
    assert found == expected
