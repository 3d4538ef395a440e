"""Web archives: exact round trips of made-up pages, with record marks inside payloads and across blocks."""

from __future__ import annotations

import hashlib
import tempfile

import pytest

from shelfstat.llm import warc

COLUMNS = "page_id long, url string, html string, offset long, type string"
DATE = "2024-05-01T00:00:00Z"


def made_up_pages() -> list[tuple]:
    long = "<p>long page</p>" * 100
    record = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    payloads = ["<html>", None, "", long, long, "short", "short", record, record * 3 + long, "WARC/1.", "x WARC/1.0\r\n\r\n\r\n", long + record, "ünï " * 500, long]
    return [(i, None if i == 2 else f"http://example.org/{i}\r\nX: y", html, i, "x") for i, html in enumerate(payloads)]


@pytest.mark.parametrize("block", ["128m", "700", "97"])
def test_pages_return_from_the_archive(spark, block):
    pages = made_up_pages()
    path = tempfile.mkdtemp(prefix="warc-") + "/archive"
    warc.write_archive(spark.createDataFrame(pages, COLUMNS).coalesce(2), path, DATE)
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        rows = warc.read_archive(spark, path).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    found = {r["record_id"]: r for r in rows}
    assert len(rows) == len(pages)
    for i, url, html, *_ in pages:
        row, payload = found[f"<urn:page:{i}>"], (html or "").encode()
        revisit = i in (3, 4)
        assert (row["type"], row["refers_to"]) == (("revisit", "<urn:page:13>") if revisit else ("response", None))
        assert (row["full_bytes"], row["declared_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert row["url"] == (url and url.replace("\r\n", "%0D%0A"))
        if not revisit:
            assert (row["payload_bytes"], row["digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())


def test_long_chains_are_followed_and_payloads_skipped(spark):
    # Every third record holds a false one; blocks of one record make every record a run of its own.
    rows = [("f", i, i * 10, i * 10 + 10) for i in range(200)] + [("f", i, i * 10 + 5, 10_000) for i in range(0, 200, 3)] + [("g", 0, 3, 8)]
    found = warc.reachable_records(spark.createDataFrame(rows, "file string, block long, offset long, next long")).collect()
    assert sorted(r["offset"] for r in found) == [i * 10 for i in range(200)]


def test_no_pages_give_an_archive_without_records(spark):
    path = tempfile.mkdtemp(prefix="warc-") + "/archive"
    warc.write_archive(spark.createDataFrame([], COLUMNS), path, DATE)
    assert warc.read_archive(spark, path).collect() == []
