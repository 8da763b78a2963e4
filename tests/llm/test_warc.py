"""WARC archives as an exact round trip of the pages."""

import base64
import gzip
import hashlib
import re
import tempfile

import pytest

from formcast.llm import reports, warc

# Made-up pages: copies, blank lines, a payload that looks like a record, line ends at the end, odd addresses.
HTML = ["<p>a</p>", "", None, "<p>a</p>", "x\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\ny", "ends\r\n", "ends\r\n\r\n\r\n", "é漢🙂\x00\n" * 9, "z" * 3_000_000, "\r\n"]
URLS = ["http://a/1", None, "http://a/with space\r\nX: y", *[f"http://b/{i}" for i in range(7)]]


def digest(text):
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


def expected(pages, min_bytes=0):
    """Per page id: bytes, digest, type and the page referred to."""
    out = {}
    for page_id, _, html in pages:
        payload = html or ""
        same = [p for p, _, other in pages if (other or "") == payload]
        revisit = len(payload.encode()) >= min_bytes and min(same) != page_id
        out[page_id] = (len(payload.encode()), digest(payload), "revisit" if revisit else "response", str(min(same)) if revisit else None)
    return out


@pytest.mark.parametrize("min_bytes", [0, 7])
def test_pages_come_back_whole_and_once(spark, min_bytes):
    pages = [(i + 1, u, h) for i, (u, h) in enumerate(zip(URLS, HTML))] + [(100 + i, "http://c/", "copied") for i in range(50)]
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    frame = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, n string").repartition(3)
    files = warc.write_archives(frame, path, min_bytes, archive_bytes=2000).collect()
    assert sum(f.records for f in files) == len(pages) and len(files) > 3
    records = {int(r.page_id): r for r in warc.read_archives(spark, path).collect()}
    want = expected(pages, min_bytes)
    assert {i: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for i, r in records.items()} == want
    texts = {i: (h or "").encode() for i, _, h in pages}
    assert all(r.payload == texts[i] for i, r in records.items() if r.record_type == "response")
    assert records[1].url == "http://a/1" and records[2].url is None and records[3].url == "http://a/with%20space%0D%0AX:%20y"


def test_records_are_gzip_members_with_exact_lengths(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pages = spark.createDataFrame([(1, "http://a/", "one"), (2, "http://b/", "one")], "page_id long, url string, html string").coalesce(1)
    written = b""
    for f in warc.write_archives(pages, path).collect():
        data = open(f"{path}/{f.file}", "rb").read()
        assert data.count(b"\x1f\x8b\x08") == f.records
        written += gzip.decompress(data)
    for record in written.split(b"WARC/1.1\r\n")[1:]:
        head, _, rest = record.partition(b"\r\n\r\n")
        assert len(rest) == int(re.search(rb"Content-Length: (\d+)", head)[1]) + 4
    assert b"WARC-Refers-To: <urn:page:1>\r\nWARC-Refers-To-Target-URI: http://a/\r\n" in written


def test_repeated_rows_and_ids_of_several_payloads(spark):
    rows = [(1, "u", "a"), (1, "u", "a"), (2, "u", "a"), (2, "u", "b"), (None, "u", "a"), (None, None, None)]
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    found = sorted((r.page_id or "", r.record_type, r.payload or b"") for r in warc.read_archives(spark, path).collect())
    assert found == [("", "response", b""), ("", "response", b"a"), ("1", "response", b"a"), ("1", "response", b"a"), ("2", "response", b"b"), ("2", "revisit", b"")]


def test_empty_table(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path).count() == 0
    assert warc.read_archives(spark, path).count() == 0


def test_report_describes_every_page(spark, odd_store):
    pages = [(p.page_id, p.url, p.html) for p in spark.read.parquet(f"{odd_store}/pages.parquet").collect()]
    found = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to and str(r.refers_to)) for r in reports.archived_pages(spark, odd_store).collect()}
    assert found == expected(pages)
