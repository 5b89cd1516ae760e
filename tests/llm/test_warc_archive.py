"""Archived pages come back as they were, from the archive and from WARC files."""

from __future__ import annotations

import gzip
import hashlib
import os

import pytest

from reelscan.llm.warc_archive import page_records, read_archive, read_warc_files, write_archive, write_warc_files

LONG = "<p>Ünï\r\n\r\nWARC/1.1\r\n</p>" * 10
PAGES = [(5, "http://a/x y", LONG, 1), (3, None, LONG, 1), (9, "http://c", LONG, 1), (4, "http://d", "short", 1), (6, "u", "short", 1), (7, "u", None, 1), (8, "u", "", 1), (8, "u", "", 1)]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("warc") / "archive")
    write_archive(spark.createDataFrame(PAGES, "page_id long, url string, html string, payload int"), folder)
    return folder


def test_records_of_equal_payloads_revisit_the_first(spark, archive):
    got = sorted(tuple(r) for r in read_archive(spark, archive).select("page_id", "record_type", "refers_to", "payload_bytes", "payload").collect())
    size = len(LONG.encode())
    assert [(i, t, ref, n) for i, t, ref, n, _ in got] == [
        (3, "response", None, size),
        (4, "response", None, 5),
        (5, "revisit", 3, size),
        (6, "response", None, 5),
        (7, "response", None, 0),
        (8, "response", None, 0),
        (8, "response", None, 0),
        (9, "revisit", 3, size),
    ]
    texts = {i: (html or "").encode() for i, _, html, _ in PAGES}
    assert all(bytes(payload) == texts[i] for i, *_, payload in got)
    assert spark.read.parquet(f"{archive}/payloads").count() == 3


def test_warc_files_hold_every_record_and_each_long_payload_once(spark, archive, tmp_path):
    folder = str(tmp_path / "files")
    write_warc_files(spark, archive, folder)
    records = read_warc_files(spark, folder).collect()
    heads = {r.head for r in read_archive(spark, archive).collect()}
    assert len(records) == len(PAGES) and {bytes(r.head).decode() for r in records} == heads
    for r in records:
        head = bytes(r.head).decode()
        digest = hashlib.sha256(bytes(r.payload)).hexdigest()
        assert ("WARC-Type: revisit" in head and not r.payload) or f"sha256:{digest}" in head
    assert sum(bytes(r.payload) == LONG.encode() for r in records) == 1


def test_compressed_files_of_other_writers(spark, tmp_path):
    # Made-up records: one with its own field order and a block that isn't HTTP, one response, each compressed by itself.
    info = b"WARC/1.0\r\nContent-Length: 7\r\nWARC-Type: warcinfo\r\n\r\n"
    page = b"WARC/1.0\r\nWARC-Type: response\r\ncontent-type: application/http\r\ncontent-length: 21\r\n\r\nHTTP/1.1 200\r\n\r\n"
    os.makedirs(tmp_path / "crawl")
    with open(tmp_path / "crawl" / "a.warc.gz", "wb") as f:
        f.write(gzip.compress(info + b"a: b\r\n\n\r\n\r\n") + gzip.compress(page + b"\x00html\r\n\r\n"))
    got = read_warc_files(spark, str(tmp_path / "crawl")).orderBy("number").collect()
    assert [(r.number, bytes(r.head), bytes(r.payload)) for r in got] == [(0, info, b"a: b\r\n\n"), (1, page, b"\x00html")]


def test_damaged_payloads_are_noticed(spark, archive, tmp_path):
    damaged = str(tmp_path / "damaged")
    spark.read.parquet(f"{archive}/heads").write.parquet(f"{damaged}/heads")
    changed = spark.read.parquet(f"{archive}/payloads").selectExpr("payload_digest", "CAST(concat(CAST(payload AS string), '!') AS binary) AS payload")
    changed.write.parquet(f"{damaged}/payloads")
    with pytest.raises(Exception, match="damaged payload"):
        read_archive(spark, damaged).collect()


def test_every_page_has_a_record(spark, small_root):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{small_root}/pages.parquet").collect()}
    first: dict[bytes, int] = {}
    for i in sorted(pages):
        first.setdefault(pages[i], i)
    want = {
        i: (len(html), hashlib.sha256(html).hexdigest(), *(("response", None) if len(html) < 100 or first[html] == i else ("revisit", first[html])))
        for i, html in pages.items()
    }
    assert {r.page_id: tuple(r)[1:] for r in page_records(spark, small_root).collect()} == want


def test_empty_table(spark, tmp_path):
    write_archive(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "empty"))
    assert read_archive(spark, str(tmp_path / "empty")).count() == 0
