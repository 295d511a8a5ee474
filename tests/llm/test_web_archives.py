"""Web archives against the rows that were written. All pages are made up for the tests."""

from __future__ import annotations

import io
from hashlib import sha256

import pytest

from retentia.llm.tables import fresh_folder
from retentia.llm.warc import archive_records, read_archives, read_records, register_warc, write_archives

PAGES = "page_id long, url string, html string, payload string, first int"
SHARED = "<p>" + "same ä " * 30
TRAP = "one\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\n" + "x" * 100
HTML = {5: SHARED, 3: SHARED, 9: SHARED, 1: "short", 2: "short", 4: None, 6: "", 7: "long " * 200_000, 8: TRAP, 10: TRAP}


@pytest.fixture(scope="module")
def folder(spark):
    path = fresh_folder(spark, "test-archives")
    rows = [(i, None if i == 1 else f"http://example.org/{i} a\r\nX: y", html, "p", 1) for i, html in HTML.items()]
    write_archives(spark.createDataFrame([*rows, rows[1]], PAGES).repartition(3), path)
    return path


def test_archives_return_what_was_written(spark, folder):
    firsts = {SHARED: 3, TRAP: 8}
    want = []
    for i, html in [*HTML.items(), (3, SHARED)]:
        data, first = (html or "").encode(), firsts.get(html, i)
        want.append((i, len(data), sha256(data).hexdigest(), "response" if first == i else "revisit",
                     None if first == i else first))
    assert sorted(map(tuple, read_archives(spark, folder).collect()), key=str) == sorted(want, key=str)


def test_header_filters_and_columns_reach_the_reader(spark, folder, capsys):
    archives = spark.read.format("warc").load(folder)
    revisits = archives.where("record_type = 'revisit' and payload_bytes > 150 and refers_to like 'urn:page:%'")
    assert {r.record_id for r in revisits.collect()} == {"urn:page:5", "urn:page:9", "urn:page:10"}
    revisits.explain("formatted")
    assert "EqualTo(record_type,revisit)" in capsys.readouterr().out
    assert archives.where("record_id in ('urn:page:4', 'urn:page:77')").count() == 1
    assert archives.where("target_uri is null").count() == 1
    narrow = spark.read.format("warc").schema("target_uri string").load(folder)
    assert "http://example.org/7%20a%0D%0AX:%20y" in {r.target_uri for r in narrow.collect()}


def test_unwanted_payloads_are_passed_over():
    """A made-up archive whose reader counts the bytes that it hands out."""
    class Counting(io.BytesIO):
        handed = 0

        def read(self, size=-1):
            self.handed += size
            return super().read(size)

    record = b"WARC/1.0\r\nWARC-Type: %s\r\nWARC-Record-ID: <urn:x:%d>\r\nContent-Length: 9000\r\n\r\n" + b"z" * 9000
    file = Counting(b"\r\n\r\n".join([record % (b"request", 1), record % (b"resource", 2)]))
    found = list(read_records(file, {"payload"}, lambda r: r["record_type"] == "resource"))
    assert [(r["record_id"], len(r["payload"])) for r in found] == [("urn:x:2", 9000)]
    assert file.handed == 9000
    with pytest.raises(ValueError, match="no WARC record"):
        list(read_records(io.BytesIO(b"<html>"), set(), lambda r: True))


def test_empty_tables_and_unknown_pages(spark):
    path = fresh_folder(spark, "test-archives")
    write_archives(spark.createDataFrame([], PAGES), path)
    assert read_archives(spark, path).count() == 0
    unknown = archive_records(spark.createDataFrame([(None, None, SHARED, "", 1), (2, "", SHARED, "", 1)], PAGES))
    assert {(r.record_id, r.record_type) for r in unknown.collect()} == {
        ("urn:page:unknown", "response"), ("urn:page:2", "response")}
