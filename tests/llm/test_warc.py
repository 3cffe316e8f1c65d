"""Archives: an exact round trip, member by member."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import os

import pytest

from tallywind.llm import warc

# Invented pages: equal payloads, line ends inside a payload, a url with a line end, odd characters.
PAGES = [(1, "http://a/", "same\r\n\r\nbody"), (2, "http://b/\r\nX: y", "same\r\n\r\nbody"), (3, None, None), (9, "http://c/", ""),
         (4, "http://d/", "é😀\n" * 3000), (5, "http://e/", "WARC/1.1\r\n\r\n"), (None, "http://f/", "no id"), (7, "u", "same\r\n\r\nbody")]


def test_round_trip(spark, scratch_dir):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3)
    streams, members = f"file://{scratch_dir}/streams", f"file://{scratch_dir}/members"
    warc.write_archives(warc.page_records(pages), streams)
    index = warc.normalise_archives(spark, streams, members)
    got = {r.page_id: r for r in warc.read_records(index, members).collect()}
    assert len(got) == len(PAGES)
    latest = {}
    for page_id, _, html in PAGES:
        latest[html or ""] = max(latest.get(html or "", -1), page_id or -1)
    for page_id, _, html in PAGES:
        body, row = (html or "").encode(), got[page_id]
        first = latest[html or ""]
        assert row.payload_bytes == len(body)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        if page_id in (first, None):
            assert (row.record_type, row.refers_to, bytes(row.payload)) == ("response", None, body)
        else:
            assert (row.record_type, row.refers_to, row.payload) == ("revisit", first, None)
    for archive in {r.archive for r in index.collect()}:
        data = open(archive, "rb").read()
        for line in open(f"{archive}.idx"):
            offset, length, name, kind = line.rstrip("\n").split("\t")
            record = gzip.decompress(data[int(offset):int(offset) + int(length)])
            assert name.encode() in record and f"WARC-Type: {kind}".encode() in record
    assert not [f for _, _, files in os.walk(f"{scratch_dir}/members") for f in files if not f.endswith((".gz", ".idx"))]


def test_least_size_and_no_rows(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    assert warc.page_records(pages, 100).where("record like '%Type: revisit%'").count() == 0
    assert warc.page_records(pages.limit(0)).count() == 0


def test_a_stream_of_several_members_and_a_cut_one():
    record = b"WARC/1.1\r\nContent-Length: 4\r\n\r\nabcd\r\n\r\n"
    packed = gzip.compress(record) + gzip.compress(record * 2)
    assert list(warc.inflated_records(io.BytesIO(packed))) == [record] * 3
    with pytest.raises(ValueError):
        list(warc.inflated_records(io.BytesIO(gzip.compress(record[:-9]))))
