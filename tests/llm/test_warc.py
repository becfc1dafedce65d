"""Web archives: exact round trip and detection of damage."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io

import pytest

from cliniflow.llm.warc import read_archives, read_records, record, write_archives


def test_round_trip(spark, scratch):
    pages = [(5, "http://a/", "<p>é</p>", 1), (3, None, "<p>é</p>", 1), (9, "x\ny", None, 1),
             (2, "http://b/", "", 1), (7, "http://c/", "\r\n\r\nWARC/1.1\r\n\r\n", 1),
             (8, "http://d/", "long " * 200_000, 1)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, first int")
    folder = f"file://{scratch}/archives"
    written = spark.createDataFrame(write_archives(table.repartition(3), folder).collect())
    rows = {r["page_id"]: r for r in read_archives(written, folder).collect()}
    assert len(rows) == len(pages)
    least = {}
    for page_id, _, html, _ in sorted(pages):
        least.setdefault(html or "", page_id)
    for page_id, _, html, _ in pages:
        payload, row = (html or "").encode(), rows[page_id]
        assert row["payload_bytes"] == len(payload)
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if least[html or ""] == page_id:
            assert (row["record_type"], row["refers_to"]) == ("response", None)
            assert bytes(row["payload"]) == payload
        else:
            assert (row["record_type"], row["refers_to"]) == ("revisit", least[html or ""])
    assert rows[3]["url"] is None


def test_small_payloads_are_all_kept(spark, scratch):
    table = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
                                  "page_id long, url string, html string")
    folder = f"file://{scratch}/archives"
    written = spark.createDataFrame(write_archives(table, folder, 3).collect())
    rows = {r["page_id"]: r["record_type"] for r in read_archives(written, folder).collect()}
    assert rows == {1: "response", 2: "response", 3: "response", 4: "revisit"}


def test_damage_is_found():
    good = record(1, "http://a/", b"payload")
    assert len(list(read_records(io.BytesIO(good * 3)))) == 3
    changed = gzip.compress(gzip.decompress(good).replace(b"payload", b"Payload"))
    with pytest.raises(ValueError, match="digest"):
        list(read_records(io.BytesIO(changed)))
    with pytest.raises(ValueError, match="ends inside"):
        list(read_records(io.BytesIO(good + good[:50])))
    longer = gzip.compress(gzip.decompress(good) + b"x")
    with pytest.raises(ValueError, match="framed"):
        list(read_records(io.BytesIO(longer)))


def test_empty_table(spark, scratch):
    table = spark.createDataFrame([], "page_id long, url string, html string")
    assert write_archives(table, f"file://{scratch}/archives").count() == 0
