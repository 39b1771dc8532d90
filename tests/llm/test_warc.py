"""Archives: what is read back equals what was written."""

from __future__ import annotations

import hashlib

import pytest

from tripflow.llm import warc


def test_round_trip(spark, tmp_path):
    big = "é<p>\r\n\r\nWARC/1.1\r\n" * 9000
    rows = [(1, "http://a/", "x" * 1000), (2, None, "x" * 1000), (3, "u\r\nv", "x" * 999), (4, "", "x" * 999), (5, "h", None),
            (6, "h", ""), (7, "h", big), (8, "h", big), (8, "h", big), (None, "h", big), (9, "h", "\n" + big), (10, "h", "0\r\n\r\n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as payload")
    warc.write_archives(pages, str(tmp_path / "w"), segment_bytes=5000)
    got = warc.read_archives(spark, str(tmp_path / "w")).collect()
    want = []
    for page, _, html in rows:
        data = (html or "").encode()
        same = [p for p, _, h in rows if (h or "").encode() == data and p is not None]
        revisit = len(data) >= 1000 and page != max(same)
        want.append((page, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response",
                     max(same) if revisit else None, None if revisit else data))
    found = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to,
              None if r.payload is None else bytes(r.payload)) for r in got]
    assert sorted(found, key=str) == sorted(want, key=str)
    assert warc.archive_round_trip(pages.limit(0), str(tmp_path / "none")).count() == 0


def test_broken_chunks_are_noticed():
    with pytest.raises(ValueError):
        warc._unchunked(b"5\r\nabc\r\n0\r\n\r\n")
