"""The archive round trip of pages that repeat, lack fields or are very long."""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections import Counter
from pathlib import Path

from panelfx.llm import queries, warc
from panelfx.session import work_dir

SCHEMA = "page_id long, url string, html string, digest string"


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_every_row_comes_back_once(spark, tmp_path):
    page = (5, "http://a.example/x", "<p>é</p>")
    rows = [page, page, page, (3, "u", "<p>é</p>"), (None, "n", "<p>é</p>"), (None, None, None), (7, "v", ""), (8, "w", "alone"), (9, "long", "y" * 3_000_000), (9, "WARC/1.1\r\n", "WARC/1.1\r\n\r\n")]
    spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(4).write.parquet(f"{tmp_path}/pages.parquet")
    got = Counter(tuple(r)[:5] for r in queries.archived_pages(spark, str(tmp_path)).collect())
    leader = {}
    for key, _, html in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        leader.setdefault(html or "", key)
    expected, seen = Counter(), set()
    for key, _, html in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        again = (html or "") in seen
        seen.add(html or "")
        expected[key, len((html or "").encode()), digest(html), "revisit" if again else "response", leader[html or ""] if again else None] += 1
    assert got == expected


def test_small_payloads_are_written_out(spark):
    path = work_dir(spark, "test-warc")
    warc.write_archive(spark.createDataFrame([(1, "u", "ab", ""), (2, "u", "ab", ""), (3, "u", "abcdef", ""), (4, "u", "abcdef", "")], SCHEMA), path, revisit_bytes=5)
    kinds = warc.read_records(spark, path).where("payload_bytes IS NOT NULL").groupBy("payload_bytes", "kind").count().collect()
    assert {(r.payload_bytes, r.kind, r["count"]) for r in kinds} == {(2, "response", 2), (6, "response", 1), (6, "revisit", 1)}


def test_files_are_bounded_by_bytes(spark, monkeypatch):
    monkeypatch.setattr(warc, "FILE_SIZES", ((100, 10), (None, 1)))
    path = work_dir(spark, "test-warc")
    warc.write_archive(spark.range(60).selectExpr("id AS page_id", "'u' AS url", "repeat('x', CAST(id AS int) * 5) AS html").coalesce(1), path)
    sizes = [gzip.decompress(f.read_bytes()).count(b"WARC/1.1\r\n") for f in Path(path).rglob("*.gz")]
    assert Counter(sizes) == Counter([30, 30, 3] + [3] * 39)


def test_no_pages(spark):
    path = work_dir(spark, "test-warc")
    warc.write_archive(spark.createDataFrame([], SCHEMA), path)
    assert warc.assemble_captures(warc.read_records(spark, path)).count() == 0
