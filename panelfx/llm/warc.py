"""Web archives: writing crawled pages as WARC files and assembling the records
of each capture again.

A capture is a request, a response (or a revisit, which points to an earlier
response with the same payload) and a metadata record. They name each other in
WARC-Concurrent-To and may lie in any order in any file; ``assemble_captures``
brings them together into one nested row."""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfx.llm.url_filter import maybe_listed
from panelfx.session import ship_package

END = "\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Pages of at most so many bytes, and how many of them a file holds: 256 MB at
# most. Each class is a write of its own.
FILE_SIZES = ((256 << 10, 1000), (4 << 20, 64), (None, 1))


def base32_digest(digest: Column) -> Column:
    """Bare base32 form of a SHA-1 in hex: each ten hex digits are eight
    characters."""
    parts = (F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in range(1, 41, 10))
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: Column | str, record_id: Column, uri: Column, date: str, more: list[Column], content: str, block: Column) -> Column:
    """A WARC record without the two line ends that close it."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    return F.concat(
        F.lit(f"WARC/1.1{END}WARC-Type: "), kind, F.lit(f"{END}WARC-Record-ID: <"), record_id, F.lit(f">{END}WARC-Target-URI: "), uri,
        F.lit(f"{END}WARC-Date: {date}{END}"), *more, F.lit(f"Content-Type: {content}{END}Content-Length: "),
        F.octet_length(block).cast("string"), F.lit(END + END), block)


def _safe_address(url: Column) -> Column:
    """The address with white space and control characters percent-encoded."""
    plain = F.regexp_replace(F.coalesce(url, F.lit("")), "%(?![0-9A-Fa-f]{2})", "%25")
    codes = F.concat(F.sequence(F.lit(0), F.lit(0x20)), F.array(F.lit(0x7F)))
    safe = F.aggregate(codes, plain, lambda text, code: F.replace(text, F.char(code), F.concat(F.lit("%"), F.lpad(F.hex(code), 2, "0"))))
    return F.when(plain.rlike(r"[\x00-\x20\x7f]"), safe).otherwise(plain)


def _with_first(rows: DataFrame, repeated: DataFrame, revisit_bytes: int) -> DataFrame:
    """``rows`` with ``copy``, which numbers rows that are equal throughout, and
    ``first``, the earlier capture that a row revisits (null: none).

    ``repeated`` holds the digests of payloads that occur twice or more; only rows
    that may have one are looked at more closely. Their texts travel once for each
    task and payload, whatever the number of copies."""
    columns = ["id", "uri", "digest", "size"]
    tested = maybe_listed(rows, "digest", repeated, "digest")
    single = tested.where("NOT possible").select(*columns, F.lit(0).cast("long").alias("copy"), "html")
    several = tested.where("possible")
    copies = several.groupBy(*columns).agg(F.count("*").alias("n")).select(*columns, F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)).alias("copy"))
    order = F.struct(F.col("id").isNull().alias("last"), "id", "uri", "copy")
    firsts = copies.groupBy("digest").agg(F.min(order).alias("first"))
    told = copies.join(firsts, "digest").withColumn("first", F.when((F.col("size") >= revisit_bytes) & (F.col("first") != order), F.col("first")))
    texts = several.groupBy("digest").agg(F.first("html").alias("html"))
    whole = told.where("first IS NULL").join(texts, "digest")
    both = whole.select(*columns, "copy", "html", "first").unionByName(told.where("first IS NOT NULL").withColumn("html", F.lit("")))
    return both.unionByName(single.withColumn("first", F.lit(None).cast(both.schema["first"].dataType)))


def write_archive(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Writes three records for each page to gzipped WARC files below the folder
    ``path``. A file holds 256 MB of payloads at most, or a single longer page.

    The payload is the page's text in UTF-8; null is an empty payload. Of pages
    with equal payloads of at least ``revisit_bytes`` bytes, that with the
    smallest id is the response and the others revisit it; smaller payloads are
    always written out. White space and control characters in an address are
    percent-encoded, and a null address is written as an empty one. A null id is
    left out of the metadata and counts as the largest. Every row is a capture of
    its own, also if it is equal to others. Other columns play no part."""
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), _safe_address(F.col(url_col)).alias("uri"), html.alias("html"), F.sha1(html.cast("binary")).alias("digest"), F.octet_length(html).alias("size"))
    longest = rows.agg(F.max("size")).first()[0] or 0
    name = lambda at: F.sha2(F.concat_ws("\n", F.coalesce(F.col(f"{at}id").cast("string"), F.lit("-")), f"{at}uri", "digest", F.col(f"{at}copy").cast("string")), 256)
    repeated = rows.groupBy("digest").agg(F.count("*").alias("n")).where("n > 1").select("digest").persist()
    told = _with_first(rows, repeated, revisit_bytes).withColumn("name", name(""))
    again = F.col("first").isNotNull()

    answer = F.concat(F.lit("urn:sha256:"), "name")
    concurrent = F.concat(F.lit("WARC-Concurrent-To: <"), answer, F.lit(f">{END}"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "), F.col("size").cast("string"), F.lit(END + END))
    response = _record(
        F.when(again, "revisit").otherwise("response"), answer, F.col("uri"), date,
        [F.concat(F.lit("WARC-Payload-Digest: sha1:"), base32_digest(F.col("digest")), F.lit(END)),
         F.when(again, F.concat(F.lit(f"WARC-Profile: {REVISIT}{END}WARC-Refers-To: <urn:sha256:"), name("first."), F.lit(f">{END}"))).otherwise("")],
        "application/http; msgtype=response", F.concat(http, F.when(again, "").otherwise(F.col("html"))))
    request = _record("request", F.concat(answer, F.lit(":request")), F.col("uri"), date, [concurrent], "application/http; msgtype=request",
                      F.concat(F.lit("GET "), F.col("uri"), F.lit(f" HTTP/1.1{END}{END}")))
    field = lambda label, value: F.coalesce(F.concat(F.lit(f"{label}: "), value.cast("string"), F.lit(END)), F.lit(""))
    metadata = _record("metadata", F.concat(answer, F.lit(":metadata")), F.col("uri"), date, [concurrent], "application/warc-fields",
                       F.concat(field("page-id", F.col("id")), field("first-page-id", F.col("first.id"))))
    above = -1
    for limit, number in FILE_SIZES:
        if above < longest:
            sized = told.where((F.col("size") > above) & (F.lit(True) if limit is None else F.col("size") <= limit))
            records = sized.select(F.explode(F.array(request, response, metadata)).alias("value"))
            records.write.option("lineSep", END + END).option("compression", "gzip").option("maxRecordsPerFile", 3 * number).option("zlib.compress.level", "BEST_SPEED").mode("errorifexists").text(f"{path}/above{above + 1}")
        above = limit
    repeated.unpersist()


def _headers(block: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in block.decode("utf-8", "replace").split(END))
    return {name.strip().lower(): value.strip() for name, colon, value in lines if colon}


def parse_records(data: bytes) -> Iterator[dict]:
    """Records of one WARC file, plain or gzipped. A torn record ends the file."""
    if data[:2] == b"\x1f\x8b":
        data = gzip.decompress(data)
    at = data.find(b"WARC/")
    while at >= 0:
        body = data.find(b"\r\n\r\n", at)
        headers = _headers(data[at:body]) if body >= 0 else {}
        if not headers.get("content-length", "").isdigit():
            return
        end = body + 4 + int(headers["content-length"])
        if end > len(data):
            return
        block, kind = data[body + 4 : end], headers.get("warc-type")
        row = {"record_id": headers.get("warc-record-id", "").strip("<>"), "kind": kind, "uri": headers.get("warc-target-uri"),
               "concurrent_to": headers.get("warc-concurrent-to", "").strip("<>") or None, "refers_to": headers.get("warc-refers-to", "").strip("<>") or None,
               "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha1:") or None, "fields": None, "payload": None, "payload_bytes": None}
        if kind in ("response", "revisit"):
            top, _, payload = block.partition(b"\r\n\r\n")
            told = _headers(top).get("content-length", "")
            row |= {"payload": payload if kind == "response" else None, "payload_bytes": len(payload) if kind == "response" else int(told) if told.isdigit() else None}
        elif kind == "metadata":
            row["fields"] = list(_headers(block).items())
        yield row
        at = data.find(b"WARC/", end)


_FIELDS = {"record_id": pa.string(), "kind": pa.string(), "uri": pa.string(), "concurrent_to": pa.string(), "refers_to": pa.string(), "payload_digest": pa.string(),
           "fields": pa.map_(pa.string(), pa.string()), "payload": pa.binary(), "payload_bytes": pa.int64()}


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record of the WARC files in a folder and below it."""
    ship_package(spark)

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(list(_FIELDS.items()))
        for batch in batches:
            for data in batch.column(0):
                held, size = [], 0
                for row in parse_records(data.as_py()):
                    held.append(row)
                    size += len(row["payload"] or b"")
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)

    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("content").mapInArrow(
        records, "record_id string, kind string, uri string, concurrent_to string, refers_to string, payload_digest string, fields map<string, string>, payload binary, payload_bytes long")


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture with the structs ``request``, ``response`` (a
    response or revisit) and ``metadata``; a record that is missing is null.

    Records belong together if one names the other as concurrent. If a capture
    has several records of one kind, that with the smallest record id stands for
    them. Records without an id are left out."""
    whole = F.struct("record_id", "kind", "uri", "refers_to", "payload_digest", "payload_bytes", "payload")
    pick = lambda kinds, value: F.min_by(F.when(F.col("kind").isin(*kinds), value), F.when(F.col("kind").isin(*kinds), F.col("record_id")))
    return records.where("record_id != ''").groupBy(F.coalesce("concurrent_to", "record_id").alias("capture")).agg(
        pick(["request"], F.struct("record_id", "uri")).alias("request"),
        pick(["response", "revisit"], whole).alias("response"),
        pick(["metadata"], F.struct("record_id", "fields")).alias("metadata"))
