"""Writing web pages as WARC files and reading captures back from them.

Each page becomes three records: its response (or a revisit of an earlier equal one), the
request and a metadata record; the last two name the first through ``WARC-Concurrent-To``.
Reading goes the other way: records are parsed from the archive files and joined through
these identifiers into one nested row per capture.

Files are written by Spark's text writer, whose separator between rows is the empty lines
that end a record, so archives go to any file system and a task that runs again leaves no
second copy.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_END = "\r\n\r\n"
#: Pages per archive file at most.
PAGES_PER_FILE = 20_000
#: Bytes of an archive that are parsed at a time.
READ_BYTES = 1 << 20

_RECORD_SCHEMA = ("record_id string, type string, concurrent_to string, refers_to string, target_uri string, "
                  "date string, headers map<string,string>, block binary, payload_bytes long, payload_digest string")
_RECORD_ARROW = pa.schema([
    *((name, pa.string()) for name in ("record_id", "type", "concurrent_to", "refers_to", "target_uri", "date")),
    ("headers", pa.map_(pa.string(), pa.string())), ("block", pa.binary()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])


def _record(kind: str, record_id: Column, block: Column, *headers: Column) -> Column:
    """The text of one record, without the empty lines after it. Null headers are left out."""
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), F.lit(f"WARC-Type: {kind}"), F.concat(F.lit("WARC-Record-ID: "), record_id),
                       *headers, F.concat(F.lit("Content-Length: "), F.octet_length(block)), F.concat(F.lit("\r\n"), block))


def write_archives(pages: DataFrame, path: str, captured: str, min_revisit_bytes: int = 0) -> None:
    """Write ``pages`` (page_id, url, html) as gzipped WARC files in the folder ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the
    smallest page_id is stored and the others are revisit records that refer to it. A null
    html is an empty payload; a null page_id comes after all others. ``captured`` is the
    UTC capture time, like 2024-01-31T00:00:00Z. Line breaks in a url become spaces.
    ``pages`` is read twice and must give the same rows in the same order, as stored tables do.
    """
    archive = uuid.uuid4().hex
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumns({"row": F.monotonically_increasing_id(), "digest": F.sha1("html")})
    order = F.struct(F.col("page_id").isNull(), F.col("page_id"), F.col("row"))
    first = (rows.where(F.octet_length("html") >= min_revisit_bytes)
             .groupBy("digest").agg(F.min(order)["row"].alias("first"), F.count("*").alias("copies"))
             .where("copies > 1").select("digest", "first"))
    rows = rows.join(first, "digest", "left")

    def record_id(kind: str, row: str = "row") -> Column:
        made = F.md5(F.concat(F.lit(f"{archive} {kind} "), row))
        parts = (F.substring(made, i, n) for i, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12)))
        return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))

    def header(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value)

    uri = header("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", " "))
    date = F.lit(f"WARC-Date: {captured}")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("html"), F.lit(_END))
    digest = header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), _base32(F.col("digest"))))
    kind = F.lit("Content-Type: application/http; msgtype=response")
    response = _record("response", record_id("response"), F.concat(http, F.col("html")), uri, date, digest, kind)
    revisit = _record("revisit", record_id("response"), http, uri, date, digest, kind,
                      F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                      header("WARC-Refers-To", record_id("response", "first")))
    joined = header("WARC-Concurrent-To", record_id("response"))
    request = _record("request", record_id("request"), F.concat(F.lit("GET "), F.coalesce(F.regexp_replace("url", r"\s+", "%20"), F.lit("/")),
                                                  F.lit(f" HTTP/1.1{_END}")),
                      uri, date, joined, F.lit("Content-Type: application/http; msgtype=request"))
    metadata = _record("metadata", record_id("metadata"), F.concat(F.lit("page: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit("\r\n")),
                       uri, date, joined, F.lit("Content-Type: application/warc-fields"))
    records = F.concat_ws(_END, F.when(F.col("first") != F.col("row"), revisit).otherwise(response), request, metadata)
    (rows.select(records.alias("value")).write.option("lineSep", _END).option("compression", "gzip")
     .option("maxRecordsPerFile", PAGES_PER_FILE).text(path))


def _base32(digest: Column) -> Column:
    """A hexadecimal SHA-1 as upper-case base 32, forty bits at a time."""
    parts = (F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in range(1, 41, 10))
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def read_records(spark: SparkSession, path: str, keep_blocks: bool = True) -> DataFrame:
    """Every record of the WARC files (plain or gzipped) in ``path``.

    ``payload_bytes`` and ``payload_digest`` are taken from the bytes of a response; a
    revisit has those of the response that it repeats, as its headers tell them. ``block``
    is null without ``keep_blocks``, which saves moving the pages when records are joined.
    """

    def records(batches):
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for headers, block in _parse(memoryview(content.as_buffer())):
                    rows.append(_as_row(headers, block, keep_blocks))
                    size += len(block) * keep_blocks + 1000
                    if size >= 8 * READ_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=_RECORD_ARROW)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=_RECORD_ARROW)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(records, _RECORD_SCHEMA)


def _unpacked(content: memoryview):
    """An archive's bytes in pieces; each record or run of records may be zipped by itself."""
    if bytes(content[:2]) != b"\x1f\x8b":
        yield content
        return
    unzip = zlib.decompressobj(31)
    for i in range(0, len(content), READ_BYTES):
        part = content[i:i + READ_BYTES]
        while part:
            yield unzip.decompress(part)
            part = unzip.unused_data
            if unzip.eof:
                unzip = zlib.decompressobj(31)


def _parse(content: memoryview):
    """(headers, block) of each record. A record that the file's end cuts off is left out."""
    data, at, pieces = bytearray(), 0, _unpacked(content)

    def more() -> bool:
        piece = next(pieces, None)
        data.extend(piece or b"")
        return piece is not None

    while True:
        while (stop := data.find(b"\r\n\r\n", at)) < 0:
            if not more():
                return
        lines = bytes(data[at:stop]).decode("utf-8", "replace").split("\r\n")
        headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
        first, length = stop + 4, int(headers.get("content-length", 0))
        while len(data) < first + length:
            if not more():
                return
        yield headers, bytes(data[first:first + length])
        at = first + length + 4
        if at >= READ_BYTES:
            while len(data) < at and more():
                pass
            del data[:at]
            at = 0


def _as_row(headers: dict[str, str], block: bytes, keep_blocks: bool) -> dict:
    kind, size, digest = headers.get("warc-type"), None, None
    if kind in ("response", "revisit"):
        head, _, payload = block.partition(b"\r\n\r\n")
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if kind == "revisit":
            fields = dict(x.lower().split(b":", 1) for x in head.split(b"\r\n")[1:] if b":" in x)
            size, digest = int(fields.get(b"content-length", 0)), headers.get("warc-payload-digest", "").rpartition(":")[2]
    return {"record_id": headers.get("warc-record-id"), "type": kind, "concurrent_to": headers.get("warc-concurrent-to"),
            "refers_to": headers.get("warc-refers-to"), "target_uri": headers.get("warc-target-uri"),
            "date": headers.get("warc-date"), "headers": list(headers.items()),
            "block": block if keep_blocks or kind == "metadata" else None, "payload_bytes": size, "payload_digest": digest}


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per response or revisit: ``capture_id``, ``response``, ``request`` and ``metadata``.

    Requests and metadata belong to the record that their concurrent-to identifier names;
    a response may also name its request instead. ``request`` is null where there is none
    and ``metadata`` is an array. Records that belong to no capture are left out.
    """
    whole = F.struct(*records.columns)
    is_capture = F.col("type").isin("response", "revisit")
    # Some writers point from the response to its request: the request then goes by that response.
    pointed = records.where(is_capture & F.col("concurrent_to").isNotNull()).select(
        F.col("concurrent_to").alias("record_id"), F.col("record_id").alias("pointed_from"))
    captures = records.where(is_capture).select(F.col("record_id").alias("capture_id"), whole.alias("response"))
    side = records.where(F.col("type").isin("request", "metadata")).join(pointed, "record_id", "left")
    side = side.select(F.coalesce("pointed_from", "concurrent_to").alias("capture_id"), "type", whole.alias("record"))
    side = side.where("capture_id is not null").groupBy("capture_id").agg(
        F.first(F.when(F.col("type") == "request", F.col("record")), ignorenulls=True).alias("request"),
        F.collect_list(F.when(F.col("type") == "metadata", F.col("record"))).alias("metadata"))
    return captures.join(side, "capture_id", "left").withColumn("metadata", F.coalesce("metadata", F.array()))
