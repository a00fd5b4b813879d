"""Web pages as WARC archives, and archives as one row for each capture.

Writing: each page becomes a request record, a response record and a metadata
record; request and metadata name the response in ``WARC-Concurrent-To``. Of
pages with equal payloads one keeps it, and the others are written as revisit
records that refer to it. Records are plain text lines to Spark's text writer,
so archives go to any file system Spark writes to, and a lost task is redone.

Reading: archives are parsed record by record in tasks, and the records of one
capture are joined through their concurrent-to identifiers.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.llm.common import let, stored

END = "\r\n\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORD = pa.schema(
    [(n, pa.string()) for n in ("record_id", "record_type", "concurrent_to", "refers_to", "target_uri", "date")]
    + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
)
BATCH_BYTES = 8 << 20


def sha1_base32(data: Column) -> Column:
    """The SHA-1 of binary data or text in upper-case base32."""

    def four(number: Column) -> Column:
        return F.concat(*(F.lit(BASE32).substr(F.shiftright(number, k).bitwiseAND(31) + 1, F.lit(1)) for k in (15, 10, 5, 0)))

    def spelled(digest: Column) -> Column:
        numbers = F.transform(F.sequence(F.lit(0), F.lit(7)), lambda i: F.conv(digest.substr(i * 5 + 1, F.lit(5)), 16, 10).cast("int"))
        return F.array_join(F.transform(numbers, four), "")

    return let(F.sha1(data), spelled)


def _record_id(kind: str, page_id: Column) -> Column:
    h = F.md5(F.concat(F.lit(f"{kind}:"), F.coalesce(page_id.cast("string"), F.lit(""))))
    parts = [h.substr(a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _record(kind: Column | str, headers: list[tuple[str, Column]], block: Column) -> Column:
    """One record without its closing blank lines; NULL headers are left out."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind)]
    lines += [F.concat(F.lit(f"{name}: "), value) for name, value in headers]
    lines += [F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit(END), block)


def write_archives(
    pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", revisit_from_bytes: int = 0, pages_per_file: int = 5000
) -> None:
    """Write ``pages`` (page_id, url, html) as gzip-compressed archives.

    Of pages whose payloads are equal and have at least ``revisit_from_bytes``
    bytes, the one with the largest ``page_id`` is the response, and the others
    are revisits of it. A NULL html is an empty payload; a NULL url is left
    out; line ends in a url are percent-encoded. Rows with one ``page_id`` are
    all written, under one record id. An empty table gives no records. Other
    columns are ignored.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), payload.alias("payload"))
    digested = rows.select("page_id", F.sha1("payload").alias("sha1")).where(F.octet_length("payload") >= revisit_from_bytes)
    shared = digested.groupBy("sha1").agg(F.max("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    # As a written table its size is known, and Spark only moves the pages if it is large.
    shared = stored(shared, "shared-payloads")
    revisit = F.coalesce(F.col("page_id") < F.col("first_id"), F.lit(False)) & (F.octet_length("payload") >= revisit_from_bytes)
    rows = (
        rows.withColumn("sha1", F.sha1("payload"))
        .join(shared, "sha1", "left")
        .withColumn("revisit", revisit)
        .withColumn("uri", F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")))
    )
    page_id = F.col("page_id")
    response = _record_id("response", page_id)
    original = F.when(F.col("revisit"), _record_id("response", F.col("first_id")))
    about = [("WARC-Date", F.lit(date)), ("WARC-Target-URI", F.col("uri"))]
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("payload").cast("string"),
        F.lit(END),
        F.when(F.col("revisit"), F.lit("")).otherwise(F.col("payload")),
    )
    records = [
        _record(
            F.when(F.col("revisit"), F.lit("revisit")).otherwise(F.lit("response")),
            [
                ("WARC-Record-ID", response),
                *about,
                ("WARC-Refers-To", original),
                ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), sha1_base32(F.col("payload")))),
                ("Content-Type", F.lit("application/http;msgtype=response")),
            ],
            http,
        ),
        _record(
            "request",
            [("WARC-Record-ID", _record_id("request", page_id)), *about, ("WARC-Concurrent-To", response), ("Content-Type", F.lit("application/http;msgtype=request"))],
            F.concat(F.lit("GET "), F.coalesce("uri", F.lit("/")), F.lit(" HTTP/1.1" + END)),
        ),
        _record(
            "metadata",
            [("WARC-Record-ID", _record_id("metadata", page_id)), *about, ("WARC-Concurrent-To", response), ("Content-Type", F.lit("application/warc-fields"))],
            F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit("\r\n")),
        ),
    ]
    text = F.concat_ws(END, *records)
    rows.select(text.alias("value")).write.option("lineSep", END).option("compression", "gzip").option(
        "maxRecordsPerFile", pages_per_file
    ).text(path)


def _headers(block: io.BufferedIOBase) -> dict[str, str]:
    """Header lines up to the blank line, by lower-case name."""
    found = {}
    while (line := block.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def _records(archive: io.BufferedIOBase, with_payload: bool) -> Iterator[dict]:
    """The records of one open archive, by their declared lengths."""
    while line := archive.readline():
        if not line.startswith(b"WARC/"):
            if line.strip():
                raise ValueError(f"expected a WARC record, found {line[:40]!r}")
            continue
        head = _headers(archive)
        length = int(head["content-length"])
        payload = archive.read(length)
        if len(payload) < length:
            raise ValueError(f"{head.get('warc-record-id')} is cut short")
        if head.get("content-type", "").startswith("application/http"):
            payload = payload.partition(b"\r\n\r\n")[2]
        yield {
            "record_id": head.get("warc-record-id"),
            "record_type": head.get("warc-type"),
            "concurrent_to": head.get("warc-concurrent-to"),
            "refers_to": head.get("warc-refers-to"),
            "target_uri": head.get("warc-target-uri"),
            "date": head.get("warc-date"),
            "payload_bytes": len(payload),
            "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "payload": payload if with_payload or head.get("warc-type") == "metadata" else None,
        }


def read_records(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Every record of the archives (``.warc`` or gzip) in a folder. Length and
    digest are those of the payload as read, without its HTTP headers. Without
    ``with_payload`` only metadata records carry theirs."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                data = io.BytesIO(content.as_buffer())
                zipped = data.read(2) == b"\x1f\x8b"
                data.seek(0)
                rows, size = [], 0
                for record in _records(io.BufferedReader(gzip.GzipFile(fileobj=data)) if zipped else data, with_payload):
                    rows.append(record)
                    size += 500 + len(record["payload"] or b"")
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORD)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, RECORD)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.{gz,warc,txt}").load(path).select("content")
    columns = ", ".join(f"{f.name} {'long' if f.type == pa.int64() else 'binary' if f.type == pa.binary() else 'string'}" for f in RECORD)
    return files.mapInArrow(parse, columns)


def assemble(records: DataFrame) -> DataFrame:
    """One row for each capture (response or revisit record), with the request
    and metadata records that name it in ``WARC-Concurrent-To`` nested as
    arrays, empty where there are none."""
    captures = records.where(F.col("record_type").isin("response", "revisit")).drop("concurrent_to")
    for kind in ("request", "metadata"):
        parts = F.struct("record_id", "target_uri", "date", F.col("payload").cast("string").alias("text"))
        named = records.where((F.col("record_type") == kind) & F.col("concurrent_to").isNotNull())
        named = named.groupBy(F.col("concurrent_to").alias("record_id")).agg(F.array_sort(F.collect_list(parts)).alias(kind))
        captures = captures.join(named, "record_id", "left").withColumn(kind, F.coalesce(kind, F.array().cast(named.schema[kind].dataType)))
    return captures


def captured_pages(captures: DataFrame) -> DataFrame:
    """The pages behind assembled captures: a revisit has the length and digest
    of the payload it refers to, and that page's id. Without its response in the
    archives, a revisit has neither. No captures give no pages; responses that
    share a record id count as the one with the largest page id."""
    page_id = F.regexp_extract(F.element_at("metadata", 1)["text"], r"page-id: (-?\d+)", 1)
    # A response stands for itself, so that responses spread over tasks by their own ids.
    payload_of = F.when(F.col("record_type") == "revisit", F.col("refers_to")).otherwise(F.col("record_id"))
    pages = captures.select(
        F.nullif(page_id, F.lit("")).cast("long").alias("page_id"), "record_type", "payload_bytes", "payload_digest", payload_of.alias("payload_of")
    )
    originals = pages.where("record_type = 'response'").groupBy("payload_of").agg(F.max(F.struct("page_id", "payload_bytes", "payload_digest")).alias("original"))
    # Read back from a table, this side lets Spark split the revisits of one response.
    originals = stored(originals, "archived-payloads")
    revisit = F.col("record_type") == "revisit"
    resolved = lambda name: F.when(revisit, F.col(f"original.{name}")).otherwise(F.col(name)).alias(name)
    return pages.join(originals, "payload_of", "left").select(
        "page_id", resolved("payload_bytes"), resolved("payload_digest"), "record_type", F.when(revisit, F.col("original.page_id")).alias("refers_to")
    )
