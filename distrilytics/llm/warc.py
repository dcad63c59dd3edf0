"""Web archives: pages written as WARC records, and records read back.

A payload seen before is written once as ``response`` and otherwise as
``revisit``. A record longer than a segment is cut: the first segment keeps
the record's type, the rest are ``continuation`` records that name it as their
origin, and the last one states the total length. Bodies use chunked transfer
framing. Files hold a bounded number of records, so a reading task holds one
small file at a time; segments may lie in different files.

A null page counts as an empty payload. Repeated rows (same page_id and
payload) are each archived. Of a record that can't be restored, ``problem``
says why and its payload is null.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import zlib
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from distrilytics.llm.arrays import slices
from distrilytics.llm.tables import attach, in_batches, new_folder, shared_table

SEGMENT_BYTES = 64 * 1024
RECORDS_A_FILE = 2_000
MIN_REVISIT_BYTES = 1_000
"""Shorter payloads are always written in full."""
_CHUNK = 16 * 1024
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ = ("page_id long, record_type string, payload_digest string, payload_bytes long, payload string, problem string")
_SEGMENT = "record string, segment int, total long, page_id long, payload_digest string, block binary"


def chunked(body: bytes) -> bytes:
    """The body in chunked transfer framing."""
    parts = [b"%x\r\n%b\r\n" % (len(part), part) for part in (body[i:i + _CHUNK] for i in range(0, len(body), _CHUNK))]
    return b"".join(parts) + b"0\r\n\r\n"


def unchunked(framed: bytes) -> bytes:
    """The body of a chunked message; raises ValueError if the framing is broken."""
    parts, at = [], 0
    while True:
        end = framed.index(b"\r\n", at)
        size = int(framed[at:end].split(b";")[0], 16)
        at = end + 2
        if size == 0:
            return b"".join(parts)
        if framed[at + size:at + size + 2] != b"\r\n":
            raise ValueError("a chunk does not end where its size says")
        parts.append(framed[at:at + size])
        at += size + 2


def _record(kind: str, record: str, block: bytes, **fields) -> bytes:
    lines = [f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{record}>", "WARC-Date: 1970-01-01T00:00:00Z"]
    lines += [f"WARC-{name.replace('_', '-')}: {value}" for name, value in fields.items() if value is not None]
    return f"WARC/1.1\r\n{'\r\n'.join(lines)}\r\nContent-Length: {len(block)}\r\n\r\n".encode() + block


def _records_of(page_id, url, html, digest, revisit, segment_bytes: int) -> Iterator[bytes]:
    record = str(uuid.uuid4())
    fields = {"Target_URI": quote(url, safe="!#$&'()*+,/:;=?@[]~%") if url else None,
              "Payload_Digest": f"sha1:{digest}", "Page_ID": page_id}
    if revisit:
        yield _record("revisit", record, _HTTP + b"\r\n", Profile=_PROFILE, **fields)
        return
    block = _HTTP + b"Transfer-Encoding: chunked\r\n\r\n" + chunked((html or "").encode())
    if len(block) <= segment_bytes:
        yield _record("response", record, block, **fields)
        return
    starts = range(0, len(block), segment_bytes)
    yield _record("response", record, block[:segment_bytes], Segment_Number=1, **fields)
    for number, start in enumerate(starts[1:], 2):
        yield _record("continuation", str(uuid.uuid4()), block[start:start + segment_bytes],
                      Segment_Origin_ID=f"<urn:uuid:{record}>", Segment_Number=number,
                      Segment_Total_Length=len(block) if number == len(starts) else None)


def write_archives(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write one record per page below ``path`` as compressed WARC files. Of
    equal payloads of at least ``MIN_REVISIT_BYTES`` the one with the largest
    page_id is the response."""
    html = F.coalesce("html", F.lit(""))
    named = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", F.sha1(html).alias("digest"))
    long = F.octet_length(html) >= MIN_REVISIT_BYTES
    repeated = shared_table(named.filter(long).groupBy("digest").agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n"))
                            .filter("n > 1").select("digest", "holder"))
    # Without any page_id in a group there is no holder, and all of it is written in full.
    revisit = F.coalesce(~F.col("page_id").eqNullSafe(F.col("holder")) & F.col("holder").isNotNull(), F.lit(False))
    marked = attach(named, repeated, ["digest"]).withColumn("revisit", revisit)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            columns = [batch.column(c).to_pylist() for c in ("page_id", "url", "html", "digest", "revisit")]
            yield pa.RecordBatch.from_arrays([pa.array(
                [r for row in zip(*columns) for r in _records_of(*row, segment_bytes)], pa.binary())], names=["value"])

    (marked.select("page_id", "url", "html", "digest", "revisit").transform(in_batches, write, "value binary")
     .select(F.col("value").cast("string")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_A_FILE).text(path))


def _parse(content: bytes) -> Iterator[tuple[dict[bytes, bytes] | None, bytes]]:
    """Header fields (names in lower case) and block of each record of a file,
    which may be compressed as a whole or record by record. Where a file is cut
    off or damaged, its whole records are followed by one without fields."""
    damaged = False
    if content[:2] == b"\x1f\x8b":
        file, parts = gzip.GzipFile(fileobj=io.BytesIO(content)), []
        try:
            while part := file.read1():
                parts.append(part)
        except (EOFError, OSError, zlib.error):
            damaged = True
        content = b"".join(parts)
    at = 0
    while at < len(content):
        try:
            end = content.index(b"\r\n\r\n", at)
            lines = content[at:end].split(b"\r\n")[1:]
            fields = {name.lower(): value.strip() for name, value in (line.split(b":", 1) for line in lines)}
            start = end + 4
            at = start + int(fields[b"content-length"])
        except (ValueError, KeyError):
            at = len(content) + 1
        if at > len(content):
            damaged = True
            break
        yield fields, content[start:at]
        at += 4
    if damaged:
        yield None, b""


def _restored(page_id, kind: str, digest: str | None, block: bytes | None, problem: str | None, with_payload: bool) -> dict:
    """A row of ``_READ`` from a whole record."""
    row = {"page_id": page_id, "record_type": kind, "payload_digest": digest, "payload_bytes": None, "payload": None, "problem": problem}
    if problem is None and kind == "response":
        head, _, body = block.partition(b"\r\n\r\n")
        try:
            body = unchunked(body) if re.search(rb"(?i)\ntransfer-encoding:\s*chunked", head) else body
        except ValueError:
            return row | {"problem": "broken chunks"}
        if digest is not None and hashlib.sha1(body).hexdigest() != digest:
            return row | {"problem": "wrong digest"}
        row |= {"payload_bytes": len(body), "payload_digest": hashlib.sha1(body).hexdigest()}
        if with_payload:
            row["payload"] = body.decode("utf-8", "replace")
    return row


_ROW = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("payload_digest", pa.string()),
                  ("payload_bytes", pa.int64()), ("payload", pa.string()), ("problem", pa.string())])
_PART = pa.schema([("record", pa.string()), ("segment", pa.int32()), ("total", pa.int64()), ("page_id", pa.int64()),
                   ("payload_digest", pa.string()), ("block", pa.binary())])


def _number(fields: dict, name: bytes) -> int | None:
    return int(fields[name]) if name in fields else None


def _digest(fields: dict) -> str | None:
    value = fields.get(b"warc-payload-digest")
    return value.decode().removeprefix("sha1:") if value else None


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per archived page. Whole records are decoded where they are
    read; only segments are shuffled, to meet by the origin's identifier."""
    files = spark.read.format("binaryFile").load(path).select("content")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (c.as_buffer().to_pybytes() for batch in batches for c in batch.column("content")):
            yield pa.RecordBatch.from_pylist(
                [_restored(None, "unknown", None, None, "damaged archive", with_payload) if f is None else
                 _restored(_number(f, b"warc-page-id"), f[b"warc-type"].decode(), _digest(f), block, None, with_payload)
                 for f, block in _parse(content) if f is None or b"warc-segment-number" not in f], schema=_ROW)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (c.as_buffer().to_pybytes() for batch in batches for c in batch.column("content")):
            yield pa.RecordBatch.from_pylist(
                [{"record": f.get(b"warc-segment-origin-id", f[b"warc-record-id"]).decode(),
                  "segment": _number(f, b"warc-segment-number"), "total": _number(f, b"warc-segment-total-length"),
                  "page_id": _number(f, b"warc-page-id"), "payload_digest": _digest(f), "block": block}
                 for f, block in _parse(content) if f is not None and b"warc-segment-number" in f], schema=_PART)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                numbers = [part["segment"] for part in row["parts"]]
                block = b"".join(part["block"] for part in row["parts"])
                problem = ("missing segment" if numbers != list(range(1, len(numbers) + 1)) or row["total"] is None
                           else "wrong length" if len(block) != row["total"] else None)
                yield pa.RecordBatch.from_pylist([_restored(row["page_id"], "response", row["payload_digest"], block, problem,
                                                            with_payload)], schema=_ROW)

    parts = files.transform(in_batches, segments, _SEGMENT).groupBy("record").agg(
        F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts"),  # the segments of one page
        F.max("total").alias("total"), F.max("page_id").alias("page_id"), F.max("payload_digest").alias("payload_digest"))
    return files.transform(in_batches, whole, _READ).union(parts.drop("record").transform(in_batches, join, _READ))


def archive_pages(pages: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Write the pages as archives in the shared folder, read them back and
    resolve revisits through the payload digest. One row per page."""
    path = new_folder(pages.sparkSession)
    write_archives(pages, path, segment_bytes)
    read = shared_table(read_archives(pages.sparkSession, path, with_payload=False).drop("payload"))
    holders = shared_table(attach(read.filter("record_type = 'response'"), shared_table(
        read.filter("record_type = 'revisit'").select("payload_digest").distinct()), ["payload_digest"], "left_semi")
        .groupBy("payload_digest").agg(F.max("page_id").alias("holder"), F.max("payload_bytes").alias("holder_bytes")))
    revisit = F.col("record_type") == "revisit"
    return attach(read, holders, ["payload_digest"]).select(
        "page_id", F.when(revisit, F.col("holder_bytes")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        "payload_digest", "record_type", F.when(revisit, F.col("holder")).alias("refers_to"), "problem")
