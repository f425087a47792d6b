"""Web archives: writing pages as WARC records and reading them back in parallel.

Every record is a gzip member of its own. A reading task takes a range of
bytes, looks for the start of a member, makes sure that it inflates to a
record's header, and reads all records that start within its range.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Bytes of an archive that one task reads.
SPLIT_BYTES = 32 << 20
_READ = 1 << 20
_MAGIC = b"\x1f\x8b\x08"
_EMPTY_MEMBER = zlib.compressobj(9, zlib.DEFLATED, 31).flush()
_IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def _record(page_id: int, url: str | None, payload: bytes, first: int, date: str) -> bytes:
    """One record; a revisit keeps the HTTP header and leaves out the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    revisit = first != page_id
    body = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body += b"" if revisit else payload
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}",
        *([f"WARC-Target-URI: {uri}"] if url is not None else []),
        f"WARC-Payload-Digest: sha1:{digest}",
        *([f"WARC-Refers-To: <urn:page:{first}>", f"WARC-Profile: {_IDENTICAL}"] if revisit else []),
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def _members(date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(c.to_pylist() for c in batch.columns), strict=True)
            members = []
            for page_id, url, payload, first in rows:
                pack = zlib.compressobj(6, zlib.DEFLATED, 31)
                member = pack.compress(_record(page_id, url, payload, first, date)) + pack.flush()
                # A member ends with its length, whose last byte is 0 below 16 MiB.
                members.append(member[:-1] if member[-1] == 0 else member + _EMPTY_MEMBER[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["member"])

    return run


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z") -> None:
    """Write ``page_id, url, html`` as WARC files into the new folder ``folder``.

    The payload is the page in UTF-8 (null: empty). Of pages with equal
    payloads the one with the smallest id is a response, the others revisit
    it. Spark's text writer puts the bytes down, so any file system it reaches
    will do: it ends each row with a separator, here the zero byte that every
    member ends with.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"))
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    firsts = pages.groupBy("digest").agg(F.min("page_id").alias("first"))
    members = pages.join(firsts, "digest").select("page_id", "url", "payload", "first").mapInArrow(_members(date), "member binary")
    members.select(F.col("member").cast("string")).write.option("lineSep", "\0").text(folder)


class _Source:
    """Bytes of a file from any position, read as needed."""

    def __init__(self, uri: str):
        system, path = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))
        self.file, self.at, self.data = system.open_input_file(path), 0, b""

    def seek(self, at: int) -> None:
        """Drop what lies before ``at``."""
        if not self.at <= at <= self.at + len(self.data):
            self.data = b""
        self.data, self.at = self.data[at - self.at :] if self.data else b"", at

    def more(self) -> bytes:
        """The next bytes of the file; they are kept until they are passed."""
        self.file.seek(self.at + len(self.data))
        new = self.file.read(_READ)
        self.data += new
        return new


def _inflate(source: _Source) -> tuple[bytes, int] | None:
    """The member at the source's position and its length; None if it isn't a record."""
    unpack = zlib.decompressobj(31)
    out, new = [], source.data or source.more()
    size = checked = 0
    try:
        while new:
            out.append(unpack.decompress(new))
            size += len(out[-1])
            if not checked and size >= 5:
                checked = 1
                if not b"".join(out).startswith(b"WARC/"):
                    return None
            if unpack.eof:
                return (b"".join(out), len(source.data) - len(unpack.unused_data)) if checked else None
            new = source.more()
    except zlib.error:
        pass
    return None


def _parsed(record: bytes) -> tuple:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(re.split(r":\s*", line, maxsplit=1) for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    fields = {k.lower(): v for k, v in fields.items()}
    number = lambda name: int(m[1]) if (m := re.search(r"urn:page:(-?\d+)", fields.get(name, ""))) else None
    block = block[: int(fields["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    length = re.search(rb"(?im)^content-length:\s*(\d+)", http)
    kind = fields["warc-type"]
    size = int(length[1]) if kind == "revisit" and length else len(payload)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    return number("warc-record-id"), fields.get("warc-target-uri"), kind, number("warc-refers-to"), size, digest, payload


def records_in_range(uri: str, start: int, end: int) -> Iterator[tuple]:
    """Records of one archive that start at ``start`` or later and before ``end``."""
    source = _Source(uri)
    source.seek(start)
    while source.at < end:
        while len(source.data) < len(_MAGIC) and source.more():
            pass
        found = source.data.find(_MAGIC)
        if found < 0:
            if not source.data or len(source.data) < len(_MAGIC):
                return
            source.seek(source.at + len(source.data) - len(_MAGIC) + 1)
            if not source.more():
                return
            continue
        source.seek(source.at + found)
        if source.at >= end:
            return
        member = _inflate(source)
        if member:
            yield _parsed(member[0])
        source.seek(source.at + (member[1] if member else 1))


def read_archives(spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """All records of the archives in ``folder``, each read by the task it starts in.

    Returns ``page_id, url, record_type, refers_to, payload_bytes,
    payload_digest, payload``. A revisit states size and digest of the full
    payload and has an empty ``payload`` itself.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
        schema = pa.schema([*schema, ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
        for batch in batches:
            for path, start, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rows, size = [], 0
                for row in records_in_range(path, start, end):
                    rows.append(row)
                    size += len(row[-1])
                    if size > 8 * _READ or len(rows) > 5000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)

    files = spark.read.format("binaryFile").load(folder).select("path", "length").where("length > 0")
    starts = files.select("path", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes).cast("long"))).alias("start"))
    ranges = starts.select("path", "start", F.least(F.col("start") + split_bytes, "length").alias("end"))
    return ranges.repartitionByRange(max(ranges.count(), 1), "path", "start").mapInArrow(run, _RECORD)
