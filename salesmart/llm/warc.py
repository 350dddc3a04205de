"""WARC archives: one gzip member per record, written by tasks and read back record by record.

Pages with equal payloads are stored once. The page with the largest id is a ``response`` record, and
the others are ``revisit`` records that refer to it. The reader decompresses step by step, frames each
record by its content length and checks both digests, so it never holds more than one record.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import files
from salesmart.llm.files import one_file_per_task
from salesmart.llm.workspace import Workspace

ARCHIVE_BYTES = 256 << 20
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
            "payload_digest string, payload binary")


def digest(data: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _head(lines: list[tuple[str, object]]) -> bytes:
    return "".join(f"{name}: {value}\r\n" for name, value in lines if value is not None).encode() + b"\r\n"


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record as a gzip member of its own."""
    http = b"HTTP/1.1 200 OK\r\n" + _head([
        ("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload))])
    block = http if refers_to is not None else http + payload
    head = b"WARC/1.1\r\n" + _head([
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<urn:page:{page_id}>"),
        ("WARC-Date", "1970-01-01T00:00:00Z"),
        ("WARC-Target-URI", None if url is None else url.replace("\r", "%0D").replace("\n", "%0A")),
        ("WARC-Refers-To", None if refers_to is None else f"<urn:page:{refers_to}>"),
        ("WARC-Profile", None if refers_to is None else _REVISIT),
        ("WARC-Payload-Digest", f"sha1:{digest(payload)}"),
        ("WARC-Block-Digest", f"sha1:{digest(block)}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", len(block))])
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


def _members(source) -> Iterator[bytearray]:
    """The content of each gzip member of a stream."""
    unpacker, content, rest = zlib.decompressobj(31), bytearray(), b""
    while rest or (rest := source.read(1 << 18)):
        content += unpacker.decompress(rest)
        rest = unpacker.unused_data
        if unpacker.eof:
            yield content
            unpacker, content = zlib.decompressobj(31), bytearray()
    if content:
        raise ValueError("the archive ends inside a record")


def _fields(head: bytes) -> dict[str, str]:
    return {name.lower(): value.strip() for name, _, value in
            (line.partition(":") for line in head.decode().split("\r\n")[1:])}


def records(source) -> Iterator[dict]:
    """The records of an archive, in order. A broken frame or a wrong digest is an error."""
    for content in _members(source):
        end = content.index(b"\r\n\r\n")
        head = _fields(bytes(content[:end]))
        size = int(head["content-length"])
        block = bytes(content[end + 4 : end + 4 + size])
        if len(block) != size or content[end + 4 + size :] != b"\r\n\r\n":
            raise ValueError(f"record {head['warc-record-id']} does not have its declared length")
        http, _, payload = block.partition(b"\r\n\r\n")
        named, revisit = head["warc-payload-digest"].removeprefix("sha1:"), head["warc-type"] == "revisit"
        if f"sha1:{digest(block)}" != head["warc-block-digest"] or not revisit and digest(payload) != named:
            raise ValueError(f"record {head['warc-record-id']} does not match its digest")
        number = lambda name: int(head[name].split(":")[-1].rstrip(">")) if name in head else None
        yield {"page_id": number("warc-record-id"), "url": head.get("warc-target-uri"),
               "record_type": head["warc-type"], "refers_to": number("warc-refers-to"),
               "payload_bytes": int(_fields(http)["content-length"]), "payload_digest": named,
               "payload": None if revisit else payload}


def _write(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, held, count = None, None, 0, 0
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None:
                    path, held, count = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = files.create(path)
                data = record(page_id, url, (html or "").encode(), refers_to)
                out.write(data)
                held, count = held + len(data), count + 1
                if held >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [path], "n_records": [count]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "n_records": [count]})
    return run


def _read(with_payload: bool):
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("payload", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, held = [], 0
                with files.read(path) as source:
                    for row in records(source):
                        if not with_payload:
                            row["payload"] = None
                        rows.append(row)
                        held += len(row["payload"] or b"") + 200
                        if held > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)
    return run


def write_warc(spark: SparkSession, pages: DataFrame, folder: str, revisit_bytes: int = 0,
               id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Write one record per page to archives under ``folder``; returns ``path`` and ``n_records``.

    Payloads are the html in UTF-8, empty for null. Equal payloads of at least ``revisit_bytes``
    bytes are stored with the largest page id only. A null url has no target field. Rows without an
    id are left out, as nothing could refer to them; a repeated row gives a repeated record.
    """
    space = Workspace(spark, "warc-archives")
    rows = pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(url_column).alias("url"),
                        F.coalesce(html_column, F.lit("")).alias("html")).where("page_id is not null")
    sums = space.write(rows.where(F.octet_length("html") >= revisit_bytes)
                       .select("page_id", F.unhex(F.sha1(F.col("html").cast("binary"))).alias("sum")), "sums")
    first = space.write(sums.groupBy("sum").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("low"))
                        .where("low < refers_to").select("sum", "refers_to"), "shared")
    revisits = space.write(sums.join(first, "sum").where("page_id < refers_to")
                           .select("page_id", "refers_to").distinct(), "revisits")
    written = space.write(rows.join(revisits, "page_id", "left").select("page_id", "url", "html", "refers_to")
                          .mapInArrow(_write(folder), "path string, n_records long"), "archives")
    space.drop("sums", "shared", "revisits")
    return written


def read_warc(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read archives by their ``path``: one row per record, with the payload of responses if asked for."""
    return one_file_per_task(archives.select("path")).mapInArrow(_read(with_payload), _RECORDS)
