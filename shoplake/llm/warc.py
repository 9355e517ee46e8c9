"""Write web pages to WARC archives and read them back.

An archive is a sequence of gzip members, one per record, so that a reader
needs to hold only one record.  A page whose body equals that of a page with a
smaller id is written as a revisit: its HTTP header without the body.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.tables import by_bytes, stored

WARC_DATE = "2024-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID_PREFIX = "urn:x-page:"

RECORD_SCHEMA = (
    "page_id string, url string, record_type string, refers_to string,"
    " payload_bytes bigint, payload_digest string, payload binary"
)


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _name(page_id: str) -> str:
    return f"<{ID_PREFIX}{quote(page_id, safe='')}>"


def record(page_id: str | None, url: str | None, body: bytes, refers_to: str | None) -> bytes:
    """One WARC record, compressed as gzip members whose last byte is zero.

    The last byte of a gzip member is the top byte of its length; after a
    record of 16 MB or more, an empty member follows to end on zero."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(body)}\r\n\r\n"
    block = http.encode() + (body if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _name(page_id) if page_id is not None else None,
        "WARC-Date": WARC_DATE,
        "WARC-Target-URI": quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else None,
        "WARC-Payload-Digest": f"sha1:{sha1_base32(body)}",
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "WARC-Refers-To": _name(refers_to) if refers_to is not None else None,
        "WARC-Profile": REVISIT_PROFILE if refers_to is not None else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    out = b""
    for part in (b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", b""):
        gz = zlib.compressobj(6, zlib.DEFLATED, 31)
        out += gz.compress(part) + gz.flush()
        if out[-1] == 0:
            break
    return out


def members(archive: memoryview, step: int = 1 << 16) -> Iterator[bytes]:
    """The gzip members of an archive one after another, decompressed in steps."""
    at, rest = 0, b""
    while at < len(archive) or rest:
        gz, parts = zlib.decompressobj(31), []
        while not gz.eof:
            if not rest:
                if at >= len(archive):
                    raise ValueError("the archive ends within a record")
                rest, at = bytes(archive[at : at + step]), at + step
            parts.append(gz.decompress(rest))
            rest = gz.unused_data
        if data := b"".join(parts):
            yield data


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines) if k}


def parse(data: bytes) -> dict:
    """A record's fields and payload; its digests and length must be right."""
    head, end, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    size = int(fields["content-length"])
    block = rest[:size]
    if not (head.startswith(b"WARC/") and end and len(block) == size and rest[size:] == b"\r\n\r\n"):
        raise ValueError(f"not a whole WARC record: {head[:200]!r}")
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    if fields["warc-block-digest"] != f"sha1:{sha1_base32(block)}" or not revisit and digest != sha1_base32(payload):
        raise ValueError(f"a digest of record {fields.get('warc-record-id')} is wrong")
    page = lambda name: unquote(x[1]) if (x := re.fullmatch(f"<{ID_PREFIX}(.*)>", fields.get(name, ""))) else None
    return {
        "page_id": page("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "refers_to": page("warc-refers-to"),
        "payload_bytes": int(_fields(http)["content-length"]),
        "payload_digest": digest,
        "payload": None if revisit else payload,
    }


def write_archives(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    body_col: str = "html",
    min_revisit_bytes: int = 0,
    archive_bytes: int = 1 << 26,
) -> None:
    """Write one record per row to archives below ``path``.

    An archive ends with the record that brings it to ``archive_bytes``, so that
    a reader can hold it, however long the pages are.

    Of rows with equal bodies of at least ``min_revisit_bytes``, the one with
    the smallest id is a response and the others revisit it.  A NULL body is
    empty.  A row with a NULL id is always a response."""
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"),
        F.coalesce(F.col(body_col).cast("string"), F.lit("")).alias("body"),
    )
    keys = rows.filter(F.octet_length("body") >= min_revisit_bytes).select("id", F.sha1("body").alias("digest"))
    # Stored, so that the join below may split a body that most pages share.
    repeated = stored(
        keys.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1"),
        "repeated-bodies",
    )
    revisits = stored(
        keys.join(repeated, "digest").filter(F.col("id") != F.col("first"))
        .select("id", "digest", F.col("first").cast("string").alias("first")).distinct(),
        "revisits",
    )

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = 0
        for batch in by_bytes(batches, 2):
            # Without the zero that ends each record: the writer puts it
            # there as its line separator.
            out = [record(r["id"], r["url"], r["body"].encode(), r["first"])[:-1] for r in batch.to_pylist()]
            upto = written + np.cumsum([0, *(len(r) + 1 for r in out)])
            written = int(upto[-1])
            archive = pa.array(upto[:-1] // archive_bytes, pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary()), archive], names=["record", "archive"])

    (
        # By body too: rows that repeat an id may differ in it.
        rows.withColumn("digest", F.sha1("body")).join(revisits, ["id", "digest"], "left")
        .select(F.col("id").cast("string").alias("id"), "url", "body", "first")
        .mapInArrow(compress, "record binary, archive long")
        .select(F.col("record").cast("string"), "archive")
        .write.option("lineSep", "\0").partitionBy("archive").text(path)
    )


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all archives below ``path``, with digests verified.

    payload_bytes and payload_digest of a revisit are those of the page it
    stands for; its payload is NULL, as all are without ``payloads``.  A
    damaged record fails the job."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows: list[dict] = []
                held = 0
                for data in members(memoryview(content.as_buffer())):
                    rows.append(parse(data))
                    if not payloads:
                        rows[-1]["payload"] = None
                    held += len(rows[-1]["payload"] or b"")
                    if len(rows) == 256 or held > 1 << 22:
                        yield pa.RecordBatch.from_pylist(rows, schema=arrow)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    text, long = pa.string(), pa.int64()
    arrow = pa.schema(
        [("page_id", text), ("url", text), ("record_type", text), ("refers_to", text),
         ("payload_bytes", long), ("payload_digest", text), ("payload", pa.binary())]
    )
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(read, RECORD_SCHEMA)
