"""Writes web pages to WARC archives and reads archives back.

An archive is a series of gzip members, one per record. The reader goes through
it once from the front: it decompresses piece by piece, cuts records by their
content length and checks payload digests. Archives are written and read by
Spark itself, so they can lie in any store that Spark reaches. A blank gzip
member, which decompresses to nothing, parts the records in the files.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficflow.llm.common import shared_path, table

#: An empty gzip member: header, an empty deflate block, and zero for checksum and length.
BLANK = bytes.fromhex("1f8b0800000000000003" "0300" "00000000" "00000000")
RECORD_FIELDS = ("record_id string, record_type string, uri string, refers_to string, "
                 "payload_bytes long, payload_digest string, verified boolean, payload binary")


def payload_digest(payload: bytes) -> str:
    """The SHA-1 of a payload in base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_record(page: object, uri: str | None, payload: bytes, refers_to: object, date: str) -> bytes:
    """One gzip member with a response record, or a revisit record if ``refers_to`` names a page."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<urn:page:{'' if page is None else page}>"),
        ("WARC-Date", date),
        ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if uri is not None:
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri)))
    if revisit:
        fields.append(("WARC-Refers-To", f"<urn:page:{refers_to}>"))
        fields.append(("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return gzip.compress(head.encode("utf-8", "replace") + block + b"\r\n\r\n", 6, mtime=0)


def members(pieces: Iterator[bytes]) -> Iterator[bytearray]:
    """The content of each gzip member of a stream, decompressed as the pieces come in."""
    unpack, content = zlib.decompressobj(31), bytearray()
    begun = False
    for piece in pieces:
        while piece:
            begun = True
            content += unpack.decompress(piece)
            piece = unpack.unused_data
            if unpack.eof:
                yield content
                unpack, content, begun = zlib.decompressobj(31), bytearray(), False
    if begun:
        raise ValueError("the archive ends within a record")


def read_records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], memoryview]]:
    """Header fields, names in lower case, and block of every record of a stream."""
    for content in members(pieces):
        at = 0
        while at < len(content):
            end = content.find(b"\r\n\r\n", at)
            if end < 0 or not content.startswith(b"WARC/", at):
                raise ValueError("this is no WARC record")
            lines = bytes(content[at:end]).decode("utf-8", "replace").split("\r\n")[1:]
            fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
            size = int(fields["content-length"])
            if len(content) < end + 8 + size:
                raise ValueError("a record is shorter than its content length")
            yield fields, memoryview(content)[end + 4:end + 4 + size]
            at = end + 8 + size


def _describe(fields: dict[str, str], block: memoryview, keep: bool) -> tuple:
    head, _, payload = bytes(block).partition(b"\r\n\r\n")
    length = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", head)
    digest = fields.get("warc-payload-digest", "").partition(":")[2]
    revisit = fields.get("warc-type") == "revisit"
    return (
        fields.get("warc-record-id"), fields.get("warc-type"), fields.get("warc-target-uri"),
        fields.get("warc-refers-to"), int(length[1]) if revisit and length else len(payload), digest,
        None if revisit else payload_digest(payload) == digest, payload if keep and not revisit else None,
    )


def read_warc(spark: SparkSession, path: str, payloads: bool = True, piece: int = 1 << 16) -> DataFrame:
    """The records of all archives under ``path``, one row each.

    ``verified`` tells whether the payload has the digest its header names; a
    revisit record has no payload of its own, so there it is null. A damaged
    archive raises an error.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [f.split()[0] for f in RECORD_FIELDS.split(", ")]
        for batch in batches:
            for content in batch["content"]:
                pieces = (content[i:i + piece] for i in range(0, len(content), piece))
                rows, size = [], 0
                for fields, block in read_records(pieces):
                    rows.append(_describe(fields, block, payloads))
                    size += len(rows[-1][-1] or b"") + 300
                    if size > 8 << 20:
                        yield pd.DataFrame(rows, columns=names)
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=names)

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(read, RECORD_FIELDS)


def write_warc(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z", revisit_bytes: int = 0) -> None:
    """Write one record per row of ``pages`` (``page_id, url, html``) under ``path``.

    Of the pages with the same payload of ``revisit_bytes`` or more, the one with
    the smallest id holds it and the others refer to it. A null html is an empty
    payload, a null url is left out, and a page without an id is always written
    in full. Repeated rows and extra columns do no harm.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    keys = pages.select("page_id", F.sha1(html).alias("digest")).where(F.length(html) >= revisit_bytes)
    first = keys.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    again = keys.join(first, "digest").where("page_id <> first").select(
        F.col("page_id").alias("again_id"), F.col("digest").alias("again_digest"), "first").distinct()
    rows = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("digest")).join(
        again, (F.col("page_id") == F.col("again_id")) & (F.col("digest") == F.col("again_digest")), "left")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"record": [
                make_record(page or None, url, bytes(payload), refers_to or None, date)
                for page, url, payload, refers_to in zip(*(batch[c] for c in batch.columns))
            ]})

    records = rows.select(
        F.col("page_id").cast("string"), "url", "html", F.col("first").cast("string")).mapInPandas(pack, "record binary")
    records.select(F.col("record").cast("string")).write.option("encoding", "ISO-8859-1").option(
        "lineSep", BLANK.decode("latin-1")).text(path)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back and describe each page's record."""
    path = shared_path(spark, "warc")
    write_warc(table(spark, folder, "pages"), path)
    page = F.nullif(F.regexp_extract("record_id", r"^<urn:page:(-?\d+)>$", 1), F.lit("")).cast("long")
    target = F.nullif(F.regexp_extract(F.coalesce("refers_to", F.lit("")), r"^<urn:page:(-?\d+)>$", 1), F.lit(""))
    checked = F.when(F.coalesce("verified", F.lit(True)), F.col("payload_digest")).otherwise(
        F.raise_error(F.lit("a payload does not have its record's digest")))
    return read_warc(spark, path, payloads=False).select(
        page.alias("page_id"), "payload_bytes", checked.alias("payload_digest"), "record_type",
        target.cast("long").alias("refers_to"),
    )
