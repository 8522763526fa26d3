"""Write web pages as WARC archives and read them back in chunks.

A record never has to fit in memory as a whole.  Writer and reader handle it as a series of
chunks, each with the record's identifier and its own number, and the reader carries the payload's
length and digest from chunk to chunk.  Chunks end with a line, because Spark's text files are
written and read by lines; so any tool that knows WARC can read the archives.

Equal payloads are stored once: the other records are revisits that refer to that one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.tables import read_table
from tickvault.session import run_folder

CHUNK_BYTES = 1 << 16
#: Payloads below this size are stored each time.
SHARED_FROM = 1000
_ROWS_AT_ONCE = 256
_CHUNK = pa.schema(
    [
        ("record_id", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.string()),
        ("chunk", pa.int64()),
        ("content", pa.binary()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("last", pa.bool_()),
    ]
)


def record_head(page_id: int | None, url: str | None, size: int, digest: str, refers_to: int | None, date: str) -> bytes:
    """All of a record that comes before its payload; a revisit has no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    revisit = refers_to is not None
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or 'about:blank', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(http) + (0 if revisit else size)}",
    ]
    if revisit:
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        lines.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
    return ("\r\n".join(lines) + "\r\n\r\n" + http).encode()


def line_chunks(head: bytes, payload: bytes) -> Iterator[bytes]:
    """The record in chunks that each end with a line, less its line feed.

    A line longer than a chunk stays whole.
    """
    yield head[:-1]
    start = 0
    while (end := payload.find(b"\n", start + CHUNK_BYTES)) >= 0:
        yield payload[start:end]
        start = end + 1
    yield payload[start:] + b"\r\n\r"


def write_archives(pages: DataFrame, folder: str, date: str | None = None) -> None:
    """Write ``page_id``, ``url`` and ``html`` as compressed archives, one per task.

    Of the pages with an equal payload of 1000 bytes or more, the one with the largest page_id
    holds it and the others refer to it; a page without an id refers to it too.  A null html is an
    empty payload.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"))
    pages = pages.select("*", F.octet_length("html").alias("size"), F.sha1("html").alias("digest"))
    # Small payloads are never shared, so equal ones need not meet in one task.
    meets = F.when(F.col("size") >= SHARED_FROM, F.col("digest")).otherwise(F.col("page_id").cast("string"))
    holders = (
        pages.where(F.col("size") >= SHARED_FROM)
        .groupBy("digest")
        .agg(F.max("page_id").alias("holder"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select(F.col("digest").alias("meets"), "holder")
    )
    other = F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder"))
    records = pages.withColumn("meets", meets).join(holders, "meets", "left")
    records = records.select("page_id", "url", "size", "digest", other.alias("refers_to"), "html")
    records = records.withColumn("html", F.when(F.col("refers_to").isNull(), F.col("html")))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                page_id, url, size, digest, refers_to, payload = (value.as_py() for value in row)
                chunks = line_chunks(record_head(page_id, url, size, digest, refers_to, date), payload or b"")
                for chunk in chunks:
                    yield pa.RecordBatch.from_arrays([pa.array([chunk], pa.binary())], names=["value"])

    lines = records.mapInArrow(written, "value binary").select(F.col("value").cast("string"))
    lines.write.option("lineSep", "\n").option("compression", "gzip").text(folder)


class RecordReader:
    """Turns the lines of an archive into rows of ``_CHUNK``; keeps one chunk at a time."""

    def __init__(self) -> None:
        self._left = None
        self._head: list[bytes] = []

    def rows(self, lines: Iterable[bytes]) -> Iterator[tuple]:
        for line in lines:
            line += b"\n"
            if self._left is None:
                yield from self._header(line)
            else:
                yield from self._block(line)

    def _header(self, line: bytes) -> Iterator[tuple]:
        if line != b"\r\n":
            self._head.append(line)
        elif self._head:
            fields = dict(one.decode().rstrip("\r\n").split(": ", 1) for one in self._head[1:])
            self._head = []
            self._left = int(fields["Content-Length"])
            self._fields, self._http, self._in_payload = fields, {}, False
            self._hash, self._size, self._chunk, self._held = hashlib.sha1(), 0, 0, []
        return iter(())

    def _block(self, line: bytes) -> Iterator[tuple]:
        own = line[: self._left]
        self._left -= len(own)
        if self._in_payload:
            self._held.append(own)
            self._size += len(own)
            self._hash.update(own)
        elif own == b"\r\n":
            self._in_payload = True
        elif b": " in own:
            name, value = own.decode().rstrip("\r\n").split(": ", 1)
            self._http[name] = value
        if not self._left:
            yield self._row(last=True)
            self._left = None
        elif sum(map(len, self._held)) >= CHUNK_BYTES:
            yield self._row(last=False)

    def _row(self, last: bool) -> tuple:
        content, self._held = b"".join(self._held), []
        self._chunk += 1
        kind, size, digest = self._fields["WARC-Type"], self._size, self._hash.hexdigest()
        if kind == "revisit":
            size, digest = int(self._http["Content-Length"]), self._fields["WARC-Payload-Digest"].removeprefix("sha1:")
        return (
            self._fields["WARC-Record-ID"], kind, self._fields.get("WARC-Refers-To"), self._chunk - 1, content, size,
            digest, last,
        )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per chunk of each record in archives that ``write_archives`` wrote.

    ``payload_bytes`` and ``payload_digest`` (SHA-1) cover the payload up to and with this chunk;
    those of the ``last`` chunk cover all of it.  A revisit has one chunk without content, with
    the length and digest of the payload that it refers to.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = RecordReader()
        for batch in batches:
            found = []
            for row in reader.rows(line.as_py() for line in batch.column("value")):
                found.append(dict(zip(_CHUNK.names, row)))
                if len(found) >= _ROWS_AT_ONCE:
                    yield pa.RecordBatch.from_pylist(found, _CHUNK)
                    found = []
            yield pa.RecordBatch.from_pylist(found, _CHUNK)

    lines = spark.read.option("lineSep", "\n").text(folder).select(F.col("value").cast("binary"))
    return lines.mapInArrow(
        read,
        "record_id string, record_type string, refers_to string, chunk long, content binary, "
        "payload_bytes long, payload_digest string, last boolean",
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all ``pages``, read the archives back and describe each record's payload."""
    folder = run_folder(spark, "warc")
    write_archives(read_table(spark, tables_dir, "pages"), folder)

    def page(name: str):
        return F.regexp_extract(name, r"urn:page:(-?\d+)", 1).try_cast("long")

    return read_archives(spark, folder).where("last").select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
    )
