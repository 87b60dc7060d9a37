"""Web archives (WARC 1.1): a deduplicating writer and a reader that splits files by byte range.

Every record is a gzip member of its own, as the format asks, so a reader can start at any
member. A page whose payload was already stored becomes a short ``revisit`` record that names
the first one. The reader cuts each file into byte ranges. The task of a range looks for the
gzip magic number, decodes the beginning of each candidate member and takes it for a record
only if a WARC header comes out; it owns the records that start in its range and reads the
last of them to its end, beyond the range. Bytes that only look like a member are passed over.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyarrow import NativeFile
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accrue.llm.shared import read_table, work_folder
from accrue.llm.store import open_input, open_output

GZIP_MAGIC = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "1970-01-01T00:00:00Z"
LEAST_REVISIT = 100
NO_ID = 1 << 64
CHUNK = 1 << 20


def record_id(page_id: int | None) -> str:
    """The record's name: a UUID that holds the page id, or one beyond all page ids for none."""
    return f"<urn:uuid:{uuid.UUID(int=NO_ID if page_id is None else page_id % NO_ID)}>"


def page_of(name: str | None) -> int | None:
    """The page id in a record's name."""
    value = uuid.UUID(name.strip("<>")).int if name else NO_ID
    return None if value == NO_ID else value - NO_ID if value >= NO_ID >> 1 else value


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool) -> bytes:
    """One compressed record; a revisit has the HTTP header but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    encoded = base64.b32encode(bytes.fromhex(digest)).decode().rstrip("=")
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", record_id(page_id)),
        ("WARC-Date", DATE),
        ("WARC-Target-URI", re.sub(r"\s", "", url or "")),
        ("WARC-Payload-Digest", f"sha256:{encoded}"),
        *([("WARC-Refers-To", record_id(refers_to)), ("WARC-Profile", PROFILE)] if revisit else []),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``); returns the files as ``path``, ``n_bytes``.

    Of equal payloads of at least 100 bytes the one with the smallest ``page_id`` is stored
    and the others revisit it. A null html is an empty payload. Rows that repeat the smallest id
    are all stored, and so are rows without an id if no equal page has one.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    first = (
        rows.where(F.octet_length("payload") >= LEAST_REVISIT)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("digest", "first_id")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, size = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0
        with open_output(path) as file:
            for batch in batches:
                for row in range(batch.num_rows):
                    page_id, url, body, digest, first_id = (column[row].as_py() for column in batch.columns)
                    revisit = first_id is not None and page_id != first_id
                    size += file.write(record(page_id, url, body, digest, first_id, revisit))
        yield pa.RecordBatch.from_pydict({"path": [path], "n_bytes": [size]})

    matched = rows.join(first, "digest", "left").select("page_id", "url", "payload", "digest", "first_id")
    files = matched.mapInArrow(write, "path string, n_bytes long")
    files.write.parquet(f"{folder}/manifest")  # only files of tasks that ended well
    return pages.sparkSession.read.parquet(f"{folder}/manifest").where("n_bytes > 0")


def _member(file: NativeFile, at: int, ahead: bytes) -> tuple[bytes, int] | None:
    """The content and end of the record that starts at a position, or None if none does.

    ``ahead`` holds the file's bytes from there on, as far as they were read already.
    """
    unpacker = zlib.decompressobj(31)
    try:
        begun = unpacker.decompress(ahead[:512], 64)
        if not begun.startswith(VERSION):
            return None
        unpacker = zlib.decompressobj(31)
        parts, position = [unpacker.decompress(ahead)], at + len(ahead)
        while not unpacker.eof:
            file.seek(position)
            more = file.read(CHUNK)
            if not more:
                return None
            parts.append(unpacker.decompress(more))
            position += len(more)
    except zlib.error:
        return None
    return b"".join(parts), position - len(unpacker.unused_data)


def records_from(path: str, start: int, end: int) -> Iterator[bytes]:
    """Content of the records that start in a byte range of a file."""
    with open_input(path) as file:
        at, window, window_at = start, b"", start
        while at < end:
            if at + 512 > window_at + len(window) and window_at + len(window) < file.size() or at < window_at:
                file.seek(at)
                window, window_at = file.read(CHUNK), at
            found = window.find(GZIP_MAGIC, at - window_at)
            if found < 0:
                at = max(at + 1, window_at + len(window) - len(GZIP_MAGIC) + 1)
                if window_at + len(window) >= file.size():
                    return
                continue
            if window_at + found >= end:
                return
            if found > at - window_at:
                at = window_at + found
                continue
            if member := _member(file, at, window[found:]):
                content, at = member
                yield content
            else:
                at += 1


def parse(content: bytes) -> tuple:
    """Page id, url, payload size, digest, type and referred page of a record.

    The payload of a response is hashed again; a digest that differs from the header's raises ValueError.
    """
    head, _, block = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    encoded = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    digest = base64.b32decode(encoded + "=" * (-len(encoded) % 8)).hex()
    kind = fields["WARC-Type"]
    if kind == "response" and (len(payload), hashlib.sha256(payload).hexdigest()) != (size, digest):
        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its header")
    refers_to = page_of(fields["WARC-Refers-To"]) if kind == "revisit" else None
    return page_of(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], size, digest, kind, refers_to


def read_archives(files: DataFrame, range_bytes: int = 16 << 20) -> DataFrame:
    """Describe every record of archives given as ``path`` and ``n_bytes``, in byte ranges of ``range_bytes``."""
    starts = F.sequence(F.lit(0).cast("long"), F.col("n_bytes") - 1, F.lit(range_bytes).cast("long"))
    ranges = files.select("path", F.explode(starts).alias("start"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        for batch in batches:
            for path, start in batch.itertuples(index=False):
                rows = [parse(content) for content in records_from(path, start, start + range_bytes)]
                yield pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})

    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return ranges.repartition(max(1, ranges.count())).mapInPandas(read, schema)


def archive_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages, then list what the archives hold."""
    return read_archives(write_archives(read_table(spark, source_dir, "pages"), work_folder(spark, "archives"))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
