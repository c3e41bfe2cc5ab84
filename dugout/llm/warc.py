"""WARC archives: writing web pages as records and reading them back, damage included.

Each record is a gzip member of its own.  The reader checks every member and
record; where a check fails, it looks for the next valid member (or, in plain
archives, the next version line), goes on from there and reports the bytes in
between as a gap.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.llm.stored import stored
from dugout.sources.sinks import new_run_folder, shared_folder

VERSION = b"WARC/1.1"
MEMBER = b"\x1f\x8b\x08"
#: An empty gzip member, which separates records in an archive file.
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
#: Records of one archive file, so that a task can hold a file.
FILE_RECORDS = 5_000
_STEP = 1 << 14
_LENGTH = re.compile(rb"(?i)^content-length:[ \t]*(\d+)[ \t]*\r?$", re.M)


class Piece(NamedTuple):
    """A record (headers and content) or, where headers is None, a gap; with its place in the archive."""

    start: int
    end: int
    headers: dict[str, str] | None
    content: bytes


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(headers: dict[str, str], content: bytes) -> bytes:
    """One record as bytes."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return VERSION + b"\r\n" + lines.encode() + b"Content-Length: %d\r\n\r\n" % len(content) + content + b"\r\n\r\n"


def _parse(data: bytes, at: int) -> tuple[int, dict[str, str], bytes] | None:
    """The record that starts at ``at``: its end, headers and content; None if it isn't whole and valid."""
    if not data.startswith(b"WARC/", at):
        return None
    end = data.find(b"\r\n\r\n", at)
    length = end >= 0 and _LENGTH.search(data, at, end + 1)
    if not length:
        return None
    first, last = end + 4, end + 4 + int(length[1])
    if data[last:last + 4] != b"\r\n\r\n":
        return None
    try:
        lines = data[at:end].decode().split("\r\n")[1:]
    except UnicodeDecodeError:
        return None
    headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    content = data[first:last]
    digest = headers.get("warc-block-digest")
    if digest and digest != f"sha1:{payload_digest(content)}":
        return None
    return last + 4, headers, content


def _member(data: bytes, at: int) -> tuple[int, bytes] | None:
    """The gzip member that starts at ``at``: its end and content; None if its checksum or structure fails."""
    unpack, content = zlib.decompressobj(31), []
    # in short steps, as what follows the member is copied each time
    for start in range(at, len(data), _STEP):
        try:
            content.append(unpack.decompress(data[start:start + _STEP]))
        except zlib.error:
            return None
        if unpack.eof:
            return min(start + _STEP, len(data)) - len(unpack.unused_data), b"".join(content)
    return None


def read_archive(data: bytes, members: bool = True) -> Iterator[Piece]:
    """All records of an archive, plain or gzipped, and the gaps between them.

    Each record in a gzip member has the member's place, and so has one gap if
    some of its content belongs to no record.  Without ``members``, gzipped
    records are not looked for.
    """
    at = gap = 0
    while at < len(data):
        found = None
        if members and data.startswith(MEMBER, at):
            if member := _member(data, at):
                end, content = member
                inner = list(read_archive(content, members=False))
                pieces = [Piece(at, end, p.headers, p.content) for p in inner if p.headers is not None]
                if pieces or not content:
                    found = (end, pieces + [Piece(at, end, None, b"")] * (len(pieces) < len(inner)))
        elif record_here := _parse(data, at):
            found = (record_here[0], [Piece(at, *record_here)])
        if found:
            if gap < at:
                yield Piece(gap, at, None, b"")
            yield from found[1]
            at = gap = found[0]
        else:
            marks = [m for m in (data.find(MEMBER, at + 1) if members else -1, data.find(b"WARC/", at + 1)) if m >= 0]
            at = min(marks, default=len(data))
    if gap < len(data):
        yield Piece(gap, len(data), None, b"")


def _page_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page as a gzipped record; pages that repeat another's payload refer to it and leave the payload out."""
    for batch in batches:
        out = []
        for page in batch.to_pylist():
            payload = (page["html"] or "").encode()
            revisit = page["response_id"] != page["page_id"]
            content = b"" if revisit else payload
            headers = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{_text(page['page_id'])}>",
                       "WARC-Target-URI": "".join((page["url"] or "").splitlines()),
                       "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "WARC-Payload-Length": str(len(payload)),
                       "WARC-Block-Digest": f"sha1:{payload_digest(content)}"}
            if revisit:
                headers |= {"WARC-Refers-To": f"<urn:page:{page['response_id']}>",
                            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
            out.append(gzip.compress(record(headers, content), 6, mtime=0))
        yield pa.record_batch({"record": pa.array(out, pa.binary())})


def _text(value: int | None) -> str:
    return "" if value is None else str(value)


def write_pages(pages: DataFrame, folder: str | None = None) -> str:
    """Write ``pages`` (page_id, url, html) as WARC archives into a new folder and return its path.

    Of pages with the same payload, that with the largest page_id is a
    response and the others are revisits of it.  A null html is an empty
    payload, a null url an empty one; a page without an id is a response that
    nothing refers to; repeated rows with the largest id are all responses.
    """
    folder = folder or new_run_folder(shared_folder(pages.sparkSession), "warc")
    pages = pages.select("page_id", "url", "html", F.sha2(F.coalesce("html", F.lit("")), 256).alias("payload"))
    responses = pages.where("page_id is not null").groupBy("payload").agg(F.max("page_id").alias("response_id"))
    known = pages.join(responses, "payload", "left").withColumn(
        "response_id", F.when(F.col("page_id").isNotNull(), F.col("response_id")))
    # the text writer passes bytes on as they are and puts the separator, here a gzip member, after each
    (known.select("page_id", "url", "html", "response_id").mapInArrow(_page_records, "record binary")
     .select(F.col("record").cast("string").alias("value"))
     .write.mode("errorifexists").option("maxRecordsPerFile", FILE_RECORDS)
     .option("encoding", "ISO-8859-1").option("lineSep", EMPTY_MEMBER.decode("latin-1")).text(folder))
    return folder


_READ = ("archive string, start long, end long, type string, record_id string, refers_to string, uri string,"
         " payload_digest string, payload_bytes long, content binary")


def _read(batches: Iterator[pa.RecordBatch], content: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, data in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
            rows: list[tuple] = []
            for piece in read_archive(data.as_py()):
                h = piece.headers
                rows.append((path, piece.start, piece.end) + (("gap", *[None] * 6) if h is None else (
                    h.get("warc-type"), h.get("warc-record-id"), h.get("warc-refers-to"), h.get("warc-target-uri"),
                    (h.get("warc-payload-digest") or f"sha1:{payload_digest(piece.content)}").removeprefix("sha1:"),
                    int(h.get("warc-payload-length") or len(piece.content)), piece.content if content else None)))
            if rows:
                text, number = pa.string(), pa.int64()
                types = (text, number, number, text, text, text, text, text, number, pa.binary())
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                      [c.split()[0] for c in _READ.split(", ")])


def read_archives(archives: DataFrame, content: bool = True) -> tuple[DataFrame, DataFrame]:
    """Records and quarantined gaps of archive files (path, content), as Spark's ``binaryFile`` source gives them.

    Records: archive, start, end, type, record_id, refers_to, uri,
    payload_digest, payload_bytes and content (null unless asked for).  Gaps:
    archive, start and end of bytes that belong to no valid record.  An empty
    file has neither.
    """
    pieces = stored(archives.select("path", "content").mapInArrow(partial(_read, content=content), _READ), "warc-records")
    return pieces.where("type <> 'gap' or type is null"), pieces.where("type = 'gap'").select("archive", "start", "end")


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write all ``pages`` as archives and list them as read back.

    Returns page_id, payload_bytes and payload_digest (of the full payload,
    also for revisits), record_type and refers_to (page_id of the response).
    """
    folder = write_pages(pages)
    records, _ = read_archives(pages.sparkSession.read.format("binaryFile").load(folder), content=False)
    page = lambda column: F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1)
    number = lambda column: F.when(page(column) != "", page(column)).cast("long")
    return records.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                          F.col("type").alias("record_type"), number("refers_to").alias("refers_to"))
