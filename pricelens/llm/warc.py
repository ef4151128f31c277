"""WARC archives of web pages: writing them, and reading them with salvage.

Every record is a gzip member of its own.  Pages whose payload an earlier page
already has become revisit records.  The reader checks each record's structure,
length and digests.  After a failed check it looks for the next place where a
valid member or version line begins, goes on from there and reports the bytes in between as
a quarantined gap.  It looks inside compressed members, too, up to where they are damaged,
so one damaged record costs no other that can still be decompressed.
"""

from __future__ import annotations

import base64
import hashlib
import re
import urllib.parse
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("archive string, offset long, length long, problem string, record_type string, record_id string, "
           "target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary")
_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_CHUNK = 1 << 16


def digest(data: bytes) -> str:
    """Upper-case base32 of the SHA-1."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def encode_record(page: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One page as a compressed response, or as a revisit of page ``refers_to``.
    A page without a url gets its record id as target."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page}>", "WARC-Date": date,
            "WARC-Target-URI": urllib.parse.quote(url, safe=":/?#[]@!$&'()*+,;=%~") if url else f"urn:page:{page}"}
    if refers_to is not None:
        head |= {"WARC-Profile": REVISIT, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    head |= {"WARC-Payload-Digest": f"sha1:{digest(payload)}", "WARC-Block-Digest": f"sha1:{digest(block)}",
             "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n"
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(lines.encode() + block + b"\r\n\r\n") + packer.flush()


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in lines.split(b"\r\n") if line)
    return {k.strip().lower().decode("utf-8", "replace"): v.strip().decode("utf-8", "replace") for k, _, v in pairs}


def _plain_record(data: bytes, at: int) -> tuple[dict, int]:
    """The uncompressed record that begins at ``at``, and where it ends."""
    if not data.startswith((b"WARC/1.0\r\n", b"WARC/1.1\r\n"), at):
        raise ValueError("no version line")
    if (end := data.find(b"\r\n\r\n", at)) < 0:
        raise ValueError("header without end")
    head = _headers(data[at + 10:end + 2])
    if not (head.get("content-length") or "-").isdecimal():
        raise ValueError("no content length")
    start, stop = end + 4, end + 4 + int(head["content-length"])
    if data[stop:stop + 4] != b"\r\n\r\n":
        raise ValueError("wrong length")
    block = data[start:stop]
    if (named := head.get("warc-block-digest", "")).startswith("sha1:") and named[5:] != digest(block):
        raise ValueError("wrong block digest")
    http, _, payload = block.partition(b"\r\n\r\n") if head.get("content-type", "").startswith("application/http") else (b"", b"", block)
    kind, named = head.get("warc-type"), head.get("warc-payload-digest", "").removeprefix("sha1:") or None
    size = len(payload)
    if kind == "revisit":
        told = _headers(http.partition(b"\r\n")[2]).get("content-length", "")
        size, payload = int(told) if told.isdecimal() else None, None
    elif named and named != digest(payload):
        raise ValueError("wrong payload digest")
    return {"record_type": kind, "record_id": head.get("warc-record-id"), "target_uri": head.get("warc-target-uri"),
            "refers_to": head.get("warc-refers-to"), "payload_digest": named, "payload_bytes": size, "payload": payload}, stop + 4


def _member(data: bytes, at: int) -> tuple[bytes, int, str | None]:
    """The content of the gzip member that begins at ``at``, where it ends, and
    what is wrong with it; a damaged one has the content before the damage."""
    unpacker, out, view, step = zlib.decompressobj(31), [], memoryview(data), _CHUNK
    while not unpacker.eof:
        if at >= len(data):
            return b"".join(out), at, "member without end"
        before = unpacker.copy()
        try:
            out.append(unpacker.decompress(view[at:at + step]))
            at += step
        except zlib.error as error:
            if step == 1:
                return b"".join(out), at, str(error)
            unpacker, step = before, max(1, step // 16)  # come closer to the damage
    return b"".join(out), min(at, len(data)) - len(unpacker.unused_data), None


def _scan(data: bytes, start: re.Pattern, read) -> Iterator[dict]:
    """What ``read`` finds from each start on: (rows, end, problem).  Bytes that
    no valid record covers become gaps."""
    at, gap, problem = 0, None, None
    while at < len(data):
        found, end, wrong = read(data, at)
        if gap is not None and (found or wrong is None):
            yield {"offset": gap, "length": at - gap, "problem": problem}
            gap = None
        yield from found
        if wrong is None:
            at = end
            continue
        if gap is None:
            gap, problem = at, wrong
        following = start.search(data, at + 1)
        at = following.start() if following else len(data)
    if gap is not None:
        yield {"offset": gap, "length": len(data) - gap, "problem": problem}


def _read_plain(data: bytes, at: int) -> tuple[list[dict], int, str | None]:
    try:
        record, end = _plain_record(data, at)
    except ValueError as error:
        return [], at, str(error)
    return [record | {"offset": at, "length": end - at}], end, None


def _read_any(data: bytes, at: int) -> tuple[list[dict], int, str | None]:
    if not data.startswith(b"\x1f\x8b", at):
        return _read_plain(data, at)
    content, end, problem = _member(data, at)
    rows = list(_scan(content, _VERSION, _read_plain))
    records = [row | {"offset": at, "length": end - at} for row in rows if "problem" not in row]
    if problem or rows and not records:
        return records, end, problem or rows[0]["problem"]
    return records + [row | {"offset": at} for row in rows if "problem" in row], end, None


def salvage(data: bytes) -> Iterator[dict]:
    """All valid records of an archive, and for each gap between them a row with
    its ``problem``.  An empty archive has neither.  Rows from a compressed member have
    its offset; a gap inside a sound member has the length of the damaged content."""
    return _scan(data, _START, _read_any)


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", least_revisit: int = 0) -> None:
    """Write one record per page into archives in ``folder``, one per task.

    Of pages with equal payloads of at least ``least_revisit`` bytes, the one
    with the smallest id is a response and the others revisit it; smaller
    payloads are always responses.  Null payloads are empty.  Rows that repeat
    both id and payload, and rows without an id, are responses; the latter are
    named by archive and place.  An archive
    appears under its name only when it is complete, so a repeated task
    replaces its own.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"),
                        F.unhex(F.sha2(payload, 256)).alias("same"))
    marks = rows.where(F.octet_length("payload") >= least_revisit).select("id", "same")
    firsts = marks.groupBy("same").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    repeats = marks.join(firsts, "same").where("id != first").distinct()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        task, n = TaskContext.get(), 0
        name = f"pages-{task.partitionId():06d}"
        part = f"{path}/_{name}-{task.taskAttemptId()}"
        store.create_dir(path)
        with store.open_output_stream(part, compression=None) as out:
            for batch in batches:
                for page, url, text, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    out.write(encode_record(page or f"none-{task.partitionId()}-{n}", url, text.encode(), first, date))
                    n += 1
        store.move(part, f"{path}/{name}.warc.gz")
        yield pa.RecordBatch.from_pydict({"records": [n]})

    (rows.join(repeats, ["id", "same"], "left")
     .select(F.col("id").cast("string"), "url", "payload", F.col("first").cast("string"))
     .mapInArrow(write, "records long").agg(F.sum("records")).collect())


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Every valid record of the archives in ``folder``, and a row with
    ``problem``, offset and length for each quarantined gap.

    payload_bytes and payload_digest are those of the full payload, for revisits
    too; ``payloads`` false leaves the payload itself null.  An archive is
    held in memory while it is read.
    """
    schema = pa.schema([(n, {"long": pa.int64(), "binary": pa.binary()}.get(t, pa.string()))
                        for n, t in (c.split() for c in RECORDS.split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*batch.columns, strict=True):
                rows, size = [], 0
                for row in salvage(content.as_py()):
                    size += len(row.get("payload") or b"")
                    rows.append(row | {"archive": path.as_py()} | ({} if payloads else {"payload": None}))
                    if size > 1 << 23:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc*").load(folder)
    return files.select("path", "content").mapInArrow(read, RECORDS)
