"""WARC archives of pages, written and read as streams.

Writing gives one record per page.  Of pages with equal payloads of at least
``least_bytes`` bytes, the one with the largest id is stored as a response, the
others as revisits that name it and have no body; rows that share this largest id
are all responses.  Each task writes one gzip file, a member per record, and the
files of tasks that ended well are listed in a table; what a lost task left
behind is in no list.

Reading gives a table of chunks: record and chunk number, at most ``chunk_bytes``
of payload, and the size and digest of the payload up to there.  A payload of
any size passes through a task in pieces of that size, and the row marked
``last`` has its full size and digest.  A revisit has one row without payload.

Archives of other writers can be read too, compressed (``.gz``) or not.  Of HTTP
records the payload is the stored body, of all others (``warcinfo``, ``metadata``)
the whole block.  ``page_id`` and ``refers_to`` are null for ids that are no page's;
``record_id`` and ``refers_to_record`` have them as written.  ``intact`` tells whether
the payload has its declared SHA-1 digest, and is null where none is declared.

Null payloads count as empty.  A null address is left out of the record.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.llm.graph import staged
from shiftledger.session import new_run_dir
from shiftledger.sources.tables import read_table

CHUNK = 1 << 20
_ID = "<urn:page:{}>"
_CHUNKS = pa.schema([
    ("page_id", pa.int64()), ("chunk", pa.int64()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()), ("last", pa.bool_()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ("intact", pa.bool_()), ("record_id", pa.string()), ("refers_to_record", pa.string()), ("url", pa.string())])


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _head(page: dict, size: int, http: bytes) -> bytes:
    """The header of a page's record."""
    revisit = page["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _ID.format(page["page_id"]),
        "WARC-Date": page["written_at"],
        "WARC-Target-URI": page["url"] and page["url"].replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": "sha1:" + _base32(bytes.fromhex(page["sha1"])),
        "WARC-Refers-To": _ID.format(page["refers_to"]) if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "X-Payload-Length": size,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + (0 if revisit else size),
    }
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items() if v is not None), "", ""]
    return "\r\n".join(lines).encode()


def _write(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = pa.fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        name, count = f"{uuid.uuid4().hex}.warc.gz", 0
        with system.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                payloads = batch.column("payload")
                for row, page in enumerate(batch.drop_columns(["payload"]).to_pylist()):
                    payload = payloads[row].as_buffer() or pa.py_buffer(b"")
                    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload.size}\r\n\r\n".encode()
                    member = zlib.compressobj(3, zlib.DEFLATED, 31)
                    out.write(member.compress(_head(page, payload.size, http) + http))
                    if page["refers_to"] is None:
                        for at in range(0, payload.size, CHUNK):
                            out.write(member.compress(payload.slice(at, min(CHUNK, payload.size - at))))
                    out.write(member.compress(b"\r\n\r\n") + member.flush())
                    count += 1
        yield pa.record_batch([pa.array([f"{folder}/{name}"]), pa.array([count], pa.int64())], names=["path", "records"])

    return run


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write pages (page_id, url, html) to WARC files under ``folder``; returns their paths and record counts."""
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    keyed = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1"))
    same = staged(keyed.where(F.octet_length("payload") >= least_bytes).groupBy("sha1").agg(
        F.max("page_id").alias("head"), F.count("*").alias("n")).where("n > 1").select("sha1", "head"), "same-payloads")
    planned = keyed.join(same, "sha1", "left").select(
        "page_id", "url", "sha1", F.when(F.col("head") != F.col("page_id"), F.col("head")).alias("refers_to"),
        F.lit(f"{dt.datetime.now(dt.UTC):%Y-%m-%dT%H:%M:%SZ}").alias("written_at"), "payload")
    return staged(planned.mapInArrow(_write(folder), "path string, records long"), "archives")


def _records(stream: io.BufferedReader) -> Iterator[dict[str, str]]:
    """Header fields of each record; the caller reads the block before it goes on."""
    while line := stream.readline():
        if line.strip():
            fields, name = {}, ""
            while (line := stream.readline()).strip():
                text = line.decode(errors="replace")
                if text[0] in " \t":  # a long value goes on in the next line
                    fields[name] += " " + text.strip()
                    continue
                name, _, value = text.partition(":")
                name = name.strip().lower()
                fields[name] = value.strip()
            yield fields


def _number(record_id: str | None) -> int | None:
    """The page that a record id stands for, if any."""
    page = re.fullmatch(_ID.format(r"(-?\d+)"), record_id or "")
    return int(page[1]) if page else None


def _declared_sha1(fields: dict[str, str]) -> str | None:
    """The payload's declared SHA-1 in base32, from either of its usual spellings."""
    kind, _, value = fields.get("warc-payload-digest", "").partition(":")
    if kind.lower() != "sha1":
        return None
    return _base32(bytes.fromhex(value)) if re.fullmatch("[0-9A-Fa-f]{40}", value) else value.upper() or None


def _pieces(stream: io.BufferedReader, left: int, most: int) -> Iterator[bytes]:
    """The next ``left`` bytes in pieces of at most ``most``; one empty piece if there are none."""
    while True:
        piece = stream.read(min(left, most))
        if left and not piece:
            raise EOFError("a record ends early")
        left -= len(piece)
        yield piece
        if not left:
            return


def _chunks(stream: io.BufferedReader, chunk_bytes: int) -> Iterator[tuple]:
    for fields in _records(stream):
        page, kind, declared = _number(fields.get("warc-record-id")), fields.get("warc-type"), _declared_sha1(fields)
        refers_to = fields.get("warc-refers-to")
        names = fields.get("warc-record-id"), refers_to, fields.get("warc-target-uri")
        left = int(fields["content-length"])
        if fields.get("content-type", "").lower().startswith("application/http"):
            while left and (line := stream.readline(left)):
                left -= len(line)
                if not line.strip():
                    break
        if kind == "revisit":
            for _ in _pieces(stream, left, chunk_bytes):
                pass
            size = fields.get("x-payload-length")
            yield page, 0, None, size and int(size), declared, True, kind, _number(refers_to), declared and True, *names
            continue
        digest, size = hashlib.sha1(), 0
        whole = left
        for number, piece in enumerate(_pieces(stream, left, chunk_bytes)):
            size += len(piece)
            digest.update(piece)
            so_far, last = _base32(digest.digest()), size == whole
            yield page, number, piece, size, so_far, last, kind, None, declared and (not last or so_far == declared), *names


def _read(chunk_bytes: int):
    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), _CHUNKS)], schema=_CHUNKS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                system, place = pa.fs.FileSystem.from_uri(path)
                with system.open_input_stream(place, compression=None) as raw:
                    held, size = [], 0
                    for row in _chunks(io.BufferedReader(gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else raw, 1 << 16), chunk_bytes):
                        held.append(row)
                        size += len(row[2] or b"") + 200
                        if size > 8 * CHUNK:
                            yield packed(held)
                            held, size = [], 0
                    if held:
                        yield packed(held)

    return run


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK) -> DataFrame:
    """Read WARC files (path) as a table of payload chunks with running size and digest."""
    kinds = ("page_id long, chunk long, payload binary, payload_bytes long, payload_digest string, last boolean, "
             "record_type string, refers_to long, intact boolean, record_id string, refers_to_record string, url string")
    files = max(1, archives.count())
    return archives.select("path").repartition(files).mapInArrow(_read(chunk_bytes), kinds)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, read the archives back, and report what each record holds."""
    archives = write_archives(read_table(spark, root, "pages"), new_run_dir(spark, "warc"))
    return read_archives(archives).where("last").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")
