import base64
import gzip
import hashlib

import pytest

from shiftledger.llm import warc
from shiftledger.session import new_run_dir

SCHEMA = "page_id long, url string, html string, note string"


@pytest.mark.parametrize("least_bytes", [0, 5])
def test_round_trip(spark, least_bytes):
    pages = [(1, "http://a/é", "<p>é</p>\r\n\r\nWARC/1.1\r\n", None), (2, None, "same text", None), (3, "http://b\nc", "same text", None),
             (7, "u", "same text", None), (8, "u", None, None), (9, "u", "", None), (10, "u", "tiny", None), (11, "u", "tiny", None),
             (12, "u", "long " * 3000, None)]
    folder = new_run_dir(spark, "warc-test")
    archives = warc.write_archives(spark.createDataFrame(pages, SCHEMA), folder, least_bytes)
    rows = warc.read_archives(archives, chunk_bytes=4096).orderBy("page_id", "chunk").collect()
    last = {r.page_id: r for r in rows if r.last}
    body = {i: (t or "").encode() for i, _, t, _ in pages}
    for i, payload in body.items():
        copies = [j for j, p in body.items() if p == payload and len(p) >= least_bytes]
        r = last[i]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert r.intact and r.refers_to == (max(copies) if copies and max(copies) != i else None)
        assert r.record_type == ("response" if r.refers_to is None else "revisit")
        pieces = [x for x in rows if x.page_id == i and x.payload is not None]
        if r.refers_to is None:
            assert b"".join(x.payload for x in pieces) == payload and [x.chunk for x in pieces] == list(range(len(pieces)))
    assert sum(r.page_id == 12 for r in rows) == 4
    paths = [r.path for r in archives.collect()]
    with gzip.open(paths[0].removeprefix("file://")) as f:
        assert not paths[0] or f.read(8) in (b"WARC/1.1", b"")


def test_no_pages(spark):
    archives = warc.write_archives(spark.createDataFrame([], SCHEMA), new_run_dir(spark, "warc-test"))
    assert warc.read_archives(archives).count() == 0


# Made-up records as other writers store them: ids are UUIDs, and digests are missing or in hexadecimal.
PAGE = b"<p>text</p>\n\nmore"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"
FOREIGN = [
    ({"WARC-Type": "warcinfo", "WARC-Record-ID": "<urn:uuid:1>", "Content-Type": "application/warc-fields"}, b"software: x\r\n\r\nformat: y"),
    ({"WARC-Type": "request", "WARC-Record-ID": "<urn:uuid:2>", "Content-Type": "application/http; msgtype=request"}, b"GET / HTTP/1.1\r\nHost: a\r\n\r\n"),
    ({"WARC-Type": "response", "WARC-Record-ID": "<urn:uuid:3>", "WARC-Target-URI": "http://a/\r\n b", "Content-Type": "application/http;msgtype=response",
      "WARC-Payload-Digest": "sha1:" + hashlib.sha1(PAGE).hexdigest()}, HTTP + PAGE),
    ({"WARC-Type": "revisit", "WARC-Record-ID": "<urn:uuid:4>", "WARC-Refers-To": "<urn:uuid:3>", "Content-Type": "application/http"}, HTTP + b"rest"),
    ({"WARC-Type": "response", "WARC-Record-ID": "<urn:uuid:5>", "Content-Type": "application/http", "WARC-Payload-Digest": "sha1:WRONG"}, b"HTTP/1.1 204"),
    ({"warc-type": "metadata", "WARC-Record-ID": "<urn:uuid:6>", "WARC-Payload-Digest": "sha256:00"}, b"")]


@pytest.mark.parametrize("name,packed", [("other.warc.gz", gzip.compress), ("other.warc", bytes)])
def test_archives_of_other_writers(spark, tmp_path, name, packed):
    records = [b"WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"Content-Length: %d\r\n\r\n" % len(block)
               + block + b"\r\n\r\n" for fields, block in FOREIGN]
    (tmp_path / name).write_bytes(b"".join(packed(r) for r in records))
    archives = spark.createDataFrame([(f"file://{tmp_path}/{name}",)], "path string")
    rows = warc.read_archives(archives, chunk_bytes=7).orderBy("record_id", "chunk").collect()
    payloads = {i: b"".join(r.payload or b"" for r in rows if r.record_id == f"<urn:uuid:{i}>") for i in range(1, 7)}
    assert payloads == {1: FOREIGN[0][1], 2: b"", 3: PAGE, 4: b"", 5: b"", 6: b""}
    last = {int(r.record_id[10:-1]): r for r in rows if r.last}
    assert [last[i].intact for i in range(1, 7)] == [None, None, True, None, False, None]
    assert last[3].url == "http://a/ b" and last[4].refers_to_record == "<urn:uuid:3>" and last[4].payload_bytes is None
    assert all(r.page_id is None and r.refers_to is None for r in rows)
