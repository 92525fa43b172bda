"""Archives read back whole, and read by a plain parser of the format."""

from __future__ import annotations

import gzip
import hashlib
import os
import random

import pytest

from syncweave.llm import warc

DATE = "2025-01-01T00:00:00Z"
# Made-up payloads; some look like parts of an archive.
ODD = [None, b"", b"\r\n\r\n", b"WARC/1.1\r\nWARC-Type: response\r\n\r\n" * 40, bytes(range(256)) * 9, b"x" * 999, b"x" * 999, b"y" * 1000, b"y" * 1000, b"y" * 1000]


@pytest.fixture(scope="module")
def records():
    rng = random.Random(7)
    found = [(i, f"http://a.b/{i}?q= é\r\nx", p) for i, p in enumerate(ODD)]
    found += [(i, None, rng.randbytes(rng.randint(0, 9000))) for i in range(20, 40)]
    return found + [(None, "http://c", b"y" * 1000), (50, "twice", b"z" * 2000), (50, "twice", b"z" * 2000), (7, "other", b"w" * 1500)]


def expected(records):
    found = []
    for i, _, payload in records:
        payload = payload or b""
        same = [j for j, _, p in records if p == payload and j is not None]
        revisit = len(payload) >= 1000 and i is not None and i < max(same)
        found.append((f"urn:record:{'' if i is None else i}", "revisit" if revisit else "response", f"urn:record:{max(same)}" if revisit else None,
                      len(payload), hashlib.sha1(payload).hexdigest()))
    return sorted(found, key=str)


@pytest.mark.parametrize("sizes", [{}, {"chunk_bytes": 700, "archive_bytes": 5000}])
def test_archives_read_back(spark, tmp_path, records, sizes):
    frame = spark.createDataFrame([(*r, 1) for r in records], "id bigint, url string, payload binary, chunk_no int").repartition(3)
    manifest = warc.write_archives(frame, f"file:{tmp_path}", DATE, **sizes)
    fields = ["record_id", "record_type", "refers_to", "payload_bytes", "payload_digest"]
    whole = warc.read_chunks(spark, str(tmp_path), payloads=False).select(*fields)
    assert sorted(map(tuple, whole.collect()), key=str) == expected(records)

    chunks = warc.read_chunks(spark, str(tmp_path), chunk_bytes=512).where("record_type = 'response' and record_id <> 'urn:record:50'").collect()
    payloads = {i: p or b"" for i, _, p in records}
    for i in range(20, 40):
        own = sorted((c for c in chunks if c["record_id"] == f"urn:record:{i}"), key=lambda c: c["chunk_no"])
        assert b"".join(c["data"] for c in own) == payloads[i] and [c["last"] for c in own] == [False] * (len(own) - 1) + [True]
        for n, c in enumerate(own):
            assert len(c["data"]) <= 512 and c["payload_digest"] == hashlib.sha1(payloads[i][:512 * (n + 1)]).hexdigest()

    seen = 0
    for row in manifest.collect():
        content = gzip.open(tmp_path / "archives" / row["archive"]).read()
        while content:
            head, _, rest = content.partition(b"\r\n\r\n")
            lines = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
            length = int(lines[b"Content-Length"])
            assert head.startswith(b"WARC/1.1\r\n") and rest[length:length + 4] == b"\r\n\r\n" and lines[b"WARC-Date"] == DATE.encode()
            content, seen = rest[length + 4:], seen + 1
    assert seen == len(records) == sum(r["records"] for r in manifest.collect())


def test_no_records_and_damaged_archives(spark, tmp_path):
    empty = spark.createDataFrame([], "id bigint, url string, payload string")
    assert warc.write_archives(empty, f"{tmp_path}/none", DATE).isEmpty()
    assert warc.read_chunks(spark, f"{tmp_path}/none").isEmpty()
    manifest = warc.write_archives(spark.createDataFrame([(1, "u", "text" * 999)], empty.schema), f"{tmp_path}/one", DATE)
    path = f"{tmp_path}/one/archives/{manifest.first()['archive']}"
    content = gzip.open(path).read()
    os.chmod(path, 0o644)
    with gzip.open(path, "wb") as file:
        file.write(content[:-500])
    with pytest.raises(Exception, match="cut off"):
        warc.read_chunks(spark, f"{tmp_path}/one").collect()
