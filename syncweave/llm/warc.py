"""Web pages as WARC archives, written and read in chunks.

A payload travels as rows of a chunk table (record, chunk number, bytes), so no Python
worker ever holds a whole record: the writer compresses chunk after chunk, and the reader
gives every chunk with the SHA-1 of the payload up to its end.

Each task writes archives of its own and names them in a manifest that Spark commits. An
archive of an attempt that was lost is in no manifest and is never read.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES, ARCHIVE_BYTES = 1 << 20, 1 << 28
#: The profile of the standard for records that repeat an earlier payload.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

MANIFEST = "archive string, records bigint, bytes bigint"
CHUNKS = ("record_id string, url string, record_type string, refers_to string, chunk_no bigint, data binary, "
          "payload_bytes bigint, payload_digest string, last boolean")


def _open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder, local or remote, and the folder's path in it."""
    if re.match(r"(?!file:)[a-z0-9]+://", path):
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), re.sub(r"^file:(//)?", "", path)


def mark_revisits(records: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """``id, url, payload, payload_bytes, payload_digest, refers_to``.

    Of records with the same payload of ``least_bytes`` or more, the others refer to that
    with the greatest id. A record without an id refers to none, nor do records that
    share the greatest id. A NULL payload is empty.
    """
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    records = records.select("id", "url", payload.alias("payload")).withColumns(
        {"payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": F.sha1("payload")})
    long = records.where(F.col("payload_bytes") >= least_bytes).select("id", "payload_digest")
    first = long.groupBy("payload_digest").agg(F.max("id").alias("refers_to"), F.min("id").alias("least")).where("least < refers_to")
    again = long.join(first, "payload_digest").where("id < refers_to").select("id", "payload_digest", "refers_to").distinct()
    return records.join(again, ["id", "payload_digest"], "left").select(*records.columns, "refers_to")


def _chunked(records: DataFrame, chunk_bytes: int) -> DataFrame:
    """One row per chunk, those of a record one after the other; a record without a
    payload of its own has one row."""
    chunks = F.when(F.col("refers_to").isNull(), F.ceil(F.col("payload_bytes") / chunk_bytes)).otherwise(1)
    rows = records.withColumn("chunk_no", F.explode(F.sequence(F.lit(0), F.greatest(chunks, F.lit(1)) - 1)))
    start = (F.col("chunk_no") * chunk_bytes + 1).cast("int")
    data = F.when(F.col("refers_to").isNull(), F.substring("payload", start, F.lit(chunk_bytes)))
    return rows.select(F.col("id").cast("string").alias("id"), "url", "payload_bytes", "payload_digest",
                       F.col("refers_to").cast("string").alias("refers_to"), "chunk_no", data.alias("data"))


def _head(row: dict, prefix: str, date: str) -> bytes:
    """Everything of a record that comes before its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n"
    again = row["refers_to"] is not None
    digest = base64.b32encode(bytes.fromhex(row["payload_digest"])).decode()
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if again else 'response'}", f"WARC-Record-ID: <{prefix}{row['id'] or ''}>", f"WARC-Date: {date}"]
    if row["url"] is not None:
        # Blanks and line ends would break the header.
        lines.append(f"WARC-Target-URI: {quote(row['url'], safe='!#$%&()*+,/:;=?@[]~' + chr(39))}")
    if again:
        lines += [f"WARC-Profile: {SAME_PAYLOAD}", f"WARC-Refers-To: <{prefix}{row['refers_to']}>"]
    length = len(http) + (0 if again else row["payload_bytes"])
    lines += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {length}"]
    return ("\r\n".join(lines) + "\r\n\r\n" + http).encode()


def _write(batches: Iterator[pa.RecordBatch], folder: str, prefix: str, date: str, archive_bytes: int) -> Iterator[pa.RecordBatch]:
    files, root = _open_folder(folder)
    files.create_dir(root, recursive=True)
    name, out, member, records = "", None, None, 0

    def end_record() -> None:
        if member:
            out.write(member.compress(b"\r\n\r\n") + member.flush())

    def end_archive() -> pa.RecordBatch:
        size = out.tell()
        out.close()
        return pa.record_batch([pa.array([name]), pa.array([records], pa.int64()), pa.array([size], pa.int64())],
                               names=["archive", "records", "bytes"])

    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            if row["chunk_no"] == 0:
                end_record()
                if out and out.tell() >= archive_bytes:
                    yield end_archive()
                    out = None
                if not out:
                    name, records = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = files.open_output_stream(f"{root}/{name}", compression=None)
                # Every record is a gzip member of its own, as readers of archives expect.
                member, records = zlib.compressobj(wbits=31), records + 1
                out.write(member.compress(_head(row, prefix, date)))
            out.write(member.compress(row["data"] or b""))
    if out:
        end_record()
        yield end_archive()


def write_archives(records: DataFrame, folder: str, date: str, prefix: str = "urn:record:", least_bytes: int = 1000,
                   chunk_bytes: int = CHUNK_BYTES, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write one WARC record per row of ``records`` (``id, url, payload``) and return the
    manifest: ``archive, records, bytes``.

    ``folder`` must be new and visible to all executors. Repeated payloads become
    revisits (:func:`mark_revisits`). ``date`` stands in every record, as in
    ``2025-01-01T00:00:00Z``; an archive ends with the record that takes it over
    ``archive_bytes``. Without records there is no archive.
    """
    chunks = _chunked(mark_revisits(records, least_bytes), chunk_bytes)
    write = partial(_write, folder=f"{folder}/archives", prefix=prefix, date=date, archive_bytes=archive_bytes)
    chunks.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return records.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def _fields(stream: io.BufferedReader) -> dict[str, str]:
    """Header lines up to the blank one, by lower-case name."""
    fields = {}
    while line := stream.readline().strip():
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


def read_stream(stream: io.BufferedReader, chunk_bytes: int) -> Iterator[dict]:
    """The chunks of all records of an uncompressed archive, in order."""
    while first := stream.readline():
        if not first.startswith(b"WARC/"):
            raise ValueError(f"not the start of a record: {first[:80]!r}")
        fields = _fields(stream)
        again = fields["warc-type"] == "revisit"
        stream.readline()
        size = int(_fields(stream)["content-length"])
        row = {"record_id": fields["warc-record-id"].strip("<>"), "url": fields.get("warc-target-uri"), "record_type": fields["warc-type"],
               "refers_to": fields["warc-refers-to"].strip("<>") if again else None}
        if again:
            stated = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
            yield row | {"chunk_no": 0, "data": None, "payload_bytes": size, "payload_digest": stated, "last": True}
        else:
            digest, done, number = hashlib.sha1(), 0, 0
            while not number or done < size:
                data = stream.read(min(chunk_bytes, size - done))
                if len(data) < min(chunk_bytes, size - done):
                    raise ValueError(f"{row['record_id']} is cut off")
                digest.update(data)
                done += len(data)
                yield row | {"chunk_no": number, "data": data, "payload_bytes": done, "payload_digest": digest.hexdigest(), "last": done == size}
                number += 1
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"{row['record_id']} is longer than it says")


def _read(batches: Iterator[pa.RecordBatch], folder: str, chunk_bytes: int, payloads: bool, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    files, root = _open_folder(folder)
    for batch in batches:
        for name in batch["archive"].to_pylist():
            rows, held = [], 0
            with files.open_input_stream(f"{root}/{name}", compression="gzip") as file:
                for row in read_stream(io.BufferedReader(file, 1 << 16), chunk_bytes):
                    if not payloads:
                        if not row["last"]:
                            continue
                        row["data"] = None
                    rows.append(row)
                    held += len(row["data"] or b"")
                    if held >= chunk_bytes or len(rows) == 5000:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=schema)


def read_chunks(spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES, payloads: bool = True) -> DataFrame:
    """The chunk table of all archives under ``folder``.

    ``payload_bytes`` and ``payload_digest`` (SHA-1, hex) cover the payload up to the end
    of the chunk, so those of the ``last`` chunk are the whole payload's. A revisit has
    one row without data, with the figures of the payload it repeats. Without
    ``payloads``, only last chunks are given, and no data: one row per record. An archive
    that is damaged or cut off raises ValueError.
    """
    archives = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    schema = spark.createDataFrame([], CHUNKS)
    read = partial(_read, folder=f"{folder}/archives", chunk_bytes=chunk_bytes, payloads=payloads, schema=schema.toArrow().schema)
    # An archive each for as many tasks.
    return archives.coalesce(1).repartition(max(1, archives.count())).mapInArrow(read, schema.schema)
