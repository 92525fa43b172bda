"""Byte-level BPE encoding and decoding of whole texts.

A text of up to ``chunk_chars`` characters is encoded in one go. A longer one is cut
into overlapping chunks that are split into pre-tokens in parallel. Two neighbours are
stitched at the first place in their overlap where both see a pre-token start between
a non-space and a space: from there on their pre-tokens agree, whatever came before.
The pieces between the stitches are encoded on their own and put together again by
text. Where an overlap holds no such place the chunks stay one piece, so the ids are
always those of the whole text.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
OVERLAP = 1000


def rank_file(spark: SparkSession, path: str) -> Broadcast:
    """The rank file at ``path`` (under 1 MB), read on the driver for all executors."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


#: What a worker has made of a rank file: encoding and vocabulary.
_loaded: dict[bytes, tuple[tiktoken.Encoding, list[bytes]]] = {}


def _load(content: bytes) -> tuple[tiktoken.Encoding, list[bytes]]:
    if content not in _loaded:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        _loaded[content] = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), tokens
    return _loaded[content]


def token_ids(text: str | None, content: bytes) -> np.ndarray:
    """Ids of one text; none if it is NULL or empty."""
    if not text:
        return np.zeros(0, dtype=np.uint32)
    return _load(content)[0].encode_to_numpy(text, disallowed_special=())


def encoder(ranks: Broadcast):
    """Column function from text to its ids as little-endian 32-bit integers."""

    @F.arrow_udf("binary")
    def encode(text: pa.Array) -> pa.Array:
        return pa.array((token_ids(t.as_py(), ranks.value).astype("<u4").tobytes() for t in text), pa.binary())

    return encode


def decoder(ranks: Broadcast):
    """Column function from ids to the bytes of their tokens, one after the other.
    NULL gives no bytes; an id outside the vocabulary is an error."""

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        tokens = _load(ranks.value)[1]
        return pa.array((b"".join(map(tokens.__getitem__, np.frombuffer(i.as_py() or b"", dtype="<u4").tolist()))
                         for i in ids), pa.binary())

    return decode


def _joiner():
    """Column function that puts arrays of binaries together."""

    @F.arrow_udf("binary")
    def join(parts: pa.Array) -> pa.Array:
        return pa.array((b"".join(p.as_py()) for p in parts), pa.binary())

    return join


def _starts(text: str) -> list[int]:
    """Pre-token starts that follow a non-space with a space. The last pre-tokens
    may change with the text that follows, so they give none."""
    found = [m.start() for m in regex.finditer(PATTERN, text)][:-2]
    return [i for i in found if i and text[i] in " \t\n\r" and not text[i - 1].isspace()]


def _chunks(batches: Iterator[pa.RecordBatch], size: int, overlap: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, text in enumerate(batch["text"]):
            text = text.as_py()
            for chunk, start in enumerate(range(0, len(text), size)):
                yield pa.record_batch([batch["row"].slice(i, 1), batch["doc_id"].slice(i, 1), pa.array([chunk], pa.int64()),
                                       pa.array([text[start:start + size + overlap]])],
                                      names=["row", "doc_id", "chunk", "text"])


def _pretokens(batches: Iterator[pa.RecordBatch], size: int, overlap: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts = [_starts(t.as_py()) for t in batch["text"]]
        head = pa.array([[i for i in s if i < overlap] for s in starts], pa.list_(pa.int64()))
        tail = pa.array([[i - size for i in s if i >= size] for s in starts], pa.list_(pa.int64()))
        yield pa.record_batch([*batch.columns, head, tail], names=[*batch.schema.names, "head", "tail"])


def _encode_long(docs: DataFrame, encode, size: int, overlap: int) -> DataFrame:
    """``doc_id, tokens`` of texts that are longer than a chunk."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = f"row bigint, doc_id {docs.schema['doc_id'].dataType.simpleString()}, chunk bigint, text string"
    chunks = (docs.withColumn("row", F.monotonically_increasing_id())
              .mapInArrow(partial(_chunks, size=size, overlap=overlap), schema)
              .repartition(parts, "row", "chunk")
              .mapInArrow(partial(_pretokens, size=size, overlap=overlap), f"{schema}, head array<bigint>, tail array<bigint>"))
    order = Window.partitionBy("row").orderBy("chunk")
    # Where this chunk takes over from the one before; NULL if it doesn't.
    stitched = (chunks.withColumn("from", F.array_min(F.array_intersect("head", F.lag("tail").over(order))))
                .withColumn("to", F.lead("from").over(order))
                .withColumn("last", F.lead("chunk").over(order).isNull())
                .withColumn("piece", F.count("from").over(order)))
    begin = F.coalesce("from", F.lit(0))
    end = F.when(F.col("last"), F.length("text")).otherwise(size + F.coalesce("to", F.lit(0)))
    own = F.col("text").substr((begin + 1).cast("int"), (end - begin).cast("int"))
    pieces = stitched.select("row", "doc_id", "piece", "chunk", own.alias("text")).groupBy("row", "piece").agg(
        F.first("doc_id").alias("doc_id"), F.array_sort(F.collect_list(F.struct("chunk", "text"))).alias("parts"))
    text = F.array_join(F.transform("parts", lambda c: c["text"]), "")
    # Pieces are spread again before the costly part.
    encoded = pieces.repartition(parts, "row", "piece").select("row", "doc_id", "piece", encode(text).alias("tokens"))
    whole = encoded.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.array_sort(F.collect_list(F.struct("piece", "tokens"))).alias("parts"))
    return whole.select("doc_id", _joiner()(F.transform("parts", lambda p: p["tokens"])).alias("tokens"))


def encode_documents(docs: DataFrame, ranks: Broadcast, chunk_chars: int = 100_000, overlap: int = OVERLAP) -> DataFrame:
    """``doc_id``, ``tokens`` (ids as little-endian 32-bit integers) and ``n_tokens``
    of every whole ``text``, without special tokens.

    NULL and empty texts have no tokens. Every row gives one row, repeated ones too.
    """
    encode = encoder(ranks)
    long = F.coalesce(F.length("text") > chunk_chars, F.lit(False))
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    short = docs.where(~long).select("doc_id", encode("text").alias("tokens"))
    found = short.unionByName(_encode_long(docs.where(long), encode, chunk_chars, overlap))
    return found.withColumn("n_tokens", (F.octet_length("tokens") / 4).cast("long"))
