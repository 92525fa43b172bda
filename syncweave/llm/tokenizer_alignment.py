"""How the tokens of two tokenizers line up, and how common each pairing is.

A text is cut into words at single spaces. Neither tokenizer joins anything across such
a space, so every distinct word is encoded once. Tokens that cover the same bytes form a
group; every token of one side is linked with every one of the other side in its group.

Documents are dealt into blocks and numbered inside them. Each pair of linked ids has one
compressed bitmap of documents per block, and further bitmaps (planes) that spell out,
bit by bit, how often the pair is linked beyond the first time. Blocks share no
document, so a pair's document count is the sum of its bitmaps' bits. The counts go back
along the same bitmaps to the documents: nothing is emitted per document and pair.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from syncweave.llm.bpe import PATTERN
from syncweave.session import run_dir

#: Characters split into words at once, words worked on at once, words remembered.
PIECE_CHARS, WORDS_AT_ONCE, KEPT_WORDS = 1 << 20, 1 << 15, 200_000

COUNTS = ("n_a", "n_b", "n_groups", "n_links")
PAIR_FIELDS = "a int, b int, documents int, bits binary, planes array<binary>"

_CUT = re.compile(r"(?<=\S) (?=\S)")


def tokenizer_files(spark: SparkSession, byte_level: str, pieces: str) -> Broadcast:
    """A byte-level BPE file and a sentencepiece model (2 MB together), read on the
    driver for all executors."""
    with open(byte_level, "rb") as first, open(pieces, "rb") as second:
        return spark.sparkContext.broadcast((first.read(), second.read()))


class Words:
    """What both tokenizers make of single words, kept while a worker lives."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        # Byte-level vocabularies write a byte as itself if it is visible in Latin-1,
        # the others as the characters from 256 on.
        visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
        hidden = [b for b in range(256) if b not in visible]
        byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
        stored = json.loads(byte_level)
        special = {token["content"] for token in stored["added_tokens"]}
        # Ids follow the order of merges, so they serve as ranks.
        ranks = {bytes(byte_of[c] for c in token): i for token, i in stored["model"]["vocab"].items()
                 if token not in special}
        self._a = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._b = SentencePieceProcessor(model_proto=pieces)
        self._a_bytes = {i: token for token, i in ranks.items()}
        self._b_bytes = [
            bytes([int(self._b.id_to_piece(i)[3:5], 16)]) if self._b.is_byte(i)
            else self._b.id_to_piece(i).replace("▁", " ").encode() for i in range(self._b.get_piece_size())]
        self._lengths = [np.array([len(known[i]) if i in known else 0 for i in range(max(known) + 1)])
                         for known in (self._a_bytes, dict(enumerate(self._b_bytes)))]
        self._size = max(*ranks.values(), len(self._b_bytes)) + 1
        self._spelt = np.array([f"{i}{end}" for end in ",|;" for i in range(self._size)], dtype=object)
        self.clear()

    def clear(self) -> None:
        self.known: defaultdict[str, int] = defaultdict(count().__next__)
        self.groups: list[str] = []
        self.counts = np.zeros((0, 4), np.int64)  # all 0 if the bytes differ
        # Linked pairs of all words, how often each is linked, and the words' parts of them.
        self.pairs, self.times, self.starts = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(1, np.int64)

    def places(self, words: list[str]) -> np.ndarray:
        """Numbers of words; new ones have to be encoded before their figures are read."""
        return np.fromiter(map(self.known.__getitem__, words), np.int32, len(words))

    @staticmethod
    def _spells(known: dict[int, bytes] | list[bytes], ids: np.ndarray, sizes: np.ndarray, texts: list[bytes]) -> bool:
        """Whether the ids of all texts, ``sizes`` each, give the texts back."""
        tokens = list(map(known.__getitem__, ids.tolist()))
        until = np.append(0, np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens))))[np.cumsum(sizes)]
        return bool((until == np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))).all()) and b"".join(tokens) == b"".join(texts)

    def encode_new(self) -> None:
        """Work out the figures of all words that came since the last call."""
        new = islice(self.known, len(self.groups), None)
        while words := list(islice(new, WORDS_AT_ONCE)):
            self._encode(words)

    def _encode(self, words: list[str]) -> None:
        sides = [self._a.encode_ordinary(f" {w}") for w in words], self._b.encode(words, num_threads=1)
        texts = [f" {w}".encode() for w in words]
        sizes = [np.fromiter(map(len, side), np.int64, len(words)) for side in sides]
        ids = [np.fromiter(chain.from_iterable(side), np.int32, n.sum()) for side, n in zip(sides, sizes)]
        if not all(self._spells(*side, texts) for side in zip((self._a_bytes, self._b_bytes), ids, sizes)):
            same = np.array([b"".join(map(self._a_bytes.__getitem__, a)) == b"".join(map(self._b_bytes.__getitem__, b)) == text
                             for a, b, text in zip(*sides, texts)])
            ids = [i[np.repeat(same, n)] for i, n in zip(ids, sizes)]
            sizes = [n * same for n in sizes]
        ends = [np.cumsum(lengths[i]) for lengths, i in zip(self._lengths, ids)]
        shared = np.intersect1d(*ends, assume_unique=True)
        group = [np.searchsorted(shared, end) for end in ends]
        last = np.searchsorted(shared, np.append(0, ends[0])[np.cumsum(sizes[0])], "right")
        n_groups = np.diff(last, prepend=0)

        # Every id of a group on one side with every one on the other.
        (key_a, n_a), (key_b, n_b) = (np.unique(g << 32 | i, return_counts=True) for g, i in zip(group, ids))
        partners = np.bincount(key_b >> 32, minlength=len(shared))
        n = partners[key_a >> 32]
        a = np.repeat(np.arange(len(key_a)), n)
        b = np.arange(len(a)) - np.repeat(np.cumsum(n) - n, n) + np.repeat((np.cumsum(partners) - partners)[key_a >> 32], n)
        times = n_a[a] * n_b[b]
        until = np.searchsorted(key_a[a] >> 32, last)
        links = np.diff(np.append(0, np.cumsum(times))[until], prepend=0)

        # The groups as text: ids in order, those of the first side before the others.
        side = np.repeat([0, 1], [len(ids[0]), len(ids[1])])
        place = np.concatenate(group) * 2 + side
        order = np.argsort(place, kind="stable")
        place, mark = place[order], side[order] + 1
        mark[:-1][place[1:] == place[:-1]] = 0
        parts = self._spelt[mark * self._size + np.concatenate(ids)[order]].tolist()
        cuts = np.cumsum(sizes[0] + sizes[1]).tolist()
        self.groups += ["".join(parts[i:j]) for i, j in zip([0, *cuts], cuts)]

        self.counts = np.concatenate([self.counts, np.stack([*sizes, n_groups, links], axis=1)])
        self.starts = np.concatenate([self.starts, until + len(self.pairs)])
        self.pairs = np.concatenate([self.pairs, (key_a[a] & 0xFFFFFFFF) << 32 | key_b[b] & 0xFFFFFFFF])
        self.times = np.concatenate([self.times, times])


_words: dict[int, Words] = {}


def _load(files: Broadcast) -> Words:
    key = hash(files.value)
    if key not in _words:
        _words[key] = Words(*files.value)
    return _words[key]


def split_words(text: str, piece_chars: int = PIECE_CHARS) -> Iterator[list[str]]:
    """The words of a text, those of about ``piece_chars`` characters at a time."""
    start = 0
    while start < len(text):
        cut = _CUT.search(text, start + piece_chars)
        stop = cut.start() if cut else len(text)
        yield _CUT.split(text[start:stop])
        start = stop + 1


def pack(members: np.ndarray, size: int) -> bytes:
    """A set of numbers below ``size``, as bits or as the list of its members,
    whichever is shorter."""
    if 2 * len(members) <= size // 8:
        return b"\0" + members.astype("<u2").tobytes()
    bits = np.zeros(size, dtype=bool)
    bits[members] = True
    return b"\1" + np.packbits(bits).tobytes()


def unpack(packed: bytes) -> np.ndarray:
    if packed[0]:
        return np.flatnonzero(np.unpackbits(np.frombuffer(packed, np.uint8, offset=1)))
    return np.frombuffer(packed, "<u2", offset=1).astype(np.int64)


def _postings(words: Words, found: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Pair, documents and number of links in each, from the words of the documents."""
    size = len(found)
    row = np.repeat(np.arange(size), [len(f) for f in found])
    seen, times = np.unique(np.concatenate(found).astype(np.int64) * size + row, return_counts=True)
    word, row = np.divmod(seen, size)
    pairs, pair_of = np.unique(words.pairs, return_inverse=True)
    n = np.diff(words.starts)[word]
    at = np.arange(n.sum()) + np.repeat(words.starts[word] - (np.cumsum(n) - n), n)
    key, times = pair_of[at] * size + np.repeat(row, n), words.times[at] * np.repeat(times, n)
    order = np.argsort(key, kind="stable")
    key, times = key[order], times[order]
    first = np.flatnonzero(np.diff(key, prepend=-1))
    key, times = key[first], np.add.reduceat(times, first)
    pair, row = np.divmod(key, size)
    edges = np.append(np.flatnonzero(np.diff(pair, prepend=-1)), len(pair))
    for i, j in zip(edges, edges[1:]):
        yield int(pairs[pair[i]]), row[i:j], times[i:j]


def _align_block(words: Words, ids: pa.Array, texts: list[str | None], block: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    size, found, rows = len(texts), [], []
    for text in texts:
        parts = [words.places(piece) for piece in split_words(text or "")]
        found.append(np.concatenate(parts) if parts else np.zeros(0, np.int32))
    words.encode_new()
    for i, at in enumerate(found):
        digest, total = hashlib.sha256(), np.zeros(4, np.int64)
        same = len(at) > 0 and bool(words.counts[at, 0].all())
        for start in range(0, len(at) if same else 0, WORDS_AT_ONCE):
            piece = at[start:start + WORDS_AT_ONCE]
            text = "".join(map(words.groups.__getitem__, piece.tolist()))
            digest.update(text.encode() if start + WORDS_AT_ONCE < len(at) else text[:-1].encode())
            total += words.counts[piece].sum(axis=0)
        rows.append((*total.tolist(), digest.hexdigest() if same else ""))
        found[i] = at if same else at[:0]

    def batch(n: int, **columns) -> pa.RecordBatch:
        columns["block"] = [block] * n
        return pa.record_batch([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type)
                                for f in schema], schema=schema)

    yield batch(size, row=range(size), doc_id=ids, **dict(zip((*COUNTS, "groups_sha256"), zip(*rows))))
    if any(map(len, found)):
        a, b, documents, bits, planes = [], [], [], [], []
        for pair, members, times in _postings(words, found):
            a.append(pair >> 32)
            b.append(pair & 0xFFFFFFFF)
            documents.append(len(members))
            bits.append(pack(members, size))
            more = times - 1
            planes.append([pack(members[more >> k & 1 == 1], size) for k in range(int(more.max()).bit_length())])
        yield batch(len(a), a=a, b=b, documents=documents, bits=bits, planes=planes)


def _align(batches: Iterator[pa.RecordBatch], files: Broadcast, schema: pa.Schema, block_rows: int,
           block_chars: int) -> Iterator[pa.RecordBatch]:
    words, task = _load(files), TaskContext.get().partitionId()
    block, ids, texts, chars = task << 32, [], [], 0

    def ready() -> Iterator[pa.RecordBatch]:
        yield from _align_block(words, pa.concat_arrays(ids), texts, block, schema)

    for batch in batches:
        for i, text in enumerate(batch["text"]):
            ids.append(batch["doc_id"].slice(i, 1))
            texts.append(text.as_py())
            chars += len(texts[-1] or "")
            if len(texts) == block_rows or chars >= block_chars:
                yield from ready()
                block, ids, texts, chars = block + 1, [], [], 0
                if len(words.known) > KEPT_WORDS:
                    words.clear()
    if texts:
        yield from ready()


def _scores(docs: pa.Table, pairs: pa.Table) -> pa.Table:
    """Each document's links to best partners and the sum of its links' counts."""
    sums, best = np.zeros((2, docs.num_rows), np.int64)
    for bits, planes, count, is_best in zip(*(pairs[c].to_pylist() for c in ("bits", "planes", "count", "best"))):
        for members, weight in ((unpack(bits), 1), *((unpack(p), 1 << k) for k, p in enumerate(planes))):
            sums[members] += weight * count
            if is_best:
                best[members] += weight
    at = docs["row"].to_numpy()
    kept = docs.drop_columns(["block", "row"])
    return kept.append_column("n_best", pa.array(best[at])).append_column("count_sum", pa.array(sums[at]))


def align(docs: DataFrame, files: Broadcast, block_rows: int = 1 << 16, block_chars: int = 1 << 22) -> tuple[DataFrame, DataFrame]:
    """Documents and pairs of token ids of the two tokenizers in ``files``.

    Documents: ``doc_id``, tokens of each side (``n_a``, ``n_b``), ``n_groups``,
    ``n_links``, ``groups_sha256`` of the groups' ids (``a1,a2|b1;a3|b2,b3``), ``n_best``
    (links whose id pair is in as many documents as any of its first id) and
    ``count_sum`` (over the links, in how many documents their id pair is). NULL and empty
    texts, and texts that one of the sides doesn't give back byte by byte, have zeros and
    an empty text. Every row is a document of its own, repeated ones too; other columns
    of ``docs`` don't matter.

    Pairs: ``a``, ``b``, ``count`` (documents) and ``best``.

    A block has up to ``block_rows`` documents (65,536 at most) and is closed once it has
    ``block_chars`` characters.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    fields = (f"block bigint, row int, doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
              f"{', '.join(f'{c} bigint' for c in COUNTS)}, groups_sha256 string")
    empty = spark.createDataFrame([], f"{fields}, {PAIR_FIELDS}")
    out = f"{run_dir(spark, 'tokenizer-alignment')}/encoded"
    encode = partial(_align, files=files, schema=empty.toArrow().schema, block_rows=block_rows, block_chars=block_chars)
    docs.mapInArrow(encode, empty.schema).write.parquet(out)
    encoded = spark.read.schema(empty.schema).parquet(out)

    maps = encoded.where("a is not null").select("block", "a", "b", "documents", "bits", "planes")
    counts = maps.groupBy("a", "b").agg(F.sum("documents").alias("count"))
    most = counts.groupBy("a").agg(F.max("count").alias("most"))
    pairs = counts.join(most, "a").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best"))
    scored = maps.join(pairs, ["a", "b"]).select(F.col("block").alias("of"), "bits", "planes", "count", "best")
    result = f"{fields.split(', ', 2)[2]}, n_best bigint, count_sum bigint"
    rows = encoded.where("row is not null").select(*[f.split()[0] for f in fields.split(", ")])
    return rows.groupBy("block").cogroup(scored.groupBy("of")).applyInArrow(_scores, result), pairs
