"""Benchmark passages inside documents, found by SimHash and confirmed exactly.

A window of a document has as many words as the benchmark item it is held against, or all
words of a shorter document.
Its SimHash is compared with the items' through a multi-index: 64 bits in 25 blocks, of
which at least one must be equal whenever at most 24 bits differ, so every fingerprint
within that radius is found. Windows that pass are confirmed by the
weighted overlap of their word shingles, each weighted by how often it occurs.

Similarity needs a common shingle, so only windows around one are fingerprinted, and only
against items that share enough of the text: all others are below the threshold. That
leaves the result as it is and saves nearly all the work on clean documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncweave.llm import text_arrays as ta

#: Two texts whose shingles overlap by 80 % differ in 10 bits on average, in over 16
#: about once in a hundred cases, in over 22 in none of 85,000; equal texts in none.
RADIUS = 24
_EDGES = np.linspace(0, 64, RADIUS + 2).astype(int)
#: Pairs of window and item that are held against each other at a time.
PAIRS = 1 << 22


def _planes(shingles: np.ndarray) -> np.ndarray:
    """The 64 bits of each hash as +1 and -1."""
    bits = np.unpackbits(np.ascontiguousarray(shingles).view(np.uint8).reshape(-1, 8), axis=1)
    return bits.astype(np.int8) * 2 - 1


def _fingerprints(sums: np.ndarray) -> np.ndarray:
    return np.packbits(sums > 0, axis=1).view(np.uint64).ravel()


def _blocks(fingerprints: np.ndarray) -> Iterator[np.ndarray]:
    for low, high in zip(_EDGES[:-1], _EDGES[1:]):
        yield (fingerprints >> np.uint64(low)) & np.uint64((1 << int(high - low)) - 1)


def weighted_similarity(one: np.ndarray, other: np.ndarray) -> float:
    """Sum of the smaller over sum of the larger counts of all shingles."""
    a, n = np.unique(one, return_counts=True)
    b, m = np.unique(other, return_counts=True)
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    shared = np.minimum(n[i], m[j]).sum()
    return float(shared / max(1, len(one) + len(other) - shared))


@dataclass
class BenchmarkIndex:
    """Items by their shingles, with their fingerprints."""

    size: int
    ids: np.ndarray
    shingles: list[np.ndarray]

    def __post_init__(self):
        counts = np.array([len(s) for s in self.shingles], dtype=np.int64)
        pairs = np.stack([np.concatenate([*self.shingles, np.zeros(0, dtype=np.uint64)]),
                          np.repeat(np.arange(len(counts)), counts).astype(np.uint64)])
        pairs = np.unique(pairs, axis=1)
        self.counts, self.holders = counts, pairs[1].astype(np.int64)
        self.known, self.first = np.unique(pairs[0], return_index=True)
        self.first = np.append(self.first, len(self.holders))
        self._bitmap = np.zeros(1 << 24, dtype=bool)
        self._bitmap[self.known >> np.uint64(40)] = True
        self.prints = np.array([_fingerprints(_planes(s).sum(axis=0, dtype=np.int32)[None])[0] for s in self.shingles], dtype=np.uint64)

    def _near(self, prints: np.ndarray, items: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of window and one of ``items`` within the radius. A pair is compared once,
        however many blocks are equal."""
        step = max(1, PAIRS // len(items))
        for low in range(0, len(prints), step):
            part = prints[low:low + step]
            met = np.zeros((len(part), len(items)), dtype=bool)
            for windows, known in zip(_blocks(part), _blocks(self.prints[items])):
                met |= windows[:, None] == known
            window, item = np.nonzero(met)
            close = np.bitwise_count(part[window] ^ self.prints[items[item]]) <= RADIUS
            yield low + window[close], items[item[close]]

    def candidates(self, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Rows that share a shingle with any item."""
        text, at = ta.shingle_hashes(words, offsets, self.size)
        if not len(text) or not len(self.known):
            return np.zeros(0, dtype=np.int64)
        # A bitmap of the shingles' first 24 bits passes few others on to the search.
        maybe = np.flatnonzero(self._bitmap[text >> np.uint64(40)])
        hits = maybe[np.isin(text[maybe], self.known)]
        return np.unique(np.searchsorted(at, hits, "right") - 1)

    def search(self, words: np.ndarray, threshold: float) -> Iterator[tuple[int, float, int, int]]:
        """Items in a text given by its word hashes: item, similarity, first word,
        number of words of the best window."""
        text, _ = ta.shingle_hashes(words, np.array([0, len(words)]), self.size)
        place = np.minimum(np.searchsorted(self.known, text), len(self.known) - 1)
        hits = np.flatnonzero(self.known[place] == text)
        count = self.first[place[hits] + 1] - self.first[place[hits]]
        holders = self.holders[np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(self.first[place[hits]], count)]
        # An item of n shingles and a window of m at this similarity share t / (1 + t) (n + m)
        # of them; a text shorter than the item is its own window.
        items, shared = np.unique(holders, return_counts=True)
        both = self.counts[items] + np.minimum(self.counts[items], len(text))
        named = items[shared >= threshold / (1 + threshold) * both - 1e-9]
        best: dict[int, tuple[float, int, int]] = {}
        for n in np.unique(self.counts[named]).tolist():
            # Windows of n shingles around the hits; hits far apart make separate runs.
            reach = min(n, len(text))
            for run in np.split(hits, np.flatnonzero(np.diff(hits) > 2 * reach) + 1):
                low, high = max(0, run[0] - reach + 1), min(len(text), run[-1] + reach)
                for part in range(low, high - reach + 1, 1 << 16):
                    stop = min(high, part + (1 << 16) + reach - 1)
                    total = np.zeros((stop - part + 1, 64), dtype=np.int32)
                    np.cumsum(_planes(text[part:stop]), axis=0, out=total[1:])
                    prints = _fingerprints(total[reach:] - total[:-reach])
                    seen = set()
                    for windows, items in self._near(prints, named[self.counts[named] == n]):
                        seen.update(zip(windows.tolist(), items.tolist()))
                    for window, item in sorted(seen):
                        start = part + window
                        found = weighted_similarity(text[start:start + reach], self.shingles[item])
                        if found >= threshold and found > best.get(item, (0.0,))[0]:
                            best[item] = found, start, min(len(words), reach + self.size - 1)
        for item, (similarity, start, length) in best.items():
            yield int(self.ids[item]), similarity, start, length


def build_index(ids: list[int], texts: list[str], size: int) -> BenchmarkIndex:
    data, offsets = ta.column_bytes(pc.utf8_lower(pa.array(texts, pa.string())))
    words, at = ta.word_hashes(data, offsets, ta.NON_WORD)
    shingles, at = ta.shingle_hashes(words, at, size)
    full = np.flatnonzero(np.diff(at))
    return BenchmarkIndex(size, np.array(ids, dtype=np.int64)[full], [shingles[at[i]:at[i + 1]] for i in full])


def find_benchmark(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, shingle_words: int = 5,
                   block_chars: int = 50_000_000) -> DataFrame:
    """Benchmark items that documents contain: ``doc_id, item_id, similarity,
    first_word, n_words``, the best window of each document and item.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``. Words
    are runs without ASCII white space or punctuation, in lower case. NULL and empty
    texts contain nothing and are contained in nothing; an item of fewer words than a
    shingle must be a whole text. Repeated documents give repeated rows. The index of
    ``block_chars`` of benchmark text is broadcast at a time; a larger benchmark takes
    several passes over the documents.
    """
    spark = docs.sparkSession
    benchmark = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = 1 + int(chars // block_chars)
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = None
    for part in range(passes):
        items = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part).distinct().toArrow()
        # Plain values, from which each worker builds its own model or index.
        shared = spark.sparkContext.broadcast((items["item_id"].to_pylist(), items["text"].to_pylist()))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = build_index(*shared.value, shingle_words)
            for batch in batches:
                data, offsets = ta.column_bytes(pc.utf8_lower(batch["text"]))
                rows, links = [], []
                for low, high in ta.row_groups(offsets, ta.GROUP_BYTES):
                    words, at = ta.word_hashes(data, offsets[low:high + 1], ta.NON_WORD)
                    for row in index.candidates(words, at):
                        for link in index.search(words[at[row]:at[row + 1]], threshold):
                            rows.append(low + row)
                            links.append(link)
                if rows:
                    columns = [pa.array(c) for c in zip(*links)]
                    yield pa.record_batch([batch["doc_id"].take(pa.array(rows)), *columns],
                                          names=["doc_id", "item_id", "similarity", "first_word", "n_words"])

        links = docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
            search, f"doc_id {kind}, item_id bigint, similarity double, first_word bigint, n_words bigint")
        found = links if found is None else found.union(links)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns. Rows
    without doc_id can't be told apart and stay."""
    found = find_benchmark(docs, benchmark, **options).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
