"""Words and shingles of a whole text column, hashed in numpy.

The functions work on the bytes of an Arrow string column, so no Python
object is made per word. Long columns are walked in blocks, which bounds the
memory by the block and not by the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at once, and bytes of text whose rows are worked on together.
BLOCK_BYTES, GROUP_BYTES = 1 << 16, 1 << 20

WHITESPACE = np.zeros(256, dtype=bool)
WHITESPACE[[0x20, *range(0x09, 0x0E)]] = True

#: White space and ASCII punctuation.
NON_WORD = WHITESPACE.copy()
NON_WORD[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = True

_random = np.random.default_rng(20240611)
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_MIX_1, _MIX_2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
_PLACE = _random.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, dtype=np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


_POWER = _powers(_BASE, 2 * BLOCK_BYTES)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64), 2 * BLOCK_BYTES)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, in place."""
    x ^= x >> np.uint64(33)
    x *= _MIX_1
    x ^= x >> np.uint64(33)
    x *= _MIX_2
    x ^= x >> np.uint64(33)
    return x


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its rows; NULL is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data or b"", dtype=np.uint8), offsets


def _blocks(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> Iterator[tuple[int, int]]:
    """Spans of about BLOCK_BYTES that cut no word."""
    start, end = int(offsets[0]), int(offsets[-1])
    while start < end:
        stop = min(start + BLOCK_BYTES, end)
        if stop < end:
            row = int(offsets[np.searchsorted(offsets, stop)])
            while stop < row:
                found = np.flatnonzero(separators[data[stop:min(row, stop + 4096)]])
                if len(found):
                    stop += int(found[0])
                    break
                stop = min(row, stop + 4096)
        yield start, stop
        start = stop


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITESPACE
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words of a column: their 64-bit hashes (A-Z read as a-z), first and
    end byte, and the rows' offsets among them."""
    hashes, begins, ends = [], [], []
    for start, stop in _blocks(data, offsets, separators):
        block = data[start:stop]
        inside = ~separators[block]
        cut = np.zeros(len(block) + 1, dtype=bool)
        cut[offsets[np.searchsorted(offsets, start):np.searchsorted(offsets, stop, "right")] - start] = True
        cut[[0, -1]] = True
        before = np.concatenate([[False], inside])
        after = np.concatenate([inside, [False]])
        first = np.flatnonzero(after & (cut | ~before))
        last = np.flatnonzero(before & (cut | ~after))
        power, inverse = _POWER, _INVERSE
        if len(block) >= len(power):  # one word longer than a block
            power = _powers(_BASE, len(block) + 1)
            inverse = _powers(pow(_BASE, -1, 1 << 64), len(block) + 1)
        total = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum(_BYTE[block] * power[:len(block)], out=total[1:])
        hashes.append(mix((total[last] - total[first]) * inverse[first] + (last - first).astype(np.uint64)))
        begins.append(first + start)
        ends.append(last + start)
    if not hashes:
        none = np.zeros(0, dtype=np.int64)
        return none.astype(np.uint64), none, none, np.zeros(len(offsets), dtype=np.int64)
    begin = np.concatenate(begins)
    return np.concatenate(hashes), begin, np.concatenate(ends), np.searchsorted(begin, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray,
                separators: np.ndarray = WHITESPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and the rows' offsets among them."""
    hashes, _, _, at = word_spans(data, offsets, separators)
    return hashes, at


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words in each row, in text order, with the
    rows' offsets in them. A row of fewer words has its whole sequence as its
    only shingle, a row without words has none."""
    counts = np.diff(offsets)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_offsets = np.concatenate([[0], np.cumsum(n)])
    out = np.zeros(out_offsets[-1], dtype=np.uint64)
    # Places of the shingles' first words.
    first = np.arange(out_offsets[-1]) + np.repeat(offsets[:-1] - out_offsets[:-1], n)
    length = np.minimum(np.repeat(counts, n), size)
    for k in range(size):
        if (length > k).all():
            out += words[first + k] * _PLACE[k]
        else:
            held = length > k
            out[held] += words[first[held] + k] * _PLACE[k]
    out += length.astype(np.uint64)
    return mix(out), out_offsets


def row_groups(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``limit`` items together, at least one row each."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        stop = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        stop = min(max(stop, row + 1), rows)
        yield row, stop
        row = stop


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Cut batches sorted by ``keys`` into tables that hold whole groups, with
    the offsets of the groups. Integer keys without NULLs."""
    held: list[pa.RecordBatch] = []

    def cuts(table: pa.Table) -> np.ndarray:
        change = np.zeros(max(0, table.num_rows - 1), dtype=bool)
        for key in keys:
            change |= np.diff(table[key].to_numpy()) != 0
        return np.concatenate([[0], np.flatnonzero(change) + 1, [table.num_rows]])

    for batch in batches:
        if not batch.num_rows:
            continue
        same = held and all(held[0][k][0] == batch[k][batch.num_rows - 1] for k in keys)
        held.append(batch)
        if same:
            continue
        table = pa.Table.from_batches(held)
        offsets = cuts(table)
        if len(offsets) > 2:
            yield table.slice(0, offsets[-2]), offsets[:-1]
        held = table.slice(offsets[-2]).combine_chunks().to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield table, cuts(table)
