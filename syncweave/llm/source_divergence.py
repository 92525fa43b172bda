"""How far the word use of sources differs within each language.

The counts of terms by source form one matrix per language: a row for each source, a
column for each term. Its columns are dealt into blocks, and a task holds a block as a
quadtree: a node splits a square in four, and squares without any count are not split
further. Two rows are compared by walking down the tree for both at once. Where both
squares are empty, all their terms cost the same, so the number of columns is enough;
only columns with a count are looked at one by one. Sums over blocks give the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from syncweave.llm.text_arrays import column_bytes, row_groups
from syncweave.session import run_dir

#: Shares are whole numbers out of this many, plus one.
SCALE = 1_000_000_000
#: Cells of a block if all were filled, and pairs of squares that are split at once.
BLOCK_CELLS, STEP = 1 << 18, 1 << 18
#: Bytes of text whose words are listed at once.
PIECE_BYTES = 1 << 22

GAPS = "lang string, source string, part string, item string, value bigint"

#: Letters and everything beyond ASCII make terms; A-Z is read as a-z.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _pieces(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, pa.Array]]:
    """First row and texts of pieces of about PIECE_BYTES; a long text gives several."""
    for first, stop in row_groups(offsets, PIECE_BYTES):
        start, end = int(offsets[first]), int(offsets[stop])
        if stop - first > 1 or end - start <= PIECE_BYTES:
            text = data[start:end].tobytes().translate(_LETTERS)
            at = (offsets[first:stop + 1] - start).astype(np.int64)
            yield first, pa.Array.from_buffers(pa.large_string(), stop - first, [None, pa.py_buffer(at), pa.py_buffer(text)])
            continue
        while start < end:
            text = data[start:min(end, start + PIECE_BYTES)].tobytes().translate(_LETTERS)
            while start + len(text) < end and text[-1] != 32:
                text += data[start + len(text):min(end, start + len(text) + 4096)].tobytes().translate(_LETTERS)
                if (cut := text.rfind(b" ", PIECE_BYTES - 1)) >= 0:
                    text = text[:cut + 1]
            yield first, pa.array([text.decode()], pa.large_string())
            start += len(text)


def _summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, the sums of their ``n`` and how often each occurs."""
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.diff(keys[order], prepend=-1))
    if not len(first):
        return keys, n, n
    return keys[order][first], np.add.reduceat(n[order], first), np.diff(np.append(first, len(keys)))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Terms of a batch by language and source: occurrences and texts. Every group also
    gives a row without a term."""
    for batch in batches:
        known, group = {}, []
        for pair in zip(batch["lang"].to_pylist(), batch["source"].to_pylist()):
            group.append(known.setdefault(pair, len(known)))
        terms: dict[str, int] = {}
        keys, times = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for first, texts in _pieces(*column_bytes(batch["text"])):
            split = pc.split_pattern(texts, " ")
            words, row = pc.list_flatten(split), pc.list_parent_indices(split)
            held = pc.not_equal(words, "")
            coded = words.filter(held).dictionary_encode()
            code = np.array([terms.setdefault(t, len(terms)) for t in coded.dictionary.to_pylist()], np.int64)
            row = row.filter(held).to_numpy(zero_copy_only=False).astype(np.int64) + first
            key, n = np.unique(row << 32 | code[coded.indices.to_numpy()], return_counts=True)
            keys.append(key)
            times.append(n)
        key, n, _ = _summed(np.concatenate(keys), np.concatenate(times))
        key, n, texts = _summed(np.array(group, np.int64)[key >> 32] << 32 | key & 0xFFFFFFFF, n)
        langs, sources = (pa.array([pair[i] for pair in known], pa.string()) for i in (0, 1))
        none, zero = pa.nulls(len(known), pa.string()), pa.array(np.zeros(len(known), np.int64))
        yield pa.record_batch([langs, sources, none, zero, zero], names=["lang", "source", "term", "n", "texts"])
        yield pa.record_batch([langs.take(pa.array(key >> 32)), sources.take(pa.array(key >> 32)),
                               pa.array(list(terms), pa.string()).take(pa.array(key & 0xFFFFFFFF)), pa.array(n), pa.array(texts)],
                              names=["lang", "source", "term", "n", "texts"])


def shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(SCALE * (count + 1) / total)`` without overflow, digit by digit."""
    found, rest = np.zeros_like(counts), counts + 1
    for _ in range(3):
        rest = rest * 1000
        found = found * 1000 + rest // total
        rest %= total
    return found + 1


def gaps(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


class QuadTree:
    """The filled cells of a matrix. Each level has one bit for every quarter of the
    level above and the number of set bits before it, which is the quarter's own place."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, shape: tuple[int, int]):
        self.shape = shape
        self.depth = max(1, int(max(shape) - 1).bit_length())
        path = np.zeros(len(rows), np.int64)
        for bit in reversed(range(self.depth)):
            path = path << 2 | (rows >> bit & 1) << 1 | columns >> bit & 1
        order = np.argsort(path)
        path, self.values = path[order], values[order]
        self.bits, self.places, above = [], [], np.zeros(1, np.int64)
        for level in reversed(range(self.depth)):
            nodes = np.unique(path >> 2 * level)
            bits = np.zeros(4 * len(above), dtype=bool)
            bits[4 * np.searchsorted(above, nodes >> 2) + (nodes & 3)] = True
            self.bits.append(bits)
            self.places.append(np.cumsum(bits) - 1)
            above = nodes

    def _quarter(self, level: int, node: np.ndarray, which: np.ndarray) -> np.ndarray:
        """Place of a quarter of ``node``; -1 if it is empty."""
        at = 4 * np.maximum(node, 0) + which
        return np.where((node >= 0) & self.bits[level][at], self.places[level][at], -1)

    def sums(self, rest: np.ndarray) -> np.ndarray:
        """For rows a and b, the gaps of a's values to b's, summed over all columns. An
        empty cell has the value that ``rest`` gives for its row."""
        rows, columns = self.shape
        found, empty = np.zeros((rows, rows), np.int64), np.zeros((rows, rows), np.int64)
        # Nodes of both rows, then where their squares start: row, row, column.
        waiting = [(0, np.zeros((5, 1), np.int64))]
        while waiting:
            level, pairs = waiting.pop()
            size = 1 << self.depth - level - 1
            quarters = []
            for which in range(8):
                down_a, down_b, right = which >> 2, which >> 1 & 1, which & 1
                a, b = pairs[2] + down_a * size, pairs[3] + down_b * size
                column = pairs[4] + right * size
                inside = (a <= b) & (b < rows) & (column < columns)
                x, y = (self._quarter(level, node[inside], 2 * down + right) for node, down in ((pairs[0], down_a), (pairs[1], down_b)))
                quarters.append(np.stack([x, y, a[inside], b[inside], column[inside]]))
            pairs = np.concatenate(quarters, axis=1)
            blank = (pairs[0] < 0) & (pairs[1] < 0)
            if blank.any():
                _, _, a, b, column = pairs[:, blank]
                width = np.zeros((-(-rows // size),) * 2, np.int64)
                np.add.at(width, (a // size, b // size), np.minimum(size, columns - column))
                empty += np.repeat(np.repeat(width, size, 0), size, 1)[:rows, :rows]
            pairs = pairs[:, ~blank]
            if size > 1:
                waiting += [(level + 1, pairs[:, i:i + STEP]) for i in range(0, pairs.shape[1], STEP)]
                continue
            x, y, a, b, _ = pairs[:, pairs[2] < pairs[3]]
            p, q = np.where(x < 0, rest[a], self.values[x]), np.where(y < 0, rest[b], self.values[y])
            np.add.at(found.reshape(-1), a * rows + b, gaps(p, q))
            np.add.at(found.reshape(-1), b * rows + a, gaps(q, p))
        empty = np.triu(empty, 1)
        return found + (empty + empty.T) * gaps(rest[:, None], rest[None, :])


def _compare(cells: pa.Table, groups: pa.Table, top: int) -> pa.Table:
    """One block of a language: sums for pairs of sources, and each source's best terms."""
    groups = groups.sort_by("source")
    lang, sources = groups["lang"][0].as_py(), groups["source"].combine_chunks()
    size, vocabulary = len(sources), groups["vocabulary"][0].as_py()
    a, b = np.divmod(np.arange(size * size), size)
    if not cells.num_rows:
        out = [(a, sources.take(pa.array(b)), np.zeros(size * size, np.int64), "pair")]
    else:
        totals = groups["total"].to_numpy() + vocabulary
        terms = pc.unique(cells["term"]).sort()
        row, column = (pc.index_in(c, v).to_numpy().astype(np.int64) for c, v in ((cells["source"], sources), (cells["term"], terms)))
        n = cells["n"].to_numpy()
        p = shares(n, totals[row])
        tree = QuadTree(row, column, p, (size, len(terms)))
        out = [(a, sources.take(pa.array(b)), tree.sums(shares(np.zeros(size, np.int64), totals)).ravel(), "pair")]
        everywhere = np.zeros(len(terms), np.int64)
        np.add.at(everywhere, column, n)
        q = shares(everywhere, groups["total"].to_numpy().sum() + vocabulary)[column]
        more = np.flatnonzero(p > q)
        value = gaps(p[more], q[more])
        order = np.lexsort((column[more], -value, row[more]))
        more, value = more[order], value[order]
        place = np.arange(len(more)) - np.searchsorted(row[more], row[more])
        best = place < top
        out.append((row[more][best], terms.take(pa.array(column[more][best])), value[best], "term"))
    return pa.concat_tables(
        pa.table({"lang": pa.array([lang] * len(at), pa.string()), "source": sources.take(pa.array(at)),
                  "part": pa.array([part] * len(at), pa.string()), "item": item, "value": pa.array(value)})
        for at, item, value, part in out)


def divergence(docs: DataFrame, least_texts: int = 3, top: int = 200, block_cells: int = BLOCK_CELLS) -> DataFrame:
    """``lang, source, part, item, value, rank`` from the columns text, lang and source.

    A term is a run of letters and characters beyond ASCII, with A-Z read as a-z. A
    language keeps the terms that at least ``least_texts`` of its texts have. With one
    added to every count, a source's share of a term is ``1 + floor(10^9 * share)``, and
    the gap between shares p and q is ``floor((p - q)^2 / q)``.

    Part ``pair``: for every other source of the language, the sum of the gaps to it.
    Part ``term``: the ``top`` terms that the source has and uses more than its language
    as a whole, by their gaps. Ranks start at 1; ties follow the item's bytes.

    NULL in any column is read as an empty text. A source without terms is compared like
    any other; without kept terms all sums are 0. Repeated rows count again. A task holds
    one number for each pair of sources of a language, as many as the result has rows.
    """
    spark = docs.sparkSession
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = docs.mapInArrow(_count_terms, "lang string, source string, term string, n bigint, texts bigint")
    # One shuffle serves the sums and the number of texts over all sources.
    cells = counted.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts"))
    spread = F.sum("texts").over(Window.partitionBy("lang", "term"))
    out = run_dir(spark, "source-divergence")
    kept = cells.withColumn("spread", spread).where(F.col("term").isNull() | (F.col("spread") >= least_texts))
    kept.select("lang", "source", "term", "n").write.parquet(f"{out}/cells")
    cells = spark.read.schema("lang string, source string, term string, n bigint").parquet(f"{out}/cells")

    groups = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = cells.groupBy("lang").agg(F.count_distinct("term").alias("vocabulary"), F.count_distinct("source").alias("sources"))
    columns = F.greatest(F.lit(64), F.lit(block_cells) / F.col("sources"))
    langs = langs.select("lang", "vocabulary", F.greatest(F.lit(1), F.ceil(F.col("vocabulary") / columns)).cast("int").alias("blocks"))
    blocks = groups.join(langs, "lang").select("lang", "source", "total", "vocabulary", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    dealt = cells.where("term is not null").join(langs, "lang").select(
        F.col("lang").alias("of"), F.pmod(F.xxhash64("term"), "blocks").cast("int").alias("part"),
        *[F.col(c).alias(c) for c in ("source", "term", "n")])
    found = dealt.groupBy("of", "part").cogroup(blocks.groupBy("lang", "block")).applyInArrow(
        partial(_compare, top=top), GAPS)
    # Both parts of the result read what the blocks gave, so it is kept.
    found.write.parquet(f"{out}/gaps")
    found = spark.read.schema(GAPS).parquet(f"{out}/gaps")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = found.where("part = 'pair' and source <> item").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    terms = found.where("part = 'term'").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(terms)
