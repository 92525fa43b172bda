"""Near-duplicate documents by b-bit MinHash, confirmed on the whole sets.

1. Every text becomes its set of word shingles and a MinHash signature. Texts
   with equal sets form one class, so a group of copies costs one row from here
   on.
2. Classes that share a band of minima meet in a bucket. Only the two low bits
   of every minimum travel with them; equal bit pairs, corrected for chance
   collisions, estimate the similarity.
3. Connected estimates form clusters. The sets of a cluster are compared exactly,
   so an estimate alone never links or separates two texts.
4. Connected components of the exact links are the groups.

With 25 bands of 5 minima, two texts at a similarity of 0.8 miss every band with
a chance of 5e-5, and at 0.9 with one of 1e-10. Within buckets and clusters a text
that is already connected is not compared again, so a large group of similar texts
needs about one pass for each text outside it. A bucket or cluster too large for a
task is split, and the parts meet pairwise.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncweave.llm import text_arrays as ta
from syncweave.llm.components import connected_components
from syncweave.session import cut_lineage

BANDS, ROWS = 25, 5
HASHES = 128
_random = np.random.default_rng(7)
_FACTOR = _random.integers(1, 2**32, HASHES, dtype=np.uint32) | np.uint32(1)
_SHIFT = _random.integers(0, 2**32, HASHES, dtype=np.uint32)
_BAND = _random.integers(1, 2**63, (BANDS, ROWS), dtype=np.uint64) | np.uint64(1)
_PAIRS = np.uint64(0x5555555555555555)

SIGNATURES = ("doc_id bigint, n_shingles bigint, set_1 bigint, set_2 bigint, "
              "signature binary, bands array<bigint>")


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For ranges of rows: first and last row, their sorted distinct shingles, offsets."""
    data, offsets = ta.column_bytes(column)
    for low, high in ta.row_groups(offsets, ta.GROUP_BYTES):
        words, at = ta.word_hashes(data, offsets[low:high + 1])
        shingles, at = ta.shingle_hashes(words, at, size)
        for a, b in zip(at[:-1], at[1:]):
            shingles[a:b].sort()
        new = np.ones(len(shingles), dtype=bool)
        new[1:] = shingles[1:] != shingles[:-1]
        new[at[:-1][at[:-1] < len(new)]] = True
        yield low, high, shingles[new], np.concatenate([[0], np.cumsum(new)])[at]


def _signatures(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_1", pa.int64()),
                        ("set_2", pa.int64()), ("signature", pa.binary()), ("bands", pa.list_(pa.int64()))])
    for batch in batches:
        for low, high, sets, at in shingle_sets(batch["text"], size):
            n = np.diff(at)
            full = np.flatnonzero(n)
            begins = at[:-1][full]
            minima = np.empty((len(full), HASHES), dtype=np.uint32)
            name = np.zeros((2, high - low), dtype=np.uint64)
            if len(full):
                folded = (sets >> np.uint64(32)).astype(np.uint32)
                hashed = np.empty_like(folded)
                for k in range(HASHES):
                    np.multiply(folded, _FACTOR[k], out=hashed)
                    hashed += _SHIFT[k]
                    minima[:, k] = np.minimum.reduceat(hashed, begins)
                # The set's name: two independent sums over its members.
                name[0, full] = np.add.reduceat(sets, begins)
                name[1, full] = np.add.reduceat(ta.mix(sets ^ np.uint64(0x5851F42D4C957F2D)), begins)
            bits = np.stack([(minima >> 1) & 1, minima & 1], axis=2).astype(bool)
            packed = np.packbits(bits.reshape(len(full), -1), axis=1).tobytes()
            width = HASHES // 4
            signatures: list = [None] * (high - low)
            for i, row in enumerate(full):
                signatures[row] = packed[i * width:(i + 1) * width]
            bands = (minima[:, :BANDS * ROWS].reshape(-1, BANDS, ROWS) * _BAND).sum(axis=2, dtype=np.uint64)
            bands = ta.mix(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
            ends = np.zeros(high - low + 1, dtype=np.int32)
            ends[1:] = np.cumsum((n > 0) * BANDS)
            empty = n == 0
            yield pa.record_batch([
                batch["doc_id"].slice(low, high - low), pa.array(n),
                pa.array(name[0].view(np.int64), mask=empty), pa.array(name[1].view(np.int64), mask=empty),
                pa.array(signatures, pa.binary()), pa.ListArray.from_arrays(ends, bands.ravel()),
            ], schema=schema)


def least_matches(similarity: float) -> int:
    """Equal bit pairs that two sets of this similarity have at least, but for
    a chance of about 3e-6."""
    p = similarity + (1 - similarity) / 4
    return int(HASHES * p - 4.5 * (HASHES * p * (1 - p)) ** 0.5)


def matches(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Equal bit pairs of signatures (rows of four 64-bit words)."""
    x = one ^ others
    return HASHES - np.bitwise_count((x | (x >> np.uint64(1))) & _PAIRS).sum(axis=-1, dtype=np.int64)


def spanning_links(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect what ``linked`` connects among ``n`` items.

    ``linked(i, rest)`` tells which of ``rest`` link to item i. An item that has
    been reached is never again compared as one of ``rest``.
    """
    rest = np.arange(n)
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            item = reached.pop()
            hit = linked(item, rest)
            if hit.any():
                yield item, rest[hit]
                reached.extend(rest[hit])
                rest = rest[~hit]


def _signature_words(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint64).reshape(-1, HASHES // 32)


def _links(a: list[np.ndarray], b: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    if a:
        yield pa.record_batch([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])


def _bucket_links(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for table, at in ta.sorted_groups(batches, ["bucket", "part"]):
        sizes = np.diff(at)
        pick = np.repeat(sizes > 1, sizes)
        table, sizes = table.filter(pa.array(pick)), sizes[sizes > 1]
        if not len(sizes):
            continue
        ids, words = table["doc_id"].to_numpy(), _signature_words(table["signature"])
        at = np.concatenate([[0], np.cumsum(sizes)])
        a, b = [], []
        few = sizes <= 4
        left = np.repeat(np.where(few, sizes, 0), sizes) - (np.arange(len(ids)) - np.repeat(at[:-1], sizes))
        for step in range(1, 4):
            i = np.flatnonzero(left > step)
            i = i[matches(words[i], words[i + step]) >= least]
            a.append(ids[i])
            b.append(ids[i + step])
        for g in np.flatnonzero(~few):
            own, sig = ids[at[g]:at[g + 1]], words[at[g]:at[g + 1]]
            for item, hit in spanning_links(len(own), lambda i, rest: matches(sig[i], sig[rest]) >= least):
                a.append(np.full(len(hit), own[item]))
                b.append(own[hit])
        yield from _links(a, b)


def _exact_links(batches: Iterator[pa.RecordBatch], size: int, percent: int, least: int) -> Iterator[pa.RecordBatch]:
    for table, at in ta.sorted_groups(batches, ["cluster", "part"]):
        a, b = [], []
        for low, high in zip(at[:-1], at[1:]):
            group = table.slice(low, high - low)
            ids, words = group["doc_id"].to_numpy(), _signature_words(group["signature"])
            parts = [(s, np.diff(o)) for _, _, s, o in shingle_sets(group["text"].combine_chunks(), size)]
            sets, n = np.concatenate([s for s, _ in parts]), np.concatenate([c for _, c in parts])
            begin = np.concatenate([[0], np.cumsum(n)])

            def linked(i: int, rest: np.ndarray) -> np.ndarray:
                hit = matches(words[i], words[rest]) >= least
                near = rest[hit]
                if len(near):
                    own = sets[begin[i]:begin[i + 1]]
                    shared = np.empty(len(near), dtype=np.int64)
                    for k, other in enumerate(near):
                        there = sets[begin[other]:begin[other + 1]]
                        found = np.searchsorted(own, there)
                        found[found == len(own)] = 0
                        shared[k] = np.count_nonzero(own[found] == there)
                    hit[hit] = 100 * shared >= percent * (n[i] + n[near] - shared)
                return hit

            for item, hit in spanning_links(len(ids), linked):
                a.append(np.full(len(hit), ids[item]))
                b.append(ids[hit])
        yield from _links(a, b)


def _in_parts(rows: DataFrame, key: str, weight, limit: int) -> DataFrame:
    """Add ``part``: 0, or for a key heavier than ``limit`` the numbers of all
    pairs of blocks that the row belongs to, so that any two rows of the key meet."""
    heavy = (rows.groupBy(key).agg(F.sum(weight).alias("_weight")).where(F.col("_weight") > limit)
             .select(key, F.ceil(F.col("_weight") / F.lit(limit / 2)).cast("long").alias("_blocks")))
    blocks, own = F.col("_blocks"), F.pmod(F.xxhash64("doc_id"), F.col("_blocks"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1),
                        lambda j: F.least(own, j) * blocks + F.greatest(own, j))
    return (rows.join(heavy, key, "left")
            .withColumn("part", F.explode(F.when(blocks.isNull(), F.array(F.lit(0).cast("long"))).otherwise(pairs)))
            .drop("_blocks"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                    bucket_rows: int = 1_000_000, cluster_shingles: int = 8_000_000) -> DataFrame:
    """Group documents whose shingle sets reach ``percent`` % of intersection over union.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns for every row ``doc_id, n_shingles, component_id, kept``: the size of
    its set, the smallest doc_id it is linked to over any number of links, and
    whether that is its own. Words are runs between ASCII white space, A-Z read as
    a-z. Fewer words than a shingle form one shingle. NULL, empty and blank texts
    have no shingle and are linked with nothing, as are rows without doc_id.
    Repeated rows come back repeated. ``bucket_rows`` and ``cluster_shingles`` say
    when the work on one group is split over tasks; they do not change the result.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    least = least_matches(percent / 100)
    signed = cut_lineage(docs.mapInArrow(partial(_signatures, size=shingle_words), SIGNATURES))

    classes = (signed.where("set_1 is not null and doc_id is not null")
               .groupBy("set_1", "set_2").agg(F.min("doc_id").alias("first_id")))
    first = signed.join(classes.select("set_1", "set_2", F.col("first_id").alias("doc_id")),
                        ["set_1", "set_2", "doc_id"], "left_semi").dropDuplicates(["set_1", "set_2", "doc_id"])
    banded = first.select("doc_id", "signature", F.explode("bands").alias("bucket"))
    near = (_in_parts(banded, "bucket", F.lit(1), bucket_rows)
            .repartition(parts, "bucket", "part").sortWithinPartitions("bucket", "part")
            .mapInArrow(partial(_bucket_links, least=least), "a bigint, b bigint"))
    clusters = cut_lineage(connected_components(near).select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))
                           .join(first.select("doc_id", "signature", "n_shingles", "set_1", "set_2"), "doc_id"))
    members = _in_parts(clusters, "cluster", F.col("n_shingles"), cluster_shingles)
    links = (members.join(docs, "doc_id")
             .repartition(parts, "cluster", "part").sortWithinPartitions("cluster", "part")
             .select("cluster", "part", "doc_id", "signature", "text")
             .mapInArrow(partial(_exact_links, size=shingle_words, percent=percent, least=least), "a bigint, b bigint"))
    found = connected_components(links).withColumnRenamed("node", "first_id")
    groups = (classes.join(found, "first_id", "left")
              .select("set_1", "set_2", F.coalesce("component", "first_id").alias("component_id")))
    return (signed.select("doc_id", "n_shingles", "set_1", "set_2").join(groups, ["set_1", "set_2"], "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)).alias("kept")))


def keep_first(docs: DataFrame, **options) -> DataFrame:
    """One document of each near-duplicate group, with all its columns: the one
    with the smallest doc_id. Rows that repeat doc_id and text count as one."""
    found = near_duplicates(docs, **options)
    dropped = found.where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])
