"""Order MinHash fingerprints: how much of a text is kept, and in which order.

The k-mers of a text are its runs of ``K`` words. A hash deals them into ``SLOTS`` slots and
ranks them; equal ones are numbered by occurrence and rank in that order. Each slot takes
its two smallest numbered k-mers, puts them back into text order and hashes the pair.
Two texts share a slot's value if they share its smallest k-mers in the same order, so
moved text counts as changed, as for edit distance.

All of this is one Spark expression over the text column. K-mers are held as one 64-bit
number each (hash in the upper bits, place in the text below), which Spark sorts as plain
numbers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

K, SLOTS = 3, 64
#: Bits of a k-mer's place: texts of up to 134 million words.
PLACE_BITS = 27
_PLACE = (1 << PLACE_BITS) - 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _hash(packed: Column) -> Column:
    return F.shiftrightunsigned(packed, PLACE_BITS)


def _pack(hashed: Column, place: Column) -> Column:
    return hashed.bitwiseAND(F.lit(~_PLACE)).bitwiseOR(place)


def _slot(packed: Column) -> Column:
    return F.shiftrightunsigned(packed, 64 - (SLOTS - 1).bit_length())


def _kmers(words: Column) -> Column:
    """All k-mers in rank order. A k-mer's place follows its hash in the number, so
    equal ones stand next to each other by occurrence. Fewer words than ``K`` are one."""
    places = F.sequence(F.lit(0), F.greatest(F.size(words) - K, F.lit(0)))
    return F.sort_array(F.transform(places, lambda i: _pack(F.xxhash64(*[F.get(words, i + j) for j in range(K)]), i.cast("long"))))


def _smallest(kmers: Column) -> Column:
    """The two smallest of each slot."""
    return F.filter(kmers, lambda x, i: F.coalesce(_slot(F.get(kmers, i - 2)) != _slot(x), F.lit(True)))


def _pairs(smallest: Column) -> Column:
    """For each slot in use: its number and 16 bits that stand for its pair. A slot
    with a single k-mer pairs it with NULL."""
    firsts = F.filter(F.sequence(F.lit(0), F.size(smallest) - 1),
                      lambda i: F.coalesce(_slot(F.get(smallest, i)) != _slot(F.get(smallest, i - 1)), F.lit(True)))

    def value(i: Column) -> Column:
        one, other = F.get(smallest, i), F.get(smallest, i + 1)
        other = F.when(_slot(one) == _slot(other), other)
        moved = one.bitwiseAND(F.lit(_PLACE)) > other.bitwiseAND(F.lit(_PLACE))
        pair = F.when(moved, F.xxhash64(_hash(other), _hash(one))).otherwise(F.xxhash64(_hash(one), _hash(other)))
        return F.shiftleft(_slot(one), 16).bitwiseOR(pair.bitwiseAND(F.lit(0xFFFF)))

    return F.transform(firsts, value)


def fingerprint(text: Column) -> Column:
    """Order MinHash values of a text: up to ``SLOTS`` numbers, none for a text
    without words or NULL. Equal texts have equal values."""
    words = F.split(F.replace(text, F.lit("\n"), F.lit(" ")), " ")
    found = _let(words, lambda w: _let(_kmers(w), lambda k: _let(_smallest(k), _pairs)))
    return F.when(text.rlike(r"\S"), found).otherwise(F.array().cast("array<bigint>"))


def as_text(values: Column | str) -> Column:
    """A fingerprint as text, six hexadecimal digits a slot."""
    return F.lower(F.array_join(F.transform(values, lambda v: F.lpad(F.hex(v), 6, "0")), ""))


def likeness(one: Column | str, other: Column | str) -> Column:
    """Estimated share of the text that two texts have in common, in order: 0 to 1.

    Shared slots estimate the Jaccard similarity of the k-mers squared;
    the result is the matching Dice similarity. Two texts without words are alike.
    """
    one, other = (F.col(c) if isinstance(c, str) else c for c in (one, other))
    slots = F.size(F.array_union(F.transform(one, lambda v: F.shiftright(v, 16)), F.transform(other, lambda v: F.shiftright(v, 16))))
    shared = F.pow(F.size(F.array_intersect(one, other)) / F.greatest(slots, F.lit(1)), F.lit(0.5))
    return F.when(slots == 0, F.lit(1.0)).otherwise(2 * shared / (1 + shared))


def with_next(docs: DataFrame, rows: int = 2000, most_ranges: int = 10_000, **derived: Column) -> DataFrame:
    """Add the ``derived`` columns and ``next``, a struct of all columns of the document
    that follows in descending ``doc_id``; the first follows the last. Rows without doc_id
    come last.

    The ids are cut into ranges of about ``rows`` documents, so that no task sorts them
    all. A range also gets the first document of the following one, which is what its
    last document needs; the driver sees one id a range.
    """
    spark = docs.sparkSession
    ranges = max(1, min(most_ranges, docs.count() // rows))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)] or [1.0], 10_000)).first()[0] or []
    edges = F.array(*[F.lit(cut) for cut in sorted(set(cuts))]).cast("array<bigint>")
    number = F.coalesce(F.size(F.filter(edges, lambda edge: edge < F.col("doc_id"))), F.lit(0))
    heads = sorted((row["range"], row["doc_id"]) for row in docs.where("doc_id is not null").groupBy(number.alias("range"))
                   .agg(F.max("doc_id").alias("doc_id")).collect())
    follows = spark.createDataFrame([(heads[i][0], heads[i - 1][1]) for i in range(len(heads))], "range int, doc_id bigint")
    columns = docs.columns
    tails = docs.join(F.broadcast(follows), "doc_id").select(*columns, "range", F.lit(True).alias("tail"))
    order = Window.partitionBy("range").orderBy("tail", F.desc("doc_id"), "text")
    # Derived once a row: only here is it known which rows a second range needs.
    placed = docs.select(*columns, number.alias("range"), F.lit(False).alias("tail")).union(tails).withColumns(derived)
    columns = [*columns, *derived]
    return (placed.withColumn("next", F.lead(F.struct(*columns)).over(order)).where(~F.col("tail")).select(*columns, "next"))


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every whole ``text`` and of an edited version of it, whose second
    half is replaced by the beginning of the next document (descending ``doc_id``).

    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``: the last two say how alike the text's fingerprint is to the
    edited text's and to the next document's. NULL texts are empty. Repeated rows stay.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    paired = with_next(docs, values=fingerprint(F.col("text")))
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.left("text", n - half), F.left(F.coalesce("next.text", F.lit("")), half))
    both = (paired.select("doc_id", n.cast("long").alias("n_chars"), "values", F.col("next.values").alias("next_values"), edited.alias("edited"))
            .withColumn("edited_values", fingerprint(F.col("edited"))))
    return both.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_text("values").alias("fingerprint"),
        as_text("edited_values").alias("edited_fingerprint"), likeness("values", "edited_values").alias("near_edited"),
        likeness("values", F.coalesce("next_values", "values")).alias("near_next"))
