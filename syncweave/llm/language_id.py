"""Language of a text by naive Bayes over hashed character n-grams.

Runs of one to three characters, lower-cased and with everything but letters read
as a space, are hashed into a fixed number of buckets. Spark sums the buckets of
the training texts by language; the resulting matrix of log-probabilities is
broadcast (400 KB a language) and numpy adds up the rows that a text hits.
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

ORDERS = 3
BUCKETS = 1 << 15
UNDETERMINED = "und"
_IS_LETTER = np.array([chr(c).isalpha() for c in range(0x3000)])
_FACTOR = np.uint32(0x9E3779B1)


def _grams(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, list[np.ndarray]]]:
    """For ranges of rows: first and last row, the rows' character offsets, and
    for each n-gram length the bucket at each character. The last n - 1 places of
    a row start no n-gram and hold bucket 0, which no n-gram uses."""
    data, offsets = ta.column_bytes(pc.utf8_lower(column.cast(pa.large_string())))
    for low, high in ta.row_groups(offsets, 1 << 20):
        raw = data[offsets[low]:offsets[high]]
        if not len(raw):
            yield low, high, np.zeros(high - low + 1, dtype=np.int64), [np.zeros(0, dtype=np.int64)] * ORDERS
            continue
        begins = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
        at = begins[offsets[low:high + 1] - offsets[low]]
        text = np.frombuffer(raw.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
        text = np.where(_IS_LETTER[np.minimum(text, len(_IS_LETTER) - 1)] | (text >= len(_IS_LETTER)), text, 32).astype(np.uint32)
        hashed, buckets = text * _FACTOR, []
        for n in range(ORDERS):
            if n:
                hashed[:-n] = (hashed[:-n] ^ (hashed[:-n] >> np.uint32(15))) * _FACTOR + text[n:]
            bucket = ((hashed ^ (hashed >> np.uint32(16))) * _FACTOR >> np.uint32(17)).astype(np.int64)
            np.maximum(bucket, 1, out=bucket)
            for back in range(1, n + 1):
                ends = at[1:] - back
                bucket[ends[ends >= at[:-1]]] = 0
            buckets.append(bucket)
        yield low, high, at, buckets


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch["lang"].to_pylist(), dtype=object)
        for lang in set(langs):
            total = counts.setdefault(lang, np.zeros((ORDERS, BUCKETS), dtype=np.int64))
            for _, _, _, buckets in _grams(batch["text"].filter(pa.array(langs == lang))):
                for n, bucket in enumerate(buckets):
                    total[n] += np.bincount(bucket, minlength=BUCKETS)
    for lang, total in counts.items():
        cells = np.flatnonzero(total)
        yield pa.record_batch([pa.array([lang] * len(cells), pa.string()), pa.array(cells.astype(np.int32)),
                               pa.array(total.ravel()[cells])], names=["lang", "cell", "n"])


@dataclass
class LanguageModel:
    languages: list[str]
    #: log-probability of each bucket, by language and n-gram length
    matrix: np.ndarray

    def predict(self, column: pa.Array) -> pa.StructArray:
        """Language and posterior probability of each text."""
        names, scores = [], []
        for low, high, at, buckets in _grams(column):
            total = np.zeros((high - low, len(self.languages)))
            full = np.flatnonzero(np.diff(at))
            if len(full) and self.languages:
                for k in range(len(self.languages)):
                    places = sum(self.matrix[k, n][bucket] for n, bucket in enumerate(buckets))
                    total[full, k] = np.add.reduceat(places, at[:-1][full], dtype=np.float64)
                # n-grams of several lengths repeat each other's evidence.
                total /= ORDERS
                total -= total.max(axis=1, keepdims=True)
                chance = np.exp(total)
                chance /= chance.sum(axis=1, keepdims=True)
                best = chance.argmax(axis=1)
            for i, text in enumerate(column.slice(low, high - low).to_pylist()):
                known = bool(text) and bool(self.languages) and any(map(str.isalpha, text))
                names.append(self.languages[best[i]] if known else UNDETERMINED)
                scores.append(float(chance[i, best[i]]) if known else 0.0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                          names=["lang_pred", "score"])


def train(labelled: DataFrame, texts_per_language: int = 20_000) -> LanguageModel:
    """Learn from rows with ``text`` and ``lang``; NULLs in either teach nothing.

    Of each language about ``texts_per_language`` texts are counted, picked by a
    hash of the text. The driver receives bucket counts only.
    """
    labelled = labelled.where("text is not null and lang is not null").select("text", F.col("lang").cast("string").alias("lang"))
    share = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / F.lit(1_000_000.0)
    keep = F.lit(False)
    for row in labelled.groupBy("lang").count().collect():
        keep = keep | ((F.col("lang") == row["lang"]) & (share < texts_per_language / row["count"]))
    counts = (labelled.where(keep).mapInArrow(_count, "lang string, cell int, n bigint")
              .groupBy("lang", "cell").agg(F.sum("n").alias("n")).toArrow())
    langs, cells, n = np.array(counts["lang"].to_pylist(), dtype=object), counts["cell"].to_numpy(), counts["n"].to_numpy()
    languages = sorted(set(langs))
    matrix = np.zeros((len(languages), ORDERS, BUCKETS))
    for k, lang in enumerate(languages):
        matrix[k].ravel()[cells[langs == lang]] = n[langs == lang]
    matrix[:, :, 0] = 0
    matrix = np.log((matrix + 0.5) / (matrix.sum(axis=2, keepdims=True) + 0.5 * BUCKETS))
    matrix[:, :, 0] = 0
    return LanguageModel(languages, matrix.astype(np.float32))


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) from the whole ``text``.

    A text that is NULL or has no letter is ``und`` with score 0. Columns of those
    two names are replaced; all other columns and rows stay as they are.
    """
    # Plain values, from which each worker builds its own model or index.
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.matrix))

    @F.arrow_udf("lang_pred string, score double")
    def predict(text: pa.Array) -> pa.Array:
        return LanguageModel(*shared.value).predict(text)

    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*kept, predict("text").alias("score")).select(*kept, "score.lang_pred", "score.score")


def drop_undetermined(docs: DataFrame, model: LanguageModel, least: float = 0.5) -> DataFrame:
    """The documents whose language can be told, with their own columns: texts with a
    letter to which the model gives one language with a chance of ``least`` or more."""
    names = docs.columns
    found = with_language(docs.select(F.struct(*names).alias("doc"), "text"), model)
    told = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= least)
    return found.where(told).select(*[F.col("doc").getField(n).alias(n) for n in names])
