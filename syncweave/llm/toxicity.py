"""Toxicity by compression distance between two zstandard dictionaries.

One dictionary is trained on ordinary text, one on the vocabulary that is typical
of toxic text. Every word of a document is a window: what matters is how many
bytes it takes after each dictionary. The two lengths of a window are calibrated
on labelled documents that neither dictionary has seen, and the windows' evidence
is summed over the whole text.

The classifier is fitted on the driver from a bounded sample of labelled texts;
scoring runs in Arrow batches and compresses each distinct word of a task once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard as zstd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncweave.llm import text_arrays as ta

#: Both dictionaries end with this text and every window starts with it, so that
#: zstandard always finds a match and never falls back to storing a window raw.
LEAD = b"<window begins here, 0123456789>"
#: zstandard looks for no match in the last eight bytes, so these end every window.
TAIL = b"#window#"
KEEP_WORDS = 2_000_000
_WORD = re.compile(r"[^\W\d_]{4,}")


def typical_words(toxic: list[str], ordinary: list[str]) -> dict[str, int]:
    """Words far more common in toxic than in ordinary texts (log-likelihood ratio
    of 15 or more, 20 times the rate), with their counts. A word counts once for
    each word it follows, so copies of a text do not add up."""
    counts = []
    for texts in (toxic, ordinary):
        seen = set()
        for text in texts:
            words = _WORD.findall(text.lower())
            seen.update(zip(["", *words], words))
        counts.append(Counter(word for _, word in seen))
    totals = [sum(c.values()) + 1 for c in counts]
    share = totals[0] / sum(totals)
    found = {}
    for word, n in counts[0].items():
        m = counts[1][word]
        ratio = 2 * (n * np.log(n / ((n + m) * share)) + (m * np.log(m / ((n + m) * (1 - share))) if m else 0))
        if n >= 3 and ratio >= 15 and (n + 0.5) / totals[0] >= 20 * (m + 0.5) / totals[1]:
            found[word] = n
    return found


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """Content of a trained dictionary, ending with LEAD. The trainer passes over
    samples of under eight bytes; where it leaves room, they fill it."""
    if not samples:
        return LEAD
    while len(samples) < 200:  # the trainer refuses very few samples
        samples = samples * 2
    try:
        trained = zstd.train_dictionary(size, samples)
    except zstd.ZstdError:  # too little text to find anything repeated in it
        return b"".join(samples)[:size] + LEAD
    # The content follows the entropy tables; it is all that windows this short use.
    content = trained.as_bytes()[-min(size, sum(map(len, samples))):]
    left_out = b""
    for sample in dict.fromkeys(samples):
        if len(left_out) + len(content) + len(sample) > size:
            break
        if sample not in content:
            left_out += sample
    return left_out + content + LEAD


def _samples(words: dict[str, int]) -> list[bytes]:
    return [f" {word} ".encode() for word, n in sorted(words.items()) for _ in range(min(n, 20))]


@dataclass
class CompressionClassifier:
    """Two dictionaries, the evidence of each pair of window lengths, and the
    logistic curve from a document's evidence to its score."""

    ordinary: bytes
    toxic: bytes
    evidence: np.ndarray = field(default_factory=lambda: np.zeros((64, 64)))
    slope: tuple[float, float] = (1.0, 0.0)

    def __post_init__(self):
        self._known = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int16)
        self._compress = None

    def __getstate__(self):
        return {**self.__dict__, "_compress": None, "_known": (np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int16))}

    def lengths(self, words: list[bytes]) -> np.ndarray:
        """Compressed length of each window after either dictionary, packed as
        64 * ordinary + toxic, both from the shortest possible window."""
        if self._compress is None:
            self._compress = []
            options = zstd.ZstdCompressionParameters(
                window_log=17, hash_log=15, chain_log=15, search_log=4, min_match=3, target_length=0,
                strategy=zstd.STRATEGY_BTOPT, write_content_size=False, write_checksum=False, write_dict_id=False)
            for content in (self.ordinary, self.toxic):
                tool = zstd.ZstdCompressor(compression_params=options, dict_data=zstd.ZstdCompressionDict(
                    content, dict_type=zstd.DICT_TYPE_RAWCONTENT))
                self._compress.append((tool, len(tool.compress(LEAD + TAIL))))
        both = []
        windows = [LEAD + b" " + word + b" " + TAIL for word in words]
        for tool, least in self._compress:
            packed = tool.multi_compress_to_buffer(windows, threads=1)
            both.append([len(packed[i]) - least for i in range(len(windows))])
        a, b = np.clip(np.array(both), 0, 63)
        return (64 * a + b).astype(np.int16)

    def windows(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Packed lengths of all words of a text column and the rows' offsets."""
        data, offsets = ta.column_bytes(pc.utf8_lower(column.cast(pa.large_string())))
        hashes, first, last, at = ta.word_spans(data, offsets, ta.NON_WORD)
        wide = (last - first >= 4) & (last - first <= 48)
        distinct, where, back = np.unique(hashes[wide], return_index=True, return_inverse=True)
        known, lengths = self._known
        place = np.minimum(np.searchsorted(known, distinct), max(0, len(known) - 1))
        found = known[place] == distinct if len(known) else np.zeros(len(distinct), dtype=bool)
        values = np.zeros(len(distinct), dtype=np.int16)
        values[found] = lengths[place[found]]
        if not found.all():
            where = where[~found]
            begin, end, raw = first[wide][where], last[wide][where], data.tobytes()
            values[~found] = self.lengths([raw[a:b] for a, b in zip(begin, end)])
            if len(known) < KEEP_WORDS:
                known = np.concatenate([known, distinct[~found]])
                order = np.argsort(known, kind="stable")
                self._known = known[order], np.concatenate([lengths, values[~found]])[order]
        return values[back], np.concatenate([[0], np.cumsum(wide)])[at]

    def total(self, column: pa.Array) -> np.ndarray:
        """Summed evidence of each text: only windows that speak for toxicity
        count, so a long ordinary text does not outweigh them."""
        packed, at = self.windows(column)
        weight = np.concatenate([[0.0], np.cumsum(self.evidence.ravel()[packed])])
        return weight[at[1:]] - weight[at[:-1]]

    def score(self, column: pa.Array) -> np.ndarray:
        """Chance that each text is toxic, from few rows at a time."""
        _, offsets = ta.column_bytes(column)
        total = [self.total(column.slice(a, b - a)) for a, b in ta.row_groups(offsets, 1 << 21)]
        a, b = self.slope
        return 1 / (1 + np.exp(-np.clip(a * np.concatenate([*total, np.zeros(0)]) + b, -30, 30)))


def fit(texts: list[str], toxic: list[int]) -> CompressionClassifier:
    """Train dictionaries on two thirds of the labelled texts, calibrate on the others.
    Without a toxic text nothing speaks for toxicity and every score is near 0."""
    parts: list[list[list[str]]] = [[[], []], [[], []]]
    for text, label in sorted(set(zip(texts, toxic))):
        side = parts[label]
        side[len(side[0]) > 2 * len(side[1])].append(text)
    (seen_ok, new_ok), (seen_toxic, new_toxic) = parts
    words = typical_words(seen_toxic, seen_ok)
    plain = " ".join(" ".join(_WORD.findall(text.lower())) for text in seen_ok[:3000]).encode()
    plain = [b" " + plain[i:i + 100] for i in range(0, min(len(plain), 5_000_000), 100)]
    model = CompressionClassifier(_dictionary(plain, 65536), _dictionary(_samples(words), 32768))
    if not new_toxic or not new_ok or not words:
        return CompressionClassifier(model.ordinary, model.toxic, slope=(1.0, -4.0))
    cells = []
    for texts in (new_ok, new_toxic):
        packed, _ = model.windows(pa.array(texts))
        cells.append(np.bincount(packed, minlength=64 * 64).astype(float))
    rate = [(c + 0.5 * (cells[0] + cells[1] + 1) / (cells[0].sum() + cells[1].sum())) / (c.sum() + 1) for c in cells]
    ratio = np.log(np.maximum(rate[1], 1e-12) / np.maximum(rate[0], 1e-7))
    model.evidence = np.where((ratio >= 3) & (cells[1] >= 2), ratio, 0).reshape(64, 64)
    x = np.concatenate([model.total(pa.array(new_ok)), model.total(pa.array(new_toxic))])
    y = np.repeat([0.0, 1.0], [len(new_ok), len(new_toxic)])
    a, b = 1.0, -2.0
    for _ in range(50):  # Newton steps of a logistic regression with a small ridge
        p = 1 / (1 + np.exp(-np.clip(a * x + b, -30, 30)))
        w = p * (1 - p)
        gradient = np.array([((y - p) * x).sum() - 0.1 * a, (y - p).sum() - 0.1 * b])
        hessian = np.array([[(w * x * x).sum() + 0.1, (w * x).sum()], [(w * x).sum(), w.sum() + 0.1]])
        step = np.clip(np.linalg.solve(hessian, gradient), -1, 1)
        a, b = a + step[0], b + step[1]
    model.slope = float(a), float(b)
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, texts_per_label: int, longest: int) -> DataFrame:
    """``text, toxic``: about ``texts_per_label`` different texts of each label, picked by
    a hash of the text. Labels meet ids and hashes; only the sample's texts are moved."""
    docs = docs.where(F.length("text") <= longest).select("doc_id", F.xxhash64("text").alias("hash"), "text")
    marked = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    # Copies of a text count once, so that a large group of them can't fill the sample.
    different = docs.select("doc_id", "hash").join(marked, "doc_id").groupBy("hash", "toxic").agg(F.min("doc_id").alias("doc_id"))
    counts = {row["toxic"]: row["count"] for row in different.groupBy("toxic").count().collect()}
    share = F.pmod("hash", F.lit(1_000_000)) / F.lit(1_000_000.0)
    limit = F.when(F.col("toxic") == 1, texts_per_label / counts.get(1, 1)).otherwise(texts_per_label / counts.get(0, 1))
    return (docs.join(F.broadcast(different.where(share < limit)), ["doc_id", "hash"])
            .groupBy("hash", "toxic").agg(F.first("text").alias("text")).select("text", "toxic"))


def train(docs: DataFrame, labels: DataFrame, texts_per_label: int = 6000, longest: int = 20_000) -> CompressionClassifier:
    """Fit on the texts of ``docs`` (``doc_id, text``) that ``labels`` (``doc_id, toxic``)
    marks with 0 or 1; other values and NULL texts teach nothing.

    The driver takes about ``texts_per_label`` texts of each label, of at most
    ``longest`` characters each: under 250 MB, as a rule 40 MB.
    """
    rows = labelled_sample(docs, labels, texts_per_label, longest).collect()
    return fit([row["text"] for row in rows], [row["toxic"] for row in rows])


def with_toxicity(docs: DataFrame, model: CompressionClassifier, threshold: float = 0.7) -> DataFrame:
    """Add ``score`` (0 to 1, higher: more likely toxic) and ``predicted`` (1 from
    ``threshold`` on) from the whole ``text``. NULL and empty texts get the score of
    a text without evidence; all other columns and rows stay as they are."""

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        return pa.array(model.score(text))

    return docs.withColumn("score", score("text")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(docs: DataFrame, model: CompressionClassifier, threshold: float = 0.7) -> DataFrame:
    """The documents that are not predicted toxic, with their own columns."""
    names = docs.columns
    scored = with_toxicity(docs.select(F.struct(*names).alias("doc"), "text"), model, threshold)
    return scored.where("predicted = 0").select(*[F.col("doc").getField(n).alias(n) for n in names])
