"""Allow or block URLs by rules, and by the words of host and path where no rule fits.

Host names run words together. A unigram Viterbi search splits them into the words that
make the name most likely, by the counts of words in the pages' titles. A multinomial
naive Bayes model over the words of host and path then learns from the URLs that the
rules decide, and decides the others.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncweave.llm import text_arrays as ta

BUCKETS = 1 << 18
LONGEST_WORD = 24
_NAMES = re.compile(r"[^\W_]+")


def host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Host, A-Z in lower case, and path of a URL; both empty without ``://``."""
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    upper, lower = "".join(map(chr, range(65, 91))), "".join(map(chr, range(97, 123)))
    return (F.translate(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), upper, lower),
            F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of ``rules`` (``host/path``, verdict) that fits, as a struct of
    ``rule, verdict``; NULL if none does. A rule fits its host and all subdomains and
    every path that starts with its own."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, _, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & F.startswith(path, F.lit(f"/{rest}"))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


@dataclass
class WordModel:
    """Unigram costs; a name that is no word costs more than any split of it."""

    cost: dict[str, float]
    unknown: float

    def __post_init__(self):
        self.split = lru_cache(maxsize=100_000)(self._split)

    def __getstate__(self):
        return {"cost": self.cost, "unknown": self.unknown}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self.__post_init__()

    def _split(self, name: str) -> tuple[str, ...]:
        best, back = [0.0] + [np.inf] * len(name), [0] * (len(name) + 1)
        for end in range(1, len(name) + 1):
            for start in range(max(0, end - LONGEST_WORD), end):
                word = name[start:end]
                cost = best[start] + self.cost.get(word, self.unknown * (1 + len(word)))
                if cost < best[end]:
                    best[end], back[end] = cost, start
        words, end = [], len(name)
        while end:
            words.append(name[back[end]:end])
            end = back[end]
        return tuple(reversed(words))


def learn_words(texts: DataFrame, column: str, vocabulary: int = 50_000) -> WordModel:
    """Count the words of ``column`` over all rows; the model keeps the
    ``vocabulary`` most frequent ones."""
    words = texts.select(F.explode(F.split(F.lower(column), r"[^\p{L}\p{N}]+")).alias("word")).where("word <> ''")
    counts = words.groupBy("word").count()
    total = counts.agg(F.sum("count")).first()[0] or 0
    top = counts.where(F.length("word") <= LONGEST_WORD).orderBy(F.desc("count"), "word").limit(vocabulary).collect()
    return WordModel({r["word"]: float(-np.log(r["count"] / (total + 1))) for r in top}, float(np.log(total + 2)))


def tokens(host: str, path: str, words: WordModel) -> list[str]:
    """Words of the host's labels and of the path, marked by where they stand.

    The top-level domain is left out: rules for whole domains would make it outweigh
    everything else.
    """
    return ([f"h:{w}" for name in _NAMES.findall(host.rpartition(".")[0] or host) for w in words.split(name)]
            + [f"p:{w}" for name in _NAMES.findall(path.lower()) for w in words.split(name)])


def _buckets(found: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
    hashes, at = ta.word_hashes(*ta.column_bytes(pa.array([" ".join(f) for f in found], pa.string())))
    return (hashes >> np.uint64(46)).astype(np.int64), at


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], words: WordModel) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` of every page.

    ``verdict`` (allow or block) is the longest fitting rule's, else the model's;
    ``score`` is the model's chance of block. NULL URLs and such without ``://`` have
    empty host and path. Repeated rows stay. If the rules decide no URL of the pages,
    nothing can be learnt and the others are allowed.
    """
    spark = pages.sparkSession
    host, path = host_and_path("url")
    judged = (pages.select("page_id", host.alias("host"), path.alias("path"))
              .withColumn("match", matching_rule(F.col("host"), F.col("path"), rules)))

    @F.arrow_udf("array<int>")
    def features(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        buckets, at = _buckets([tokens(h, p, words) for h, p in zip(hosts.to_pylist(), paths.to_pylist())])
        return pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(buckets.astype(np.int32)))

    judged = judged.withColumn("features", features("host", "path"))
    block = (F.col("match.verdict") == "block").cast("int")
    learnt = judged.where("match is not null").select(block.alias("block"), F.explode("features").alias("bucket"))
    counts = learnt.groupBy("bucket").agg(F.sum(1 - F.col("block")).alias("allow"), F.sum("block").alias("block")).toArrow()
    total = np.zeros((2, BUCKETS))
    for k, name in enumerate(("allow", "block")):
        total[k, counts["bucket"].to_numpy()] = counts[name].to_numpy()
    matrix = np.log((total + 0.1) / (total.sum(axis=1, keepdims=True) + 0.1 * BUCKETS))
    seen = total.sum(axis=0) > 0
    evidence = spark.sparkContext.broadcast(np.where(seen, matrix[1] - matrix[0], 0).astype(np.float32)
                                            if total.any(axis=1).all() else np.zeros(BUCKETS, dtype=np.float32))

    @F.arrow_udf("double")
    def score(buckets: pa.Array) -> pa.Array:
        ends = np.concatenate([[0], np.cumsum([len(b) for b in buckets])]).astype(int)
        sums = np.concatenate([[0.0], np.cumsum(evidence.value[buckets.flatten().to_numpy()], dtype=np.float64)])
        return pa.array(1 / (1 + np.exp(-np.clip(sums[ends[1:]] - sums[ends[:-1]], -30, 30))))

    judged = judged.withColumn("score", score("features"))
    return judged.select("page_id", "host", "path", F.col("match.rule").alias("rule"),
                         F.coalesce("match.verdict", F.when(F.col("score") > 0.5, "block").otherwise("allow")).alias("verdict"), "score")
