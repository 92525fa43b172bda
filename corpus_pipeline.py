"""A clean training corpus from raw documents, stage by stage.

Each stage takes what the one before kept, and its result is stored before the next one
starts, so a failed stage is repeated on its own. Toxic documents, documents without a
language, near copies and documents with benchmark passages go; the rest is tokenised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from syncweave.llm import bpe, decontaminate, language_id, near_dedup, toxicity
from syncweave.llm.queries import rank_path, table
from syncweave.session import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic by the labelled ones among ``docs``."""
    return toxicity.drop_toxic(docs, toxicity.train(docs, table(spark, sf_dir, "labels")))


def drop_undetermined(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    return language_id.drop_undetermined(docs, language_id.train(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_dedup.keep_first(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark item."""
    return decontaminate.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left, as little-endian 32-bit integers."""
    return bpe.encode_documents(docs, bpe.rank_file(spark, rank_path()))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_undetermined),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; returns the last one's result."""
    docs = table(spark, sf_dir, "documents")
    folder = run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
