"""Token totals by source, language and tokenizer, kept up to date by deltas.

A batch of changes is a set of signed rows: +1 for a document that came, -1 for one
that went, both for one whose count was revised. Only the batch's sums are stored, so
a batch costs what it changes and the totals are the sum of all committed batches.

A batch writes its sums to a folder of its own and then its name to ``commits``. A
batch that is committed already changes nothing, so a job may repeat it after any
failure; sums of an attempt that was never committed are ignored.
"""

from __future__ import annotations

import uuid

from pyspark import Broadcast
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
import pyarrow as pa

from syncweave.llm.bpe import token_ids

GROUP = ["source", "lang", "tokenizer"]
SUMS = "source string, lang string, tokenizer string, documents bigint, tokens bigint, attempt string"


def count_documents(docs: DataFrame, ranks: Broadcast, tokenizer: str) -> DataFrame:
    """``doc_id, source, lang, tokenizer, n_tokens`` of every whole text; a NULL or
    empty text has 0 tokens."""

    @F.arrow_udf("bigint")
    def count(text: pa.Array) -> pa.Array:
        return pa.array((len(token_ids(t.as_py(), ranks.value)) for t in text), pa.int64())

    return docs.select("doc_id", "source", "lang", F.lit(tokenizer).alias("tokenizer"), count("text").alias("n_tokens"))


def inserts(counted: DataFrame) -> DataFrame:
    return counted.withColumn("sign", F.lit(1))


def deletes(counted: DataFrame) -> DataFrame:
    return counted.withColumn("sign", F.lit(-1))


def revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Signed rows that turn the counts ``before`` into ``after``."""
    return deletes(before).unionByName(inserts(after))


def _committed(spark: SparkSession, root: str) -> DataFrame:
    schema = "batch string, attempt string"
    try:
        return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(f"{root}/commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def commit_batch(changes: DataFrame, root: str, batch: str) -> bool:
    """Add the signed rows ``changes`` to the totals under ``root`` as ``batch``.

    Returns False, and changes nothing, if a batch of this name is committed. One
    writer at a time; the name may hold letters, digits, ``-`` and ``_``.
    """
    if not batch.replace("-", "").replace("_", "").isalnum():
        raise ValueError(f"not a batch name: {batch!r}")
    spark = changes.sparkSession
    if not _committed(spark, root).where(F.col("batch") == batch).isEmpty():
        return False
    attempt = uuid.uuid4().hex
    sign = F.col("sign").cast("long")
    sums = changes.groupBy(*GROUP).agg(F.sum(sign).alias("documents"), F.sum(sign * F.coalesce("n_tokens", F.lit(0))).alias("tokens"))
    sums.withColumn("attempt", F.lit(attempt)).write.parquet(f"{root}/sums/{attempt}")
    spark.range(1).select(F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt")).write.mode("overwrite").parquet(f"{root}/commits/{batch}")
    return True


def totals(spark: SparkSession, root: str) -> DataFrame:
    """``source, lang, tokenizer, documents, tokens`` over all committed batches.
    NULL sources and languages are groups of their own; a group without documents
    or tokens left is not listed. No batch, no rows."""
    committed = _committed(spark, root)
    if committed.isEmpty():
        return spark.createDataFrame([], SUMS).drop("attempt")
    sums = spark.read.schema(SUMS).option("recursiveFileLookup", True).parquet(f"{root}/sums")
    return (sums.join(committed, "attempt", "left_semi").groupBy(*GROUP)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents <> 0 or tokens <> 0"))
