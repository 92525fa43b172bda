"""Each operator of the package on the stored tables, with production settings.

All jobs take the session and the folder that holds the tables as Parquet, read whole
tables and return their full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncweave.llm import (bpe, decontaminate, html_text, language_id, near_dedup, order_minhash, source_divergence,
                           token_counts, tokenizer_alignment, toxicity, url_filter, warc)
from syncweave.session import run_dir

URL_RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
             ("net/es/", "block"), ("net/fr/", "block"))
TOKENIZER = "byte_bpe_multi_50k"
ALIGNED = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: The time that archives of stored pages give as that of the fetch.
ARCHIVED = "2025-01-01T00:00:00Z"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept away from training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def rank_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{TOKENIZER}.tiktoken")


def token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer.

    Documents are entered with an estimate, a token for every four bytes, so that totals
    are there at once. The batch that follows takes the estimates back and enters the
    tokens counted. It is sent twice, as after a lost answer; it counts once.
    """
    ledger, docs = run_dir(spark, "token-totals"), table(spark, root, "documents")
    counted = token_counts.count_documents(docs, bpe.rank_file(spark, rank_path()), TOKENIZER)
    estimated = docs.select("doc_id", "source", "lang", F.lit(TOKENIZER).alias("tokenizer"),
                            F.ceil(F.coalesce(F.octet_length("text"), F.lit(0)) / 4).alias("n_tokens"))
    token_counts.commit_batch(token_counts.inserts(estimated), ledger, "estimates")
    for _ in range(2):
        token_counts.commit_batch(token_counts.revisions(estimated, counted), ledger, "tokens")
    return token_counts.totals(spark, ledger)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learnt from two thirds of the labelled ones."""
    docs = table(spark, root, "documents").select("doc_id", "text").withColumn("held_out", _held_out(3, 1))
    model = toxicity.train(docs.where("not held_out"), table(spark, root, "labels"))
    return toxicity.with_toxicity(docs, model, threshold=0.7).select("doc_id", "held_out", "score", "predicted")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles overlap by 80 % or more."""
    return near_dedup.near_duplicates(table(spark, root, "documents"), shingle_words=4, percent=80)


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain benchmark items, with the best window of each."""
    return decontaminate.find_benchmark(table(spark, root, "documents"), table(spark, root, "benchmark"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from three quarters of them."""
    docs = table(spark, root, "documents").select("doc_id", "text", "lang").withColumn("held_out", _held_out(4, 2))
    model = language_id.train(docs.where("not held_out"))
    return language_id.with_language(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed, by rules or else by its words."""
    pages = table(spark, root, "pages")
    title = F.regexp_extract(F.coalesce("html", F.lit("")), r"(?is)<title[^>]*>(.*?)</title", 1)
    words = url_filter.learn_words(pages.select(title.alias("title")), "title")
    return url_filter.judge_urls(pages, URL_RULES, words)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    found = html_text.main_text(table(spark, root, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Checksums of every document's token ids and of the bytes they decode to."""
    ranks = bpe.rank_file(spark, rank_path())
    encoded = bpe.encode_documents(table(spark, root, "documents"), ranks)
    return encoded.select("doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"),
                          F.sha2(bpe.decoder(ranks)("tokens"), 256).alias("decoded_sha256"))


def edit_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document, and how alike it is to an edited version's and to
    the next document's."""
    return order_minhash.compare_edits(table(spark, root, "documents"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to WARC archives, as the archives give it back."""
    folder = run_dir(spark, "page-archives")
    pages = table(spark, root, "pages").select(F.col("page_id").alias("id"), "url", F.col("html").alias("payload"))
    warc.write_archives(pages, folder, ARCHIVED, prefix="urn:page:")
    page = {name: F.substring_index(column, ":", -1).try_cast("long") for name, column in (("page_id", "record_id"), ("refers_to", "refers_to"))}
    return warc.read_chunks(spark, folder, payloads=False).select(
        page["page_id"].alias("page_id"), "payload_bytes", "payload_digest", "record_type", page["refers_to"].alias("refers_to"))


def source_gaps(spark: SparkSession, root: str) -> DataFrame:
    """How far the word use of each source is from the other sources of its language, and
    the terms that set it apart."""
    return source_divergence.divergence(table(spark, root, "documents"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    files = tokenizer_alignment.tokenizer_files(spark, *(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ALIGNED))
    return tokenizer_alignment.align(table(spark, root, "documents"), files)[0]
