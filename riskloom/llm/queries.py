"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html). Texts and token lists are reported as SHA-256 digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.byte_pairs import BytePairCodec
from riskloom.llm.decontamination import find_contamination
from riskloom.llm.exact_duplicates import find_exact_duplicates
from riskloom.llm.html_text import extract_main_text
from riskloom.llm.language_model import score_language
from riskloom.llm.near_duplicates import find_near_duplicates
from riskloom.llm.quality import fit_quality_model
from riskloom.llm.repeated_paragraphs import remove_repeated_paragraphs
from riskloom.llm.repeated_substrings import remove_repeated_substrings
from riskloom.llm.url_filter import filter_urls
from riskloom.operators.frames import create_local_df
from riskloom.session import apply_defaults

# Each rule is (host, path, action).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
QUALITY_THRESHOLD = 0.3
VOCABULARY = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return apply_defaults(spark).read.parquet(f"{data_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked, based on the rules matching its URL or its aliases."""
    rules = create_local_df(spark, URL_RULES, "host string, path string, action string")
    verdicts = filter_urls(read_table(spark, data_dir, "pages"), rules)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "blocked_through"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each document is to be high quality, holding out one fifth of the ids from training."""
    docs = _read_documents(spark, data_dir)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~_in_fold(0, of=5))
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", _in_fold(0, of=5).alias("held_out"), "score", predicted
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 200-byte substrings that occur more than once and summarize the result for each document."""
    return remove_repeated_substrings(
        _read_documents(spark, data_dir), length=200
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each HTML page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log10 probability of each document, holding out one seventh of the ids from training."""
    return score_language(
        _read_documents(spark, data_dir), held_out=_in_fold(2, of=7)
    ).drop("text")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with a three-word shingle Jaccard similarity of at least 0.85."""
    return find_near_duplicates(
        _read_documents(spark, data_dir), width=3, threshold=0.85
    ).drop("text")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document to BPE token ids and decode it back."""
    codec = BytePairCodec.load(VOCABULARY)
    return codec.encode(_read_documents(spark, data_dir)).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2(codec.decode("token_ids"), 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the paragraphs and passages that also appear in an earlier document."""
    return remove_repeated_paragraphs(_read_documents(spark, data_dir)).selectExpr(
        "doc_id", "kept_text AS text", "n_removed", "bigint(size(spans)) AS n_spans"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark, and which items it matches."""
    contamination = find_contamination(
        _read_documents(spark, data_dir),
        read_table(spark, data_dir, "benchmark"),
        width=10,
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical ignoring whitespace, and identify the one to keep in each group."""
    return find_exact_duplicates(_read_documents(spark, data_dir)).drop("text")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` modulo ``of`` equals ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
