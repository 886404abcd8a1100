"""Pipeline from raw documents to token ids: filter, deduplicate, decontaminate and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. Every stage except the last only filters rows and does not modify them.
Null text is treated as empty, ids may be null or duplicated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.byte_pairs import BytePairCodec
from riskloom.llm.corpus import temp_column_name
from riskloom.llm.decontamination import decontaminate
from riskloom.llm.exact_duplicates import drop_exact_duplicates
from riskloom.llm.near_duplicates import drop_near_duplicates
from riskloom.llm.quality import fit_quality_model
from riskloom.llm.queries import QUALITY_THRESHOLD, VOCABULARY, read_table
from riskloom.workspace import new_folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a low nearest-neighbour quality score. Keep all if there are no usable labels."""
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    score_col = temp_column_name(docs)
    return (
        model.score(docs, output=score_col)
        .filter(F.col(score_col) >= QUALITY_THRESHOLD)
        .drop(score_col)
    )


def deduplicate_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id."""
    return drop_exact_duplicates(docs)


def deduplicate_fuzzy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Texts without words are always kept."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return decontaminate(
        docs, read_table(spark, sf_dir, "benchmark"), remove="documents", width=10
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``, overwriting any input columns with those names."""
    encoded_df = BytePairCodec.load(VOCABULARY).encode(docs)
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long")).drop(
        "text"
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", deduplicate_exact),
    ("minhash_near_dedup", deduplicate_fuzzy),
    ("benchmark_decontamination", drop_contaminated_documents),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    output_dir = new_folder(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
