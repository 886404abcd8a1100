"""Queries that run each streaming job until all available input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import LABEL, RECORD_KEY, ROW_ID, TIMESTAMP
from riskloom.operators.features import BEHAVIOUR_FEATURES
from riskloom.operators.frames import select, with_columns
from riskloom.operators.uploads import IS_ACCEPTED
from riskloom.plans.score import DECISION_COLUMNS
from riskloom.queries.inputs import open_data_folder
from riskloom.streaming import arrivals, payments
from riskloom.workspace import new_folder


def _create_stream_paths(spark: SparkSession) -> tuple[str, str]:
    base_dir = new_folder(spark, "stream")
    return f"{base_dir}/output", f"{base_dir}/progress"


def stream_ingest_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the streamed export, returning one row per transaction with its occurrence count."""
    stream = payments.stream_deduplicated_export(
        spark, open_data_folder(spark, data_dir).export, *_create_stream_paths(spark)
    )
    payment_columns = ["customer_id", TIMESTAMP, "channel", "amount_usd", "fee", LABEL]
    return select(
        stream.result(), ["transaction_id", ROW_ID, "n_copies", *payment_columns]
    )


def stream_channel_fraud_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily payment counts and fraud rates per channel from the payment stream."""
    source = open_data_folder(spark, data_dir).payments
    return payments.stream_channel_rates(
        spark, source, *_create_stream_paths(spark)
    ).result()


def stream_customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's behaviour features as of their latest streamed payment."""
    source = open_data_folder(spark, data_dir).payments
    return payments.follow_customer_profiles(
        spark, source, *_create_stream_paths(spark)
    ).result()


def score_arrivals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the upload stream, returning one row per scored record and one per rejected upload."""
    data, (output_dir, checkpoint_dir) = open_data_folder(
        spark, data_dir
    ), _create_stream_paths(spark)
    scores_df = arrivals.score_arrivals(
        spark, data.uploads, data.dictionary, data.models, output_dir, checkpoint_dir
    ).result()
    rejected_df = (
        arrivals.receipts(spark, output_dir).read().filter(f"NOT {IS_ACCEPTED}")
    )
    outcomes_df = with_columns(scores_df, {"status": "'scored'"}).unionByName(
        select(
            rejected_df,
            ["upload_id", "missing_columns"],
            line_no="1L",
            status="'refused'",
        ),
        allowMissingColumns=True,
    )
    return select(
        outcomes_df,
        [*RECORD_KEY, "status", "missing_columns", "transaction_id", *DECISION_COLUMNS],
    )


def stream_scoring_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of files received and rejected, and of records dropped, scored and flagged."""
    data = open_data_folder(spark, data_dir)
    inputs = (data.uploads, data.dictionary, data.models)
    return arrivals.monitor_arrivals(
        spark, *inputs, *_create_stream_paths(spark)
    ).result()


def _stream_full_scores(
    spark: SparkSession, data_dir: str, grow_history: bool
) -> DataFrame:
    data = open_data_folder(spark, data_dir)
    inputs = (data.uploads, data.dictionary, data.models, data.payments)
    stream = arrivals.score_arrivals_with_history(
        spark, *inputs, *_create_stream_paths(spark), grow_history
    )
    return select(
        stream.result(),
        [*RECORD_KEY, "transaction_id", *BEHAVIOUR_FEATURES, *DECISION_COLUMNS],
    )


def stream_score_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming files on the full feature set; windows cover the static history and the current file."""
    return _stream_full_scores(spark, data_dir, grow_history=False)


def stream_score_growing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming files on the full feature set; windows cover the history and all files received so far."""
    return _stream_full_scores(spark, data_dir, grow_history=True)
