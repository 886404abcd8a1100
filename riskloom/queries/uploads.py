"""Queries that validate, clean and score uploaded files, and merge them into persistent tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import (
    FLAG_COLUMNS,
    KEY_COLUMNS,
    LABEL,
    RECORD_KEY,
    ROW_ID,
    TIMESTAMP,
    UNLABELLED_COLUMNS,
)
from riskloom.ml.model import load_model
from riskloom.operators import features, review, scoring
from riskloom.operators import uploads as parsing
from riskloom.operators.frames import select
from riskloom.plans import history, score
from riskloom.plans import uploads as jobs
from riskloom.queries.inputs import open_data_folder
from riskloom.sources.saved_models import load_usable_models
from riskloom.workspace import new_folder


def _read_upload_batch(spark: SparkSession, data_dir: str) -> jobs.UploadBatch:
    data = open_data_folder(spark, data_dir)
    return jobs.UploadBatch.read(spark, data.uploads, data.dictionary)


def _light_scores(
    spark: SparkSession, data_dir: str, batch: jobs.UploadBatch
) -> DataFrame:
    model = load_model(
        spark, open_data_folder(spark, data_dir).models, score.DEPLOYED_MODEL_NAME
    )
    return score.score_with_light_features(batch.cleaned(), model)


def upload_schema_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each upload's missing and unexpected columns, flagging those that cause rejection."""
    batch = _read_upload_batch(spark, data_dir)
    return parsing.header_differences(batch.deliveries, batch.expected)


def upload_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each accepted upload: empty, numeric, boolean or text."""
    batch = _read_upload_batch(spark, data_dir)
    return parsing.column_types(batch.deliveries, batch.expected)


def ingest_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store well-formed records without their label and return each upload's status and record counts."""
    data = open_data_folder(spark, data_dir)
    return jobs.ingest_uploads(
        spark, data.uploads, data.dictionary, new_folder(spark, "ingested")
    ).table


def clean_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed upload records that have a transaction ID and a valid timestamp."""
    data = open_data_folder(spark, data_dir)
    result = jobs.clean_uploads(
        spark, data.uploads, data.dictionary, new_folder(spark, "cleaned-uploads")
    )
    return select(result.table, [*RECORD_KEY, *UNLABELLED_COLUMNS])


def upload_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine uploaded lines that cannot be scored and return them with their rejection reasons."""
    data = open_data_folder(spark, data_dir)
    return jobs.quarantine_records(
        spark, data.uploads, data.dictionary, new_folder(spark, "quarantine")
    ).table


def upload_scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the light features for the cleaned records: UTC hour, weekday and month, and 0/1 flags."""
    data = open_data_folder(spark, data_dir)
    output_dir = new_folder(spark, "light-features")
    jobs.clean_uploads(spark, data.uploads, data.dictionary, output_dir)
    result = jobs.build_light_features(
        spark, f"{output_dir}/records", f"{output_dir}/features"
    )
    return select(
        result.table,
        [*RECORD_KEY, *KEY_COLUMNS, *features.LIGHT_CALENDAR_PARTS, *FLAG_COLUMNS],
    )


def saved_model_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which inputs of each saved model are supplied, imputed or zero-filled with the light feature set."""
    models, _ = load_usable_models(spark, open_data_folder(spark, data_dir).models)
    features_df = features.with_light_features(
        _read_upload_batch(spark, data_dir).cleaned()
    )
    return scoring.alignment_report(features_df, models, features.LIGHT_INPUTS)


def score_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deployed model's probability and prediction for each record, using only row-level features."""
    data = open_data_folder(spark, data_dir)
    return score.score_uploads(
        spark, data.uploads, data.dictionary, data.models, new_folder(spark, "scores")
    ).table


def score_uploads_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score uploads on the full feature set; customer windows cover the history and all uploaded records."""
    data = open_data_folder(spark, data_dir)
    output_dir = new_folder(spark, "scores")
    result = score.score_with_history(
        spark, data.uploads, data.dictionary, data.models, data.payments, output_dir
    )
    id_columns = [*RECORD_KEY, "transaction_id", "customer_id", TIMESTAMP]
    return select(
        result.table,
        [*id_columns, *features.BEHAVIOUR_FEATURES, *score.DECISION_COLUMNS],
    )


def explain_flagged_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-feature score contributions for the records flagged by each saved model."""
    data = open_data_folder(spark, data_dir)
    output_dir = new_folder(spark, "explanations")
    return score.explain_flagged_records(
        spark, data.uploads, data.dictionary, data.models, data.payments, output_dir
    ).table


def upload_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scored, flagged and passed records in each accepted upload."""
    batch = _read_upload_batch(spark, data_dir)
    accepted_df = select(
        batch.headers().filter(parsing.IS_ACCEPTED), ["upload_id", "file_name"]
    )
    return scoring.prediction_summary(
        _light_scores(spark, data_dir, batch), accepted_df
    )


def upload_prediction_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five predictions of each upload, as shown to the uploader."""
    preview_df = score.preview(
        _light_scores(spark, data_dir, _read_upload_batch(spark, data_dir))
    )
    return select(
        preview_df,
        [
            "upload_id",
            "preview_pos",
            "line_no",
            "transaction_id",
            *score.DECISION_COLUMNS,
        ],
    )


def prediction_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of flagged and passed records across all uploads."""
    return scoring.prediction_distribution(
        _light_scores(spark, data_dir, _read_upload_batch(spark, data_dir))
    )


def daily_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 uploaded transactions per day by fraud probability."""
    return review.build_daily_review_queue(
        _light_scores(spark, data_dir, _read_upload_batch(spark, data_dir))
    )


def merge_uploads_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge uploads into the history, deduplicating by transaction ID and keeping the first occurrence."""
    data = open_data_folder(spark, data_dir)
    table_path = new_folder(spark, "history")
    history.init_history(spark, data.payments, table_path)
    merged_df = history.merge_uploads(
        spark, data.uploads, data.dictionary, table_path
    ).table
    payment_columns = ["customer_id", TIMESTAMP, "amount_usd", "fee", LABEL]
    return select(
        merged_df, ["transaction_id", "origin", ROW_ID, *RECORD_KEY, *payment_columns]
    )


def refresh_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the behaviour feature table with the uploads and return each row with its change type."""
    data = open_data_folder(spark, data_dir)
    table_path = new_folder(spark, "customer-features")
    history.init_customer_features(spark, data.payments, table_path)
    refreshed_df = history.refresh_customer_features(
        spark, data.uploads, data.dictionary, table_path
    ).table
    return select(
        refreshed_df,
        ["origin", "source_id", "line_no", *features.BEHAVIOUR_FEATURES, "change_kind"],
    )
