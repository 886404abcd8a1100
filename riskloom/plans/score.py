"""Scoring jobs for uploads and stored payments. Upload jobs write ``<output>/scores`` and ``/refused``.

The ``models`` argument is the path to a model table or a trained model directory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import ID_COLUMNS, RECORD_KEY, ROW_ID, TIMESTAMP, existing_columns
from riskloom.functions.sql import literal, quote_identifier, string_array_literal
from riskloom.ml.model import FraudModel, Model, is_trained_model, load_model
from riskloom.operators import features, scoring
from riskloom.operators.frames import select, union_all, with_columns
from riskloom.operators.metrics import PROBABILITY
from riskloom.operators.ordering import top_rows
from riskloom.operators.uploads import IS_ACCEPTED, find_missing_columns
from riskloom.plans.result import JobResult, publish_result
from riskloom.plans.uploads import UploadBatch
from riskloom.sources import saved_models
from riskloom.sources.stages import write_stage
from riskloom.sources.tables import read_payments, read_uploads
from riskloom.workspace import materialize, run_concurrently

DEPLOYED_MODEL_NAME = "deployed"
PREVIEW_LENGTH = 5

DECISION_COLUMNS = (PROBABILITY, "fraud_prediction")
SCORED_RECORD_COLUMNS = (*RECORD_KEY, *ID_COLUMNS, TIMESTAMP, *DECISION_COLUMNS)
SCORE_SCHEMA = """
    upload_id bigint, line_no bigint, transaction_id string, customer_id string, device_id string,
    ip_address string, txn_timestamp timestamp, fraud_probability double, fraud_prediction int"""
FULL_SCORE_SCHEMA = f"""{SCORE_SCHEMA},
    amount_usd double, txn_count_24h bigint, txn_count_7d bigint, avg_amount_7d double,
    distinct_devices_30d bigint, distinct_ips_30d bigint, model_name string"""


def score_with_light_features(records_df: DataFrame, model: Model) -> DataFrame:
    """Score cleaned records using row-level features only; all other model inputs default to 0."""
    return model.score(features.with_light_features(model.fill(records_df)))


def select_full_score_columns(scored_df: DataFrame, model: Model) -> DataFrame:
    """Select the available ``FULL_SCORE_SCHEMA`` columns and add the model name."""
    output_cols = existing_columns(
        [*SCORED_RECORD_COLUMNS, "amount_usd", *features.BEHAVIOUR_FEATURES],
        scored_df.columns,
    )
    return select(scored_df, output_cols, model_name=literal(model.name))


def preview(scored_df: DataFrame) -> DataFrame:
    """Return the first ``PREVIEW_LENGTH`` predictions of each upload."""
    return top_rows(scored_df, PREVIEW_LENGTH, "line_no", ["upload_id"], "preview_pos")


def _write_scoring_outputs(
    batch: UploadBatch, scored_df: DataFrame, output: str
) -> tuple[DataFrame, int]:
    scores_df, n_rejected = run_concurrently(
        scored_df.sparkSession,
        [
            lambda: write_stage(scored_df, f"{output}/scores"),
            lambda: batch.write_refusals(output),
        ],
    )
    return scores_df, n_rejected


def score_uploads(
    spark: SparkSession,
    uploads: str,
    dictionary: str,
    models: str,
    output: str,
    model_name: str = DEPLOYED_MODEL_NAME,
    timestamp_formats: Sequence[str] = (),
) -> JobResult:
    """Validate, clean and score uploads with the light features, and report on each upload.

    Per-upload totals are written to ``<output>/dashboard`` and the first predictions to ``<output>/preview``.
    """
    model = load_model(spark, models, model_name)
    batch = UploadBatch.read(spark, uploads, dictionary, timestamp_formats)
    scored_df = score_with_light_features(batch.cleaned(), model)
    scores_df, n_rejected = _write_scoring_outputs(
        batch, select(scored_df, SCORED_RECORD_COLUMNS), output
    )
    dashboard_df = scoring.prediction_summary(
        scores_df, batch.headers().filter(IS_ACCEPTED)
    )
    run_concurrently(
        spark,
        [
            lambda: write_stage(
                dashboard_df.drop("missing_columns"), f"{output}/dashboard"
            ),
            lambda: write_stage(preview(scores_df), f"{output}/preview"),
        ],
    )
    zeroed_features = model.zeroed_features(scored_df.columns)
    return publish_result(
        scores_df,
        output,
        model=model.name,
        refused_uploads=n_rejected,
        zeroed_features=zeroed_features,
    )


def score_with_history(
    spark: SparkSession,
    uploads: str,
    dictionary: str,
    models: str,
    history: str,
    output: str,
    model_name: str = DEPLOYED_MODEL_NAME,
    timestamp_formats: Sequence[str] = (),
) -> JobResult:
    """Score uploads with the full features, computing windows over the history and all new records."""
    model = load_model(spark, models, model_name)
    batch = UploadBatch.read(spark, uploads, dictionary, timestamp_formats)
    return _score_with_full_features(
        batch, model, read_payments(spark, history), output
    )


def score_with_trained_model(
    spark: SparkSession,
    uploads: str,
    dictionary: str,
    model: str,
    output: str,
    history: str | None = None,
    timestamp_formats: Sequence[str] = (),
) -> JobResult:
    """Score uploads with a model loaded solely from the directory saved by a training job.

    The payment ``history`` is required if the model was trained on customer behaviour features.
    """
    trained_model = FraudModel.load(spark, model)
    needs_history = not set(trained_model.feature_names).isdisjoint(
        features.BEHAVIOUR_FEATURES
    )
    if needs_history and not history:
        raise ValueError(
            f"The model at {model} uses customer behaviour, so it needs a payment history."
        )
    batch = UploadBatch.read(spark, uploads, dictionary, timestamp_formats)
    return _score_with_full_features(
        batch,
        trained_model,
        read_payments(spark, history) if needs_history else None,
        output,
    )


def _score_with_full_features(
    batch: UploadBatch, model: Model, history: DataFrame | None, output: str
) -> JobResult:
    records_df = model.fill(batch.cleaned())
    if history is None:
        features_df = features.with_row_features(records_df)
    else:
        features_df = features.with_features_from_history(records_df, history)
    scores_df, n_rejected = _write_scoring_outputs(
        batch, select_full_score_columns(model.score(features_df), model), output
    )
    zeroed_features = model.zeroed_features(features_df.columns)
    return publish_result(
        scores_df,
        output,
        model=model.name,
        refused_uploads=n_rejected,
        zeroed_features=zeroed_features,
    )


def score_uploads_any_schema(
    spark: SparkSession,
    uploads: str,
    model: str,
    output: str,
    timestamp_formats: Sequence[str] = (),
) -> JobResult:
    """Score every upload with a trained model, even if its header is missing columns.

    Missing numeric or flag columns default to 0, as do features that require history; both are listed
    per upload in ``<output>/absent_features``. Nulls in columns that are present are imputed as in
    training and counted per record in ``n_filled``.
    """
    trained_model = FraudModel.load(spark, model)
    uploads_df = read_uploads(spark, uploads)
    records_df = UploadBatch(uploads_df, [], timestamp_formats).cleaned()
    input_cols = existing_columns(features.STORED_INPUTS, trained_model.inputs.numeric)
    unavailable_array = string_array_literal(
        trained_model.zeroed_features(features.with_row_features(records_df).columns)
    )
    absent_exprs = {
        "absent_features": f"array_join(array_sort(lacking || {unavailable_array}), ',')"
    }
    absent_features_df = write_stage(
        with_columns(find_missing_columns(uploads_df, input_cols), absent_exprs),
        f"{output}/absent_features",
    )

    is_missing = {
        name: f"array_contains(lacking, {literal(name)})" for name in input_cols
    }
    n_imputed_expr = " + ".join(
        [
            "0",
            *(
                f"int({quote_identifier(name)} IS NULL AND NOT {is_missing[name]})"
                for name in input_cols
            ),
        ]
    )
    imputed_df = trained_model.fill(
        with_columns(
            records_df.join(absent_features_df, "upload_id"), {"_gaps": n_imputed_expr}
        )
    )
    aligned_df = with_columns(
        imputed_df,
        {
            name: f"IF({is_missing[name]}, 0, {quote_identifier(name)})"
            for name in input_cols
        },
    )
    scored_df = trained_model.score(features.with_row_features(aligned_df))
    scores_df = write_stage(
        select(scored_df, [*SCORED_RECORD_COLUMNS, *absent_exprs], n_filled="_gaps"),
        f"{output}/scores",
    )
    return publish_result(
        scores_df,
        output,
        model=trained_model.name,
        incomplete_uploads=absent_features_df.filter("size(lacking) > 0").count(),
    )


def explain_flagged_records(
    spark: SparkSession,
    uploads: str,
    dictionary: str,
    models: str,
    history: str,
    output: str,
    timestamp_formats: Sequence[str] = (),
) -> JobResult:
    """Compute per-feature Shapley values for the uploaded records flagged by each model in a model table."""
    usable_models, rejected_models = saved_models.load_usable_models(spark, models)
    records_df = UploadBatch.read(
        spark, uploads, dictionary, timestamp_formats
    ).cleaned()
    features_df = materialize(
        features.with_features_from_history(records_df, read_payments(spark, history))
    )

    def explain_predictions(model: saved_models.SavedModel) -> DataFrame:
        flagged_df = scoring.score(features_df, model, features.FULL_INPUTS).filter(
            "fraud_prediction = 1"
        )
        explanations_df = scoring.explain(
            flagged_df,
            model,
            features.FULL_INPUTS,
            [*RECORD_KEY, "transaction_id", PROBABILITY],
        )
        return explanations_df.selectExpr(f"{literal(model.name)} AS model_name", "*")

    return publish_result(
        write_stage(union_all(map(explain_predictions, usable_models)), output),
        output,
        refused_models=rejected_models,
    )


def score_payments(
    spark: SparkSession,
    payments: str,
    models: str,
    output: str,
    model_names: Sequence[str] = (),
) -> JobResult:
    """Score every payment with a trained model or a table's named models (default: all with feature names)."""
    payments_df = read_payments(spark, payments)
    rejected_models = []
    if is_trained_model(spark, models):
        trained_model = FraudModel.load(spark, models)
        features_df = features.with_full_features(
            materialize(trained_model.fill(payments_df))
            if trained_model.imputer
            else payments_df
        )
        scored_df = with_columns(
            trained_model.score(features_df),
            {"model_name": literal(trained_model.name)},
        )
        zeroed_features = {
            trained_model.name: trained_model.zeroed_features(features_df.columns)
        }
    else:
        if model_names:
            selected_models = saved_models.load_models_by_name(
                spark, models, model_names
            )
        else:
            selected_models, rejected_models = saved_models.load_usable_models(
                spark, models
            )
        features_df = features.with_full_features(payments_df)
        available_inputs = features.get_available_inputs(features_df.columns)
        scored_df = scoring.score_with_models(
            features_df, selected_models, available_inputs
        )
        zeroed_features = {
            model.name: scoring.zeroed_features(model, available_inputs)
            for model in selected_models
        }
    output_cols = existing_columns(
        ["model_name", ROW_ID, *ID_COLUMNS, TIMESTAMP, *DECISION_COLUMNS],
        scored_df.columns,
    )
    return publish_result(
        write_stage(select(scored_df, output_cols), output),
        output,
        refused_models=rejected_models,
        zeroed_features=zeroed_features,
    )
