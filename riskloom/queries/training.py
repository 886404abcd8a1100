"""Queries that fit, compare and tune fraud models, and score with the saved models."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import LABEL, RECORD_KEY, ROW_ID
from riskloom.ml.backtest import backtest_monthly_retraining
from riskloom.ml.learners import CANDIDATES, Candidate, LogisticParams
from riskloom.operators.features import BEHAVIOUR_FEATURES, STORED_INPUTS
from riskloom.operators.frames import create_local_df, select
from riskloom.operators.metrics import PROBABILITY
from riskloom.plans import train
from riskloom.plans.end_to_end import train_from_export
from riskloom.plans.score import (
    DECISION_COLUMNS,
    FULL_SCORE_SCHEMA,
    SCORE_SCHEMA,
    score_uploads_any_schema,
    score_with_trained_model,
)
from riskloom.queries.inputs import open_data_folder, read_history
from riskloom.streaming.arrivals import score_arrivals_with_history
from riskloom.workspace import new_folder

Candidates = Mapping[str, Candidate]

_TRIAL = ("fold_no", "pr_auc", "mean_pr_auc", "is_chosen")
_WINNER_SCORE = (
    *RECORD_KEY,
    "transaction_id",
    "amount_usd",
    *BEHAVIOUR_FEATURES,
    "model_name",
    *DECISION_COLUMNS,
)


def _fit(
    spark: SparkSession, data_dir: str, name: str, candidates: Candidates
) -> DataFrame:
    payments = open_data_folder(spark, data_dir).payments
    output_dir = new_folder(spark, "fit")
    result = train.fit_model(
        spark,
        payments,
        output_dir,
        name,
        candidates,
        stored_inputs_only=name == "logistic",
    )
    return select(result.table, [ROW_ID, LABEL, PROBABILITY])


def _tune(
    spark: SparkSession, data_dir: str, name: str, candidates: Candidates
) -> DataFrame:
    payments = open_data_folder(spark, data_dir).payments
    output_dir = new_folder(spark, "tuning")
    result = train.tune_model(
        spark,
        payments,
        output_dir,
        name,
        candidates,
        stored_inputs_only=name == "logistic",
    )
    return select(result.table, [*candidates[name].grid, *_TRIAL])


def fit_logistic(
    spark: SparkSession, data_dir: str, candidates: Candidates = CANDIDATES
) -> DataFrame:
    """Fit a class-balanced logistic regression on the numeric and flag columns and score the holdout payments."""
    return _fit(spark, data_dir, "logistic", candidates)


def fit_random_forest(
    spark: SparkSession, data_dir: str, candidates: Candidates = CANDIDATES
) -> DataFrame:
    """Fit a class-balanced random forest on the full feature set and score the holdout payments."""
    return _fit(spark, data_dir, "random_forest", candidates)


def fit_boosted_weighted(
    spark: SparkSession, data_dir: str, candidates: Candidates = CANDIDATES
) -> DataFrame:
    """Fit boosted trees with a 10x fraud class weight and score the holdout payments."""
    return _fit(spark, data_dir, "boosted_weighted", candidates)


def fit_boosted_balanced(
    spark: SparkSession, data_dir: str, candidates: Candidates = CANDIDATES
) -> DataFrame:
    """Fit class-balanced boosted trees and score the holdout payments."""
    return _fit(spark, data_dir, "boosted_balanced", candidates)


def fit_boosted_plain(
    spark: SparkSession, data_dir: str, candidates: Candidates = CANDIDATES
) -> DataFrame:
    """Fit unweighted boosted trees, write their learning curve and score the holdout payments."""
    return _fit(spark, data_dir, "boosted_plain", candidates)


def compare_models(
    spark: SparkSession, data_dir: str, candidates: Candidates = CANDIDATES
) -> DataFrame:
    """Fit five candidates on a 30% sample and return validation scores and metrics, flagging the best model."""
    payments = open_data_folder(spark, data_dir).payments
    output_dir = new_folder(spark, "comparison")
    result = train.compare_candidates(spark, payments, output_dir, candidates)
    return select(
        result.table,
        [
            "model_name",
            ROW_ID,
            LABEL,
            PROBABILITY,
            "roc_auc",
            "pr_auc",
            "f1_score",
            "is_best",
        ],
    )


def tune_logistic(
    spark: SparkSession, data_dir: str, candidates: Candidates = CANDIDATES
) -> DataFrame:
    """Return average precision per fold for each regularisation strength, and refit the best model."""
    trials_df = _tune(spark, data_dir, "logistic", candidates)
    return trials_df.withColumnRenamed("c", "c_value")


def tune_random_forest(
    spark: SparkSession, data_dir: str, candidates: Candidates = CANDIDATES
) -> DataFrame:
    """Return average precision per fold for each forest size, and refit the best model."""
    return _tune(spark, data_dir, "random_forest", candidates)


def tune_boosted_trees(
    spark: SparkSession, data_dir: str, candidates: Candidates = CANDIDATES
) -> DataFrame:
    """Tune class-balanced boosted trees by random search, refit the best and return average precision per fold."""
    return _tune(spark, data_dir, "boosted_balanced", candidates)


def train_fraud_model(
    spark: SparkSession, data_dir: str, candidates: Candidates = CANDIDATES
) -> DataFrame:
    """Select and tune the best candidate model, then score the most recent payments."""
    payments = open_data_folder(spark, data_dir).payments
    output_dir = new_folder(spark, "training")
    result = train.train_from_payments(spark, payments, output_dir, candidates)
    return select(result.table, [ROW_ID, LABEL, "model_name", *DECISION_COLUMNS])


def train_from_raw_export(
    spark: SparkSession, data_dir: str, candidates: Candidates = CANDIDATES
) -> DataFrame:
    """Run the end-to-end training pipeline on the raw export and score its most recent transactions."""
    data = open_data_folder(spark, data_dir)
    result = train_from_export(
        spark, data.export, data.dictionary, new_folder(spark, "end-to-end"), candidates
    )
    return select(result.table, [ROW_ID, "transaction_id", LABEL, *DECISION_COLUMNS])


def _fit_and_score_uploads(
    spark: SparkSession, data_dir: str, name: str, candidates: Candidates
) -> DataFrame:
    data = open_data_folder(spark, data_dir)
    output_dir = new_folder(spark, "retraining")
    fit_result = train.fit_model(
        spark,
        data.payments,
        output_dir,
        name,
        candidates,
        stored_inputs_only=name == "logistic",
    )
    if "skipped" in fit_result.report:
        scores_df = create_local_df(spark, [], SCORE_SCHEMA)
    else:
        locations = (
            data.uploads,
            data.dictionary,
            f"{output_dir}/model",
            f"{output_dir}/scoring",
        )
        scores_df = score_with_trained_model(
            spark, *locations, history=data.payments
        ).table
    return select(scores_df, [*RECORD_KEY, "transaction_id", *DECISION_COLUMNS])


def retrain_and_score_uploads(
    spark: SparkSession, data_dir: str, candidates: Candidates = CANDIDATES
) -> DataFrame:
    """Train, save and reload a logistic model, then score the uploaded records."""
    return _fit_and_score_uploads(spark, data_dir, "logistic", candidates)


def score_uploads_with_forest(
    spark: SparkSession, data_dir: str, candidates: Candidates = CANDIDATES
) -> DataFrame:
    """Train and save a random forest, then score the uploaded records using features from the history."""
    return _fit_and_score_uploads(spark, data_dir, "random_forest", candidates)


def score_incomplete_uploads(
    spark: SparkSession, data_dir: str, candidates: Candidates = CANDIDATES
) -> DataFrame:
    """Score the records of every upload with a saved logistic model, filling missing input columns with 0."""
    data = open_data_folder(spark, data_dir)
    output_dir = new_folder(spark, "incomplete")
    fit_result = train.fit_model(
        spark,
        data.payments,
        output_dir,
        "logistic",
        candidates,
        stored_inputs_only=True,
    )
    if "skipped" in fit_result.report:
        scores_df = create_local_df(
            spark, [], f"{SCORE_SCHEMA}, absent_features string, n_filled int"
        )
    else:
        scores_df = score_uploads_any_schema(
            spark, data.uploads, f"{output_dir}/model", f"{output_dir}/scoring"
        ).table
    return select(
        scores_df,
        [
            *RECORD_KEY,
            "transaction_id",
            "absent_features",
            "n_filled",
            *DECISION_COLUMNS,
        ],
    )


def _score_with_best_model(
    spark: SparkSession, data_dir: str, candidates: Candidates, as_stream: bool
) -> DataFrame:
    data = open_data_folder(spark, data_dir)
    output_dir = new_folder(spark, "winner")
    inputs = (data.uploads, data.dictionary, f"{output_dir}/training/model")
    scoring_dir = f"{output_dir}/scoring"
    if (
        "skipped"
        in train_from_export(
            spark, data.export, data.dictionary, output_dir, candidates
        ).report["training"]
    ):
        scores_df = create_local_df(spark, [], FULL_SCORE_SCHEMA)
    elif as_stream:
        scores_df = score_arrivals_with_history(
            spark, *inputs, data.payments, scoring_dir, f"{scoring_dir}-progress"
        ).result()
    else:
        scores_df = score_with_trained_model(
            spark, *inputs, scoring_dir, data.payments
        ).table
    return select(scores_df, _WINNER_SCORE)


def score_uploads_with_winner(
    spark: SparkSession, data_dir: str, candidates: Candidates = CANDIDATES
) -> DataFrame:
    """Score uploaded records with the best model trained on the raw export, using its imputer and the history."""
    return _score_with_best_model(spark, data_dir, candidates, as_stream=False)


def score_arrivals_with_winner(
    spark: SparkSession, data_dir: str, candidates: Candidates = CANDIDATES
) -> DataFrame:
    """Score the upload stream with the best model from the raw export; windows cover the history and current file."""
    return _score_with_best_model(spark, data_dir, candidates, as_stream=True)


def monthly_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a logistic model on each month, retraining it on all earlier data."""
    metrics_df = backtest_monthly_retraining(
        read_history(spark, data_dir), LogisticParams(), STORED_INPUTS
    )
    return select(
        metrics_df, ["month_start", "n_train", "n_rows", "n_fraud", "roc_auc", "pr_auc"]
    )
