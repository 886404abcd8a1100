"""Queries that evaluate the upstream risk score and saved models against the labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import DECISION_THRESHOLD, NUMERIC_COLUMNS
from riskloom.ml import backtest
from riskloom.operators import metrics, scoring, splits
from riskloom.operators.features import FULL_INPUTS, LIGHT_INPUTS, with_full_features
from riskloom.plans.score import DEPLOYED_MODEL_NAME, score_payments
from riskloom.plans.train import export_metrics
from riskloom.queries.inputs import open_data_folder, read_history
from riskloom.sources.csv_files import write_report_table
from riskloom.sources.saved_models import load_models_by_name, load_usable_models
from riskloom.workspace import materialize, new_folder

UPSTREAM_SCORE = "risk_score_internal"
BOOSTED_CANDIDATE = "boosted_candidate"


def evaluate_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC, average precision, precision, recall and F1 for the upstream score and write them to CSV."""
    return export_metrics(
        read_history(spark, data_dir), new_folder(spark, "metrics"), UPSTREAM_SCORE
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision-recall curve, using each distinct upstream score as a threshold."""
    return metrics.precision_recall_curve(
        read_history(spark, data_dir), UPSTREAM_SCORE
    ).drop("f1_score")


def choose_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the threshold that maximizes validation F1 with the default on the validation and test splits."""
    payments_df = splits.with_time_split(read_history(spark, data_dir))
    tuned_threshold = metrics.best_f1_threshold(
        payments_df.filter(splits.IS_VALIDATION), UPSTREAM_SCORE
    )
    thresholds = {"default": DECISION_THRESHOLD, "tuned": tuned_threshold}
    return metrics.compare_thresholds(
        payments_df, UPSTREAM_SCORE, thresholds, ["validation", "test"]
    )


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate ROC AUC and average precision for each numeric column used alone as a fraud score."""
    return metrics.screen_columns(read_history(spark, data_dir), NUMERIC_COLUMNS)


def predict_with_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable saved model's fraud probability and prediction for every payment."""
    data_folder = open_data_folder(spark, data_dir)
    return score_payments(
        spark,
        data_folder.payments,
        data_folder.models,
        new_folder(spark, "predictions"),
    ).table


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the deployed model on the payment history by channel, KYC tier, country and month."""
    (model,) = load_models_by_name(
        spark, open_data_folder(spark, data_dir).models, [DEPLOYED_MODEL_NAME]
    )
    payments_df = read_history(spark, data_dir)
    scored_df = scoring.with_probability(
        with_full_features(payments_df), model, FULL_INPUTS
    )
    return backtest.metrics_by_segment(scored_df, payments_df.count())


def saved_model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the usable saved models by average precision on the validation split."""
    models, _ = load_usable_models(spark, open_data_folder(spark, data_dir).models)
    payments_df = splits.with_time_split(read_history(spark, data_dir))
    scored_df = scoring.score_with_models(
        with_full_features(payments_df).filter(splits.IS_VALIDATION),
        models,
        FULL_INPUTS,
    )
    n_scores = len(models) * payments_df.filter(splits.IS_VALIDATION).count()
    return backtest.leaderboard(scored_df, [model.name for model in models], n_scores)


def boosted_loss_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved boosted model's log loss after each boosting round and write it to TSV."""
    (model,) = load_models_by_name(
        spark, open_data_folder(spark, data_dir).models, [BOOSTED_CANDIDATE]
    )
    features_df = with_full_features(read_history(spark, data_dir))
    loss_df = materialize(scoring.loss_by_round(features_df, model, FULL_INPUTS))
    write_report_table(
        loss_df, new_folder(spark, "loss-curve"), order="tree_no", sep="\t"
    )
    return loss_df


def scoring_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of the deployed model's predictions change when it uses only the light features."""
    (model,) = load_models_by_name(
        spark, open_data_folder(spark, data_dir).models, [DEPLOYED_MODEL_NAME]
    )
    features_df = with_full_features(read_history(spark, data_dir))
    return scoring.decision_changes(features_df, model, FULL_INPUTS, LIGHT_INPUTS)
