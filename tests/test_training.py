"""Tests for training jobs: saved artifacts, resuming runs and single-class training data."""

import inspect

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer

from riskloom.ml.fitting import group_shared_fits
from riskloom.ml.learners import CANDIDATES, Candidate, ForestParams, LogisticParams
from riskloom.ml.model import FraudModel
from riskloom.plans import score, train
from riskloom.queries import training
from riskloom.queries.shared_sql import (
    HISTORY_CTES,
    HISTORY_AND_UPLOADS_CTE,
    UPLOAD_CTES,
    with_features,
)
from riskloom.sources.saved_models import ModelNotFoundError, UnusableModelError
from riskloom.sources.tables import DataFolder
from tests import brute_force, odd_tables
from tests.support import as_pandas, assert_same_rows, read_report_table, run_sql
from tests.tiny_models import TINY_CANDIDATES


def write_relabelled_tables(tmp_path, label_fn):
    tables = odd_tables.all_tables()
    rows = [row | {"is_fraud": label_fn(row)} for row in tables["payments"].to_pylist()]
    return odd_tables.write_data_dir(
        tmp_path,
        tables | {"payments": pa.Table.from_pylist(rows, odd_tables.PAYMENTS_SCHEMA)},
    )


def test_default_grids_yield_at_most_ten_deterministic_settings():
    counts = {
        name: len(set(candidate.settings())) for name, candidate in CANDIDATES.items()
    }
    assert list(counts.values()) == [4, 9, 10, 10, 1]
    assert (
        CANDIDATES["boosted_weighted"].settings()
        == CANDIDATES["boosted_weighted"].settings()
    )


def test_saved_forest_upload_scores_match_scores_on_reference_sql_features(
    spark, odd_dir, tmp_path
):
    train.fit_model(
        spark,
        DataFolder(odd_dir).payments,
        str(tmp_path),
        "random_forest",
        TINY_CANDIDATES,
    )
    reference_features = run_sql(
        f"WITH {HISTORY_CTES}, {UPLOAD_CTES}, {HISTORY_AND_UPLOADS_CTE} {with_features('clean', 'pool')}",
        odd_dir,
    )
    expected = FraudModel.load(spark, f"{tmp_path}/model").score(
        spark.createDataFrame(reference_features)
    )
    result = training.score_uploads_with_forest(spark, odd_dir, TINY_CANDIDATES)
    assert_same_rows(result, expected.select(result.columns))


def test_settings_differing_only_in_tree_count_share_one_fit():
    settings = [
        ForestParams(2, 3),
        ForestParams(4, 3),
        ForestParams(2, 5),
        LogisticParams(),
    ]
    assert group_shared_fits(settings) == {
        ForestParams(4, 3): [0, 1],
        ForestParams(2, 5): [2],
        LogisticParams(): [3],
    }


def test_queries_default_to_full_size_candidates():
    candidate_params = [
        inspect.signature(query).parameters.get("candidates")
        for query in vars(training).values()
        if inspect.isfunction(query)
    ]
    assert all(
        param.default in (CANDIDATES, param.empty)
        for param in candidate_params
        if param
    )
    logistic, forest, *boosters = (
        candidate.learner for candidate in CANDIDATES.values()
    )
    assert (logistic, forest.trees, [booster.rounds for booster in boosters]) == (
        LogisticParams(tolerance=1e-7),
        150,
        [100, 100, 1000],
    )
    assert {setting.trees for setting in CANDIDATES["random_forest"].settings()} == {
        200,
        300,
        400,
    }
    assert {
        setting.rounds for setting in CANDIDATES["boosted_balanced"].settings()
    } == {200, 300, 400}


def test_training_handles_missing_and_extra_columns(spark, odd_dir, tmp_path):
    payments = spark.read.parquet(DataFolder(odd_dir).payments).drop(
        "corridor_risk", "fee", "device_id", "channel"
    )
    payments.selectExpr("*", "double(is_fraud) AS giveaway").write.parquet(
        f"{tmp_path}/payments"
    )
    candidates = {"stumps": Candidate(TINY_CANDIDATES["boosted_balanced"].learner)}
    result = train.train_from_payments(
        spark, f"{tmp_path}/payments", f"{tmp_path}/out", candidates, ["giveaway"]
    )
    assert result.report["test_metrics"]["roc_auc"] == 1
    features = set(FraudModel.load(spark, f"{tmp_path}/out/model").feature_names)
    assert {"giveaway", "log_amount"} < features and not {
        "corridor_risk",
        "fee_pct",
        "distinct_devices_30d",
    } & features


def test_learning_curve_ends_at_saved_model_training_loss(spark, odd_dir, tmp_path):
    payments_path = DataFolder(odd_dir).payments
    train.fit_model(
        spark,
        payments_path,
        str(tmp_path),
        "boosted_plain",
        TINY_CANDIDATES,
        stored_inputs_only=True,
    )
    scored_df = as_pandas(
        FraudModel.load(spark, f"{tmp_path}/model").score(
            spark.read.parquet(payments_path)
        )
    )
    scored_df = scored_df[
        scored_df.row_id.isin(
            brute_force.load_history_with_splits(odd_dir)
            .query("split_name == 'train'")
            .row_id
        )
    ]
    likelihood = np.where(
        scored_df.is_fraud == 1,
        scored_df.fraud_probability,
        1 - scored_df.fraud_probability,
    )
    curve = read_report_table(tmp_path / "learning_curve", "\t")
    assert list(curve.tree_no) == [0, 1, 2]
    assert curve.log_loss.iloc[-1] == pytest.approx(-np.log(likelihood).mean())


def test_saved_model_reproduces_scores_and_test_labels_do_not_leak(
    spark, odd_dir, tmp_path
):
    history_df = brute_force.load_history_with_splits(odd_dir)
    test_ids = set(history_df.query("split_name == 'test'").row_id)
    result = train.train_from_payments(
        spark, DataFolder(odd_dir).payments, f"{tmp_path}/out", TINY_CANDIDATES
    )
    scores = result.table.select("row_id", "fraud_probability")
    assert {row.row_id for row in scores.collect()} == test_ids
    assert (
        result.report["split_sizes"] == history_df.split_name.value_counts().to_dict()
    )
    assert [entry["board_rank"] for entry in result.report["leaderboard"]] == [
        1,
        2,
        3,
        4,
        5,
    ]
    metrics = read_report_table(tmp_path / "out/metrics")
    assert metrics.PR_AUC[0] == pytest.approx(result.report["test_metrics"]["pr_auc"])

    model = FraudModel.load(spark, f"{tmp_path}/out/model")
    assert {"fee", "txn_count_7d", "channel_web"} < set(model.feature_names)
    assert not [
        name
        for name in model.feature_names
        if name.startswith(("row_id", "transaction_id", "is_fraud"))
    ]
    reloaded_scores = model.score(spark.read.parquet(f"{tmp_path}/out/features")).join(
        scores.select("row_id"), "row_id"
    )
    assert_same_rows(reloaded_scores.select(scores.columns), scores)

    def flip_test_label(row):
        return 1 - row["is_fraud"] if row["row_id"] in test_ids else row["is_fraud"]

    flipped_dir = write_relabelled_tables(tmp_path / "flipped", flip_test_label)
    assert_same_rows(
        training.train_fraud_model(spark, flipped_dir, TINY_CANDIDATES).select(
            scores.columns
        ),
        scores,
    )


def test_skips_fitting_without_positive_labels(spark, tmp_path):
    folder = write_relabelled_tables(tmp_path, lambda row: 0)
    scoring_queries = (
        training.retrain_and_score_uploads,
        training.score_incomplete_uploads,
    )
    for query in (
        *scoring_queries,
        training.train_fraud_model,
        training.monthly_retrain_backtest,
    ):
        assert query(spark, folder).count() == 0
    assert set(as_pandas(training.compare_models(spark, folder)).fraud_probability) == {
        0
    }
    trials = as_pandas(training.tune_logistic(spark, folder))
    assert (
        len(trials),
        trials.pr_auc.count(),
        set(trials[trials.is_chosen].c_value),
    ) == (12, 0, {0.01})


def test_load_raises_for_missing_model_or_feature_names(spark, tmp_path):
    with pytest.raises(ModelNotFoundError):
        FraudModel.load(spark, f"{tmp_path}/model")
    PipelineModel([SQLTransformer(statement="SELECT * FROM __THIS__")]).save(
        f"{tmp_path}/model"
    )
    with pytest.raises(UnusableModelError):
        FraudModel.load(spark, f"{tmp_path}/model")


def test_raw_export_test_labels_do_not_leak_into_scores(spark, odd_dir, tmp_path):
    candidates = {
        name: TINY_CANDIDATES[name] for name in ("random_forest", "boosted_balanced")
    }
    scores = training.train_from_raw_export(spark, odd_dir, candidates)
    flipped_labels = {row.row_id: str(1 - row.is_fraud) for row in scores.collect()}
    tables = odd_tables.all_tables()
    rows = [
        row | {"is_fraud": flipped_labels.get(row["row_id"], row["is_fraud"])}
        for row in tables["payments_raw"].to_pylist()
    ]
    flipped_dir = odd_tables.write_data_dir(
        tmp_path,
        tables | {"payments_raw": pa.Table.from_pylist(rows, odd_tables.EXPORT_SCHEMA)},
    )
    assert flipped_labels
    assert_same_rows(
        training.train_from_raw_export(spark, flipped_dir, candidates),
        scores.withColumn("is_fraud", 1 - scores.is_fraud),
    )
