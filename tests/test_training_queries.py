"""Tests for training query results against a reference Newton solver and on held-out payments."""

from functools import partial

import pytest

from riskloom.ml.learners import CANDIDATES, override_candidates
from riskloom.queries import training, uploads_sql
from riskloom.queries.shared_sql import EXPORT_CTES
from tests import brute_force
from tests.brute_force import (
    average_precision,
    logistic_probabilities,
    roc_auc,
    z_scores,
)
from tests.support import as_pandas, as_rows, run_sql, runs
from tests.tiny_models import TINY_CANDIDATES

TREE_FIT_QUERIES = (
    "fit_random_forest",
    "fit_boosted_weighted",
    "fit_boosted_balanced",
    "fit_boosted_plain",
)
# End-to-end jobs use a reduced hyperparameter search; model comparison and individual fits are tested at full size.
REDUCED_CANDIDATES = override_candidates(
    {
        name: {"grid": {"depth": (4, 6)}}
        for name in ("random_forest", "boosted_weighted", "boosted_balanced")
    }
    | {"boosted_plain": {"rounds": 100, "rate": 0.1}}
)


def make_query_params(candidates, *names):
    return [
        pytest.param(partial(getattr(training, name), candidates=candidates), id=name)
        for name in names
    ]


def reference_logistic_probabilities(train_df, eval_df):
    train_features = z_scores(train_df, train_df)
    eval_features = z_scores(train_df, eval_df)
    return logistic_probabilities(train_features, train_df.is_fraud, eval_features)


@runs(training.fit_logistic, "odd", "sf0.01")
def test_logistic_model_matches_reference_solver(result, folder):
    history_df = brute_force.load_history_with_splits(folder)
    holdout_df = history_df.query("split_name != 'train'").sort_values("row_id")
    result = as_pandas(result).sort_values("row_id")
    assert list(result.row_id) == list(holdout_df.row_id)
    assert list(result.fraud_probability) == pytest.approx(
        reference_logistic_probabilities(
            history_df.query("split_name == 'train'"), holdout_df
        ),
        abs=1e-5,
    )


@runs(training.retrain_and_score_uploads, "odd")
def test_uploads_are_scored_by_the_saved_logistic_model(result, folder):
    uploads_df = as_pandas(run_sql(uploads_sql.CLEAN_UPLOADS, folder))
    result = uploads_df.merge(as_pandas(result), "outer", validate="1:1")
    expected = reference_logistic_probabilities(
        brute_force.load_history_with_splits(folder).query("split_name == 'train'"),
        result,
    )
    assert list(result.fraud_probability) == pytest.approx(expected, abs=1e-4)


@runs(training.tune_logistic, "odd")
def test_logistic_tuning_recomputes_class_weights_per_fold(result, folder):
    train_df = brute_force.load_history_with_splits(folder).query(
        "split_name == 'train'"
    )
    folds = (
        train_df.groupby("is_fraud").cumcount()
        * 3
        // train_df.groupby("is_fraud").row_id.transform("size")
    ).to_numpy()
    features = z_scores(train_df, train_df)
    labels = train_df.is_fraud.to_numpy()
    result = as_pandas(result)
    assert len(result) == 12
    for trial in result.itertuples():
        is_holdout = folds == trial.fold_no
        probabilities = logistic_probabilities(
            features[~is_holdout],
            labels[~is_holdout],
            features[is_holdout],
            trial.c_value,
        )
        assert trial.pr_auc == pytest.approx(
            average_precision(labels[is_holdout], probabilities), abs=1e-4
        )
    assert (
        list(result[result.is_chosen].c_value)
        == [result.groupby("c_value").pr_auc.mean().idxmax()] * 3
    )


@runs(training.monthly_retrain_backtest, "odd")
def test_monthly_backtest_trains_only_on_earlier_months(result, folder):
    history_df = brute_force.load_history_with_splits(folder)
    months = history_df.txn_timestamp.dt.to_period("M").dt.start_time.dt.date
    result = sorted(as_rows(result))
    assert [row.month_start for row in result] == sorted(set(months))[1:]
    for row in result:
        train_df, test_df = (
            history_df[months < row.month_start],
            history_df[months == row.month_start],
        )
        metrics = [
            metric(
                test_df.is_fraud, reference_logistic_probabilities(train_df, test_df)
            )
            for metric in (roc_auc, average_precision)
        ]
        assert list(row[1:]) == pytest.approx(
            [len(train_df), len(test_df), test_df.is_fraud.sum(), *metrics], abs=1e-4
        )


@runs(partial(training.compare_models, candidates=TINY_CANDIDATES), "odd")
def test_comparison_metrics_match_returned_scores(result, folder):
    validation_df = brute_force.load_history_with_splits(folder).query(
        "split_name == 'validation'"
    )
    result = as_pandas(result)
    assert set(result.model_name) == set(CANDIDATES)
    for _, scores in result.groupby("model_name"):
        assert sorted(scores.row_id) == sorted(validation_df.row_id)
        assert scores.roc_auc.iloc[0] == pytest.approx(
            roc_auc(scores.is_fraud, scores.fraud_probability)
        )
        assert scores.pr_auc.iloc[0] == pytest.approx(
            average_precision(scores.is_fraud, scores.fraud_probability)
        )
    assert set(result[result.is_best].model_name) == {
        result.groupby("model_name").pr_auc.max().idxmax()
    }


@pytest.mark.parametrize("tables", ["odd"])
@pytest.mark.parametrize(
    "query",
    make_query_params(TINY_CANDIDATES, "tune_random_forest", "tune_boosted_trees"),
)
def test_tree_tuning_selects_setting_with_best_mean_pr_auc(result):
    result = as_pandas(result)
    assert sorted(result.fold_no) == [0, 0, 1, 1, 2, 2]
    selected_trials = result[result.is_chosen]
    assert len(selected_trials) == 3
    assert selected_trials.pr_auc.mean() == pytest.approx(result.mean_pr_auc.max())


def assert_beats_upstream_score(payments, scores):
    scored_df = payments.merge(scores, "outer", validate="1:1")
    assert len(scored_df) == len(payments) and scored_df.is_fraud.sum() >= 100
    assert scored_df.fraud_probability.between(0, 1).all()
    assert roc_auc(scored_df.is_fraud, scored_df.fraud_probability) >= 0.7
    upstream_pr_auc = average_precision(
        scored_df.is_fraud, scored_df.risk_score_internal
    )
    assert (
        average_precision(scored_df.is_fraud, scored_df.fraud_probability)
        > upstream_pr_auc
    )


@pytest.mark.parametrize("tables", ["sf0.1"])
@pytest.mark.parametrize("query", make_query_params(CANDIDATES, *TREE_FIT_QUERIES))
def test_tree_models_beat_upstream_score_on_holdout_set(result, folder):
    assert_beats_upstream_score(
        brute_force.load_history_with_splits(folder).query("split_name != 'train'"),
        as_pandas(result),
    )


@runs(training.compare_models, "sf0.1")
def test_best_model_beats_upstream_score_on_validation_set(result, folder):
    validation_df = brute_force.load_history_with_splits(folder).query(
        "split_name == 'validation'"
    )
    assert_beats_upstream_score(validation_df, as_pandas(result).query("is_best"))


@runs(partial(training.train_fraud_model, candidates=REDUCED_CANDIDATES), "sf0.1")
def test_tuned_best_model_beats_upstream_score_on_test_set(result, folder):
    assert_beats_upstream_score(
        brute_force.load_history_with_splits(folder).query("split_name == 'test'"),
        as_pandas(result),
    )


@runs(partial(training.train_from_raw_export, candidates=REDUCED_CANDIDATES), "sf0.1")
def test_model_trained_on_raw_export_beats_upstream_score(result, folder):
    labelled_sql = "SELECT row_id, is_fraud, risk_score_internal FROM kept WHERE is_fraud IN (0, 1)"
    labelled_df = as_pandas(
        run_sql(
            f"WITH {EXPORT_CTES} {labelled_sql} ORDER BY txn_timestamp, row_id", folder
        )
    )
    assert_beats_upstream_score(
        labelled_df[int(len(labelled_df) * 0.85) :], as_pandas(result)
    )
