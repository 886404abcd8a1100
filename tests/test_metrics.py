"""Tests for evaluation metrics against hand-calculated values."""

import pytest

from riskloom.ml import backtest
from riskloom.operators import metrics
from riskloom.operators.frames import SORTED_ROWS_PER_TASK, create_local_df

SCHEMA = "fraud_probability double, is_fraud int"
ROWS_WITH_TIES = [(0.9, 1), (0.8, 0), (0.8, 1), (0.5, 0), (0.3, 1), (0.1, 0)]
INVALID_ROWS = [(None, 1), (float("nan"), 1), (0.7, None)]


def test_ties_get_half_credit_and_threshold_is_inclusive(spark):
    result = metrics.evaluate(
        create_local_df(spark, ROWS_WITH_TIES + INVALID_ROWS, SCHEMA)
    ).first()
    assert tuple(result) == pytest.approx((6, 3, 13 / 18, 34 / 45, 1 / 2, 2 / 3, 4 / 7))


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([], (0, 0, None, None, 0, 0, 0)),
        ([(0.9, 0)], (1, 0, None, None, 0, 0, 0)),
        ([(0.2, 1)], (1, 1, None, 1, 0, 0, 0)),
    ],
)
def test_empty_and_single_class_inputs(spark, rows, expected):
    assert (
        tuple(metrics.evaluate(create_local_df(spark, rows, SCHEMA)).first())
        == expected
    )


def test_f1_tie_selects_higher_threshold(spark):
    assert (
        metrics.best_f1_threshold(
            create_local_df(spark, [(0.9, 1), (0.8, 0), (0.7, 0), (0.6, 1)], SCHEMA)
        )
        == 0.9
    )
    assert (
        metrics.best_f1_threshold(create_local_df(spark, INVALID_ROWS, SCHEMA)) == 0.5
    )


def test_probability_at_default_threshold_predicts_fraud(spark):
    predictions = metrics.with_decision(
        create_local_df(spark, [(0.5, 0), (0.4999, 1)], SCHEMA)
    )
    assert [row.fraud_prediction for row in predictions.collect()] == [1, 0]


def test_models_rank_by_metric_then_name_with_nulls_last(spark):
    leaderboard = create_local_df(
        spark, [("a", None), ("c", 0.5), ("b", 0.5)], "model_name string, pr_auc double"
    )
    ranked = [
        (row.model_name, row.is_best)
        for row in metrics.rank_models(leaderboard).orderBy("board_rank").collect()
    ]
    assert ranked == [("b", True), ("c", False), ("a", False)]


def test_metrics_do_not_depend_on_shuffle_partition_count(spark, session_settings):
    scored = spark.range(0, 3000, numPartitions=2).selectExpr(
        "id % 700 / 700 AS fraud_probability", "int(id % 9 = 0) AS is_fraud"
    )
    expected = metrics.evaluate(scored).first()
    session_settings(
        {
            "spark.sql.shuffle.partitions": "20000",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )
    assert metrics.evaluate(scored).first() == pytest.approx(expected, rel=1e-12)


def tied_scores(spark):
    return spark.range(0, 3000, numPartitions=3).selectExpr(
        "string(id % 2) AS model_name",
        "id % 70 / 70 AS fraud_probability",
        "int(id % 9 = 0) AS is_fraud",
    )


def test_row_count_hint_scales_partitions_without_changing_threshold_counts(spark):
    args = tied_scores(spark), metrics.PROBABILITY, ["model_name"]
    counts = metrics.threshold_counts(*args, n_rows=16 * SORTED_ROWS_PER_TASK)
    assert counts.rdd.getNumPartitions() == 16
    assert sorted(counts.collect()) == sorted(metrics.threshold_counts(*args).collect())


def test_leaderboard_does_not_depend_on_row_count_hint(spark):
    baseline, hinted = (
        backtest.leaderboard(tied_scores(spark), "012", n)
        for n in (0, 2 * SORTED_ROWS_PER_TASK)
    )
    for actual, expected in zip(
        sorted(hinted.collect()), sorted(baseline.collect()), strict=True
    ):
        assert list(actual) == [
            pytest.approx(v, rel=1e-12) if isinstance(v, float) else v for v in expected
        ]
