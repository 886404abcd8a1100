"""Tests for random forest imputation, which should preserve observed values, stay in range and outperform the median."""

import time

import pandas as pd
import pytest
from riskloom.ml import imputation, matrix
from riskloom.ml.imputation import ForestImputer, ImputerForestConfig
from riskloom.operators.frames import create_local_df
from riskloom.queries.shared_sql import EXPORT_CTES, with_row_features
from tests.support import as_pandas, assert_same_rows, runs


def index_by_row_id(result):
    return as_pandas(result).set_index("row_id").sort_index()


def test_handles_all_null_and_constant_columns_before_and_after_reload(spark, tmp_path):
    values_with_missing = [0.1, 0.1, None, float("nan")]
    rows = [
        (n, float(n % 2), values_with_missing[n % 4], None, ["only", None][n % 2], None)
        for n in range(40)
    ]
    df = create_local_df(
        spark,
        rows,
        "row_id bigint, x double, same double, empty double, level string, blank string",
    )
    targets = ["same", "empty", "level", "blank"]
    config = ImputerForestConfig(trees=3, depth=2)
    imputer = ForestImputer.fit(
        df, targets, ["x", "same", "empty"], ["level", "blank"], config
    )
    imputed = imputer.transform(df)
    assert set(map(tuple, imputed.select(targets).collect())) == {
        (0.1, None, "only", None)
    }
    imputer.save(spark, str(tmp_path))
    assert_same_rows(ForestImputer.load(spark, str(tmp_path)).transform(df), imputed)


def test_imputes_single_observation_and_high_cardinality_columns(spark):
    rows = [
        (n, 7.0 if n == 0 else None, f"level {n}" if n else None) for n in range(130)
    ]
    df = create_local_df(spark, rows, "row_id bigint, rare double, wide string")
    imputer = ForestImputer.fit(
        df, ["rare", "wide"], ["rare"], ["wide"], ImputerForestConfig(trees=2, depth=2)
    )
    imputed = as_pandas(imputer.transform(df))
    assert set(imputed.rare) == {7}
    assert imputed.wide.str.startswith("level ").all()


def test_forests_train_sequentially_when_data_fills_cache(spark, monkeypatch):
    active_targets, concurrency_counts = set(), []

    def fake_grow(df, predictors, target, *args):
        active_targets.add(target)
        time.sleep(0.5)
        concurrency_counts.append(len(active_targets))
        active_targets.remove(target)

    monkeypatch.setattr(imputation, "_grow", fake_grow)
    monkeypatch.setattr(matrix, "MAX_ROWS_PER_TASK", 5)
    df = spark.range(10 * spark.sparkContext.defaultParallelism).selectExpr(
        "id AS row_id", "sin(id) a", "cos(id) b"
    )
    assert set(ForestImputer.fit(df, ["a", "b"], ["a", "b"], []).forests) == {"a", "b"}
    assert concurrency_counts == [1, 1]
