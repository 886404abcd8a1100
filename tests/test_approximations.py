"""Tests that approximate queries match brute-force results within their documented error bounds."""

import numpy as np
import pytest

from riskloom.columns import NUMERIC_COLUMNS
from riskloom.operators.metrics import screen_columns
from riskloom.queries import evaluation, exploration, quality
from riskloom.queries.shared_sql import EXPORT_COLUMNS, cleaned, unpivot_columns
from tests import brute_force
from tests.brute_force import average_precision, roc_auc
from tests.support import as_pandas, as_rows, run_sql, runs


def assert_quartiles(values, quartiles):
    assert values.min() <= quartiles[0] <= quartiles[1] <= quartiles[2] <= values.max()
    for level, estimate in zip((0.25, 0.5, 0.75), quartiles):
        assert (values < estimate).sum() <= (level + 0.001) * len(values) + 1
        assert (values <= estimate).sum() >= (level - 0.001) * len(values) - 1


@runs(exploration.approx_numeric_quartiles, "odd", "sf0.01")
def test_quartiles(result, folder):
    payments, result = brute_force.load_history(folder), as_rows(result)
    assert [row.column_name for row in result] == list(NUMERIC_COLUMNS)
    for row in result:
        values = payments[row.column_name].dropna()
        if values.empty:
            assert tuple(row[1:]) == (0, *[None] * 6)
            continue
        exact = (len(values), values.mean(), values.min(), values.max())
        assert (
            row.n_known,
            row.mean_value,
            row.min_value,
            row.max_value,
        ) == pytest.approx(exact)
        assert_quartiles(values, (row.p25, row.p50, row.p75))


@runs(exploration.approx_density_curves, "odd", "sf0.01")
def test_density_curves(result, folder):
    payments = brute_force.load_history(folder)
    result = as_pandas(result)
    assert set(result.column_name) == {
        name for name in NUMERIC_COLUMNS if payments[name].nunique() > 1
    }
    for name, curve in result.sort_values("point_no").groupby("column_name"):
        values = payments[name].dropna().to_numpy()
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        grid = np.linspace(values.min(), values.max(), 200)
        exact = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2).mean(1) / (
            bandwidth * np.sqrt(2 * np.pi)
        )
        assert list(curve.x_value) == pytest.approx(grid)
        assert list(curve.bandwidth) == pytest.approx([bandwidth] * 200)
        assert np.abs(curve.density - exact).max() <= 0.003 * exact.max()


@runs(quality.approx_column_cardinality, "odd", "sf0.01")
def test_column_cardinality(result, folder):
    unpivot_sql = unpivot_columns("payments_raw", EXPORT_COLUMNS, value=cleaned("{0}"))
    exact = run_sql(
        f"SELECT column_name, count(value) n, count(DISTINCT value) d FROM ({unpivot_sql}) GROUP BY 1",
        folder,
    )
    result = as_pandas(result).merge(as_pandas(exact))
    assert len(result) == len(EXPORT_COLUMNS)
    assert (result.n_values == result.n).all()
    assert ((result.approx_distinct - result.d).abs() <= 0.03 * result.d).all()


@runs(evaluation.approx_ranking_metrics, "odd", "sf0.01")
def test_ranking_metrics(result, folder):
    labelled = brute_force.load_history_with_splits(folder)
    result = as_pandas(result)
    assert sorted(result.column_name) == sorted(NUMERIC_COLUMNS)
    for row in result.itertuples():
        non_null = labelled.dropna(subset=row.column_name)
        exact = [
            metric(non_null.is_fraud, non_null[row.column_name])
            for metric in (roc_auc, average_precision)
        ]
        assert (row.n_rows, row.n_fraud) == (len(non_null), non_null.is_fraud.sum())
        assert [row.roc_auc, row.pr_auc] == pytest.approx(exact, abs=0.005, nan_ok=True)


def test_ranking_metrics_with_far_more_positives_than_bins(spark):
    df = spark.range(20_000).selectExpr("randn(1) AS x", "randn(2) AS noise")
    df = df.selectExpr("x", "int(x + noise > 1.2) AS is_fraud")
    pdf = as_pandas(df)
    actual = screen_columns(df, ["x"], bins=512).first()
    assert actual.roc_auc == pytest.approx(roc_auc(pdf.is_fraud, pdf.x), abs=0.001)
    assert actual.pr_auc == pytest.approx(
        average_precision(pdf.is_fraud, pdf.x), abs=0.005
    )
