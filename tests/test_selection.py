"""Tests for the multi-pass selection algorithm that computes exact quantiles."""

import numpy as np
import pytest

from riskloom.operators.selection import MAX_TESTED_RANGES, ValueIndex


def test_only_values_near_median_are_joined_to_buckets(spark, monkeypatch):
    df = spark.range(20_000).selectExpr("id % 2 AS kind", "double(id) AS value")
    original_join, join_row_counts = type(df).join, []

    def spy_join(left, *args):
        join_row_counts.append(left.count())
        return original_join(left, *args)

    monkeypatch.setattr(type(df), "join", spy_join)
    assert ValueIndex(df, "value", ["kind"]).quantiles([0.5]) == {
        (0,): [9_999],
        (1,): [10_000],
    }
    assert 0 < max(join_row_counts) < 200


def test_quantiles_are_exact_when_buckets_exceed_max_tested_ranges(spark):
    df = spark.range(-30_000, 30_000).selectExpr(
        "pmod(id, 3) AS kind", "double(id) AS value"
    )
    probabilities = np.linspace(0, 1, 2 * MAX_TESTED_RANGES).tolist()
    actual = ValueIndex(df, "value", ["kind"]).quantiles(probabilities)
    for kind in range(3):
        assert actual[kind,] == pytest.approx(
            np.quantile(np.arange(kind - 30_000, 30_000, 3), probabilities), abs=1e-8
        )
