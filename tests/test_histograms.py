"""Tests for gradient boosting tasks, with histograms checked against row-by-row aggregation."""

import gc

import numpy as np
import pytest

from riskloom.ml import boosting, histograms
from riskloom.ml.learners import BoostingParams
from riskloom.ml.training import TrainingSet
from riskloom.operators.trees import TreeEnsemble

STARTS = np.array([0, 6, 12, 18])


def make_full_tree(rng, depth):
    nodes = np.arange(2 ** (depth + 1) - 1)
    children = np.where(
        nodes[:, None] < len(nodes) // 2, 2 * nodes[:, None] + [1, 2], nodes[:, None]
    )
    feature, high, is_categorical = (
        rng.integers(0, end, len(nodes)) for end in (3, 6, 2)
    )
    return TreeEnsemble(
        np.zeros(1, int),
        feature,
        high * is_categorical,
        high,
        children,
        rng.random(len(nodes)),
        depth,
    )


@pytest.mark.parametrize("n_rows", [1, 300, 20_000])
def test_batched_histograms_match_per_tree_gradient_sums(n_rows):
    rng = np.random.default_rng(1)
    depths = [8, 3, 2, 1, 0]
    trees = [make_full_tree(rng, depth) for depth in depths]
    bin_ids = rng.integers(0, 6, (3, n_rows), np.uint8)
    grad_hess = rng.integers(-9, 9, n_rows) + 1j * rng.integers(0, 9, n_rows)
    ensemble = TreeEnsemble.joined(trees)
    sums = histograms.slope_sums(
        ensemble, [2**depth for depth in depths], STARTS, bin_ids, grad_hess
    )
    for tree, node_sums, bin_sums in zip(trees, sums[::2], sums[1::2], strict=True):
        expected = np.zeros((len(tree.value), STARTS[-1]), complex)
        np.add.at(
            expected,
            (np.concatenate(list(tree.walk(bin_ids.T))), bin_ids.T + STARTS[:-1]),
            grad_hess[:, None],
        )
        np.testing.assert_array_equal(node_sums, expected[:, : STARTS[1]].sum(axis=1))
        np.testing.assert_array_equal(bin_sums, expected[-(2**tree.depth) :])
    assert histograms.total(ensemble, bin_ids) == pytest.approx(
        ensemble.total(bin_ids.T)
    )


def test_trees_do_not_depend_on_task_count(spark, monkeypatch):
    df = spark.range(9_000).selectExpr(
        "id AS row_id", "sin(id) AS a", "int(hash(id) % 9 < sin(id)) AS is_fraud"
    )
    training_set = TrainingSet.prepare(df, ["a"])
    params = BoostingParams(3, 2, 0.3, "none")
    expected = training_set.fit(params).classifier.trees
    monkeypatch.setattr(boosting, "MIN_TASK_ROWS", 500)
    monkeypatch.setattr(boosting, "MAX_TASK_ROWS", 500)
    np.testing.assert_equal(
        tuple(training_set.fit(params).classifier.trees), tuple(expected)
    )


def test_score_caching_limits_tree_replay_without_changing_model(spark, monkeypatch):
    df = spark.range(2_000).selectExpr(
        "id AS row_id", "sin(id) AS a", "int(hash(id) % 9 < sin(id)) AS is_fraud"
    )
    training_set = TrainingSet.prepare(df, ["a"])
    params = BoostingParams(22, 2, 0.3, "none")
    expected = training_set.fit(params).classifier.trees
    original_next_order = boosting._BoosterState.next_order
    replay_counts = []

    def spy_next_order(state):
        request = original_next_order(state)
        replay_counts.append(len(request.complete.roots) if request.complete else 0)
        return request

    monkeypatch.setattr(boosting._BoosterState, "next_order", spy_next_order)
    monkeypatch.setattr(boosting, "MIN_CACHED_SCORES", 1_000)
    np.testing.assert_equal(
        tuple(training_set.fit(params).classifier.trees), tuple(expected)
    )
    assert max(replay_counts) == 3


def test_workers_exclude_library_objects_from_gc_scans(spark, monkeypatch):
    def spy_slope_sums(*args):
        if len(gc.get_objects()) > 10_000:
            raise AssertionError("The worker's libraries are still searched.")
        return original_slope_sums(*args)

    original_slope_sums = boosting.slope_sums
    monkeypatch.setattr(boosting, "slope_sums", spy_slope_sums)
    df = spark.range(200).selectExpr(
        "id AS row_id", "sin(id) AS a", "int(hash(id) % 9 < sin(id)) AS is_fraud"
    )
    assert (
        len(
            TrainingSet.prepare(df, ["a"])
            .fit(BoostingParams(2, 2, 0.3, "none"))
            .classifier.trees.roots
        )
        == 2
    )
