"""Tests for tree boosting, traversal and explanations against naive reference implementations."""

import math
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkContext
from pyspark.sql import Row

from riskloom.ml.fitting import TrainingSplit, fit_all
from riskloom.ml.imputation import ForestImputer, ImputerForestConfig
from riskloom.ml.learners import MAX_TREE_DEPTH, WEIGHT, BoostingParams, ForestParams
from riskloom.ml.training import TrainingSet, tune_hyperparameters
from riskloom.operators import scoring, splits
from riskloom.sources.saved_models import SavedModel
from tests.brute_force import average_precision
from tests.support import as_pandas, assert_same_rows
from tests.test_plans import get_query_plan

FEATURE_NAMES = ["a", "b", "c", "d"]
Node = Row(
    "tree_no",
    "node_no",
    "feature_name",
    "threshold",
    "left_no",
    "right_no",
    "leaf_value",
)
Feature = Row("feature_name", "fill_value", "center", "spread", "weight")


@pytest.fixture(scope="module")
def payments(spark):
    """Return synthetic payments where fraud is driven by the interaction of a high ``a`` and one ``kind``."""
    rng = np.random.default_rng(1)
    values = rng.integers(0, 6, (4, 900)).astype(float)
    kind = rng.choice(["x", "y", "z"], 900)
    labels = rng.random(900) < np.where(
        (values[0] > 3) & (kind == "y"), 0.9, 0.05 + values[1] / 40
    )
    columns = {
        "row_id": np.arange(900),
        **dict(zip(FEATURE_NAMES, values)),
        "kind": kind,
        "is_fraud": labels.astype(np.int32),
    }
    return spark.createDataFrame(pa.table(columns))


@pytest.fixture(scope="module")
def training(payments):
    return TrainingSet.prepare(payments, FEATURE_NAMES, ["kind"]).stored()


def random_model(family, n_trees, depth):
    rng, n_splits = random.Random(1), 2**depth - 1
    nodes = [
        (
            Node(
                tree_no,
                node_no,
                rng.choice(FEATURE_NAMES),
                float(rng.randrange(5)),
                2 * node_no + 1,
                2 * node_no + 2,
                None,
            )
            if node_no < n_splits
            else Node(tree_no, node_no, None, None, None, None, rng.uniform(-0.1, 0.1))
        )
        for tree_no in range(n_trees)
        for node_no in range(2 * n_splits + 1)
    ]
    return SavedModel(
        "model",
        family,
        0.3,
        [Feature(name, 2.0, 1.0, 3.0, rng.random()) for name in FEATURE_NAMES],
        nodes,
    )


def reference_raw_score(model, values):
    if model.family == "linear":
        return model.intercept + sum(
            f.weight * (values[f.feature_name] - f.center) / f.spread
            for f in model.features
        )
    nodes = {node[:2]: node for node in model.nodes}
    leaf_values = []
    for node in [node for (_, node_no), node in nodes.items() if node_no == 0]:
        while node.feature_name:
            node = nodes[
                node.tree_no,
                (
                    node.left_no
                    if values[node.feature_name] <= node.threshold
                    else node.right_no
                ),
            ]
        leaf_values.append(node.leaf_value)
    return (
        np.mean(leaf_values)
        if model.family == "forest"
        else model.intercept + sum(leaf_values)
    )


def test_large_ensemble_scores_correctly_without_growing_query_plan(payments):
    large_model = random_model("boosted", 1000, 6)
    small_model = random_model("boosted", 1, 1)
    scored_df = scoring.score(payments, large_model, FEATURE_NAMES)
    assert len(get_query_plan(scored_df)) < 1.2 * len(
        get_query_plan(scoring.score(payments, small_model, FEATURE_NAMES))
    )
    for row in scored_df.collect()[::100]:
        assert row.fraud_probability == pytest.approx(
            1 / (1 + math.exp(-reference_raw_score(large_model, row)))
        )


@pytest.mark.parametrize("family", ["linear", "forest", "boosted"])
def test_contributions_match_exact_shapley_values(payments, family):
    model = random_model(family, 3, 4)
    sample_df = payments.where("row_id < 12")
    explanations = scoring.explain(
        sample_df, model, FEATURE_NAMES, ["row_id"]
    ).collect()

    def score_coalition(row, coalition):
        return reference_raw_score(
            model,
            {name: row[name] if name in coalition else 2.0 for name in FEATURE_NAMES},
        )

    expected = {
        (row.row_id, name, row[name]): sum(
            (score_coalition(row, {*coalition, name}) - score_coalition(row, coalition))
            / (4 * math.comb(3, size))
            for size in range(4)
            for coalition in combinations(set(FEATURE_NAMES) - {name}, size)
        )
        for row in sample_df.collect()
        for name in FEATURE_NAMES
    }
    contributions = {
        (row.row_id, row.feature_name, row.feature_value): row.contribution
        for row in explanations
    }
    assert contributions == pytest.approx(
        {key: value for key, value in expected.items() if abs(value) >= 1e-6}
    )
    assert explanations[0].base_score == pytest.approx(score_coalition(None, ()))


def test_boosted_stumps_match_exhaustive_split_search(payments, training):
    scored_df = as_pandas(
        training.fit(BoostingParams(25, 1, 0.3, "fraud")).score(payments)
    )
    labels = scored_df.is_fraud.to_numpy()
    weights = 1 + 9 * scored_df.is_fraud.to_numpy()
    split_masks = [
        (scored_df[name] <= threshold).to_numpy()
        for name in FEATURE_NAMES
        for threshold in range(5)
    ]
    split_masks += [(scored_df.kind == kind).to_numpy() for kind in "xyz"]
    log_odds = np.full(
        len(scored_df), np.log(weights[labels == 1].sum() / weights[labels == 0].sum())
    )
    for _ in range(25):
        probs = 1 / (1 + np.exp(-log_odds))
        gradient, hessian = weights * (probs - labels), weights * probs * (1 - probs)
        left_mask = max(
            split_masks,
            key=lambda mask: sum(
                gradient[m].sum() ** 2 / (hessian[m].sum() + 1) for m in (mask, ~mask)
            ),
        )
        for mask in (left_mask, ~left_mask):
            log_odds[mask] -= 0.3 * gradient[mask].sum() / (hessian[mask].sum() + 1)
    assert list(scored_df.fraud_probability) == pytest.approx(
        1 / (1 + np.exp(-log_odds)), abs=1e-5
    )


def test_deeper_tree_leaf_values_match_sequential_newton_steps(training):
    classifier = training.fit(BoostingParams(24, 3, 0.2, "none")).classifier
    train_df = as_pandas(training.rows)
    leaf_indices = np.concatenate(
        list(classifier.trees.walk(train_df[training.inputs.columns].to_numpy()))
    )
    log_odds = np.full(len(train_df), classifier.intercept)
    assert (
        leaf_indices.shape[1] == 24
        and max(len(set(leaves)) for leaves in leaf_indices.T) == 8
    )
    for leaves in leaf_indices.T:
        probs = 1 / (1 + np.exp(-log_odds))
        steps = (
            -0.2
            * np.bincount(leaves, probs - train_df.is_fraud)
            / (np.bincount(leaves, probs * (1 - probs)) + 1)
        )
        assert classifier.trees.value[leaves] == pytest.approx(steps[leaves], abs=1e-5)
        log_odds += classifier.trees.value[leaves]


def test_tuning_trials_with_shared_fits_match_independent_fits(training):
    settings = [
        BoostingParams(3, 2, 0.3, "balanced"),
        BoostingParams(6, 2, 0.3, "balanced"),
        ForestParams(3, 3),
        ForestParams(5, 3),
    ]
    trials = (
        as_pandas(tune_hyperparameters(training, settings).trials)
        .set_index(["setting_no", "fold_no"])
        .pr_auc
    )
    folds_df = splits.with_folds(training.rows)
    train_df = folds_df.where("fold_no <> 1").drop("fold_no")
    holdout_df = folds_df.where("fold_no = 1")
    for setting_no in (0, 1, 2):
        train_split = TrainingSplit(splits.class_counts(train_df))
        (classifier,) = fit_all(
            train_df,
            training.inputs,
            [settings[setting_no]],
            [train_split],
            lambda fitted, *_: fitted,
        )
        scored_df = as_pandas(classifier.with_probability(holdout_df, training.inputs))
        assert trials[setting_no, 1] == pytest.approx(
            average_precision(scored_df.is_fraud, scored_df.fraud_probability)
        )


def test_seeded_fits_are_independent_of_parallelism_and_partitioning(
    spark, monkeypatch
):
    def fit_and_score(parallelism):
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        df = spark.range(0, 100_000, numPartitions=parallelism).selectExpr(
            "id AS row_id",
            "sin(id) AS a",
            "IF(id % 7 > 0, cos(3 * id), NULL) AS b",
            "int(hash(id) % 9 < sin(id)) AS is_fraud",
        )
        imputed_df = ForestImputer.fit(
            df, ["b"], ["a", "b"], [], ImputerForestConfig(2, 3)
        ).transform(df.where("row_id < 200"))
        return (
            TrainingSet.prepare(df, ["a", "b"])
            .fit(ForestParams(2, 3))
            .score(imputed_df)
        )

    assert_same_rows(fit_and_score(4), fit_and_score(8))


def test_deep_forests_cache_node_ids_without_changing_trees(training):
    train_df = training.inputs.with_vector(training.rows).selectExpr(
        "*", f"1D AS {WEIGHT}"
    )
    deep_forest = ForestParams(3, MAX_TREE_DEPTH, 2).estimator(900)
    assert (
        deep_forest.getCacheNodeIds()
        and not ForestParams().estimator(900).getCacheNodeIds()
    )
    cached_model = deep_forest.fit(train_df)
    uncached_model = deep_forest.fit(train_df, {deep_forest.cacheNodeIds: False})
    assert max(tree.depth for tree in cached_model.trees) > 10
    assert (
        cached_model.toDebugString.splitlines()[1:]
        == uncached_model.toDebugString.splitlines()[1:]
    )
