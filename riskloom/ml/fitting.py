"""Fit multiple learners on multiple training splits, sharing computation where possible."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple, TypeVar

import numpy as np
from pyspark.ml import Transformer
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame

from riskloom.ml.boosting import fit_boosted_trees
from riskloom.ml.classifiers import (
    BoostedClassifier,
    Classifier,
    ForestClassifier,
    LinearClassifier,
)
from riskloom.ml.inputs import FEATURES, FeatureStats
from riskloom.ml.learners import (
    WEIGHT,
    BoostingParams,
    ForestParams,
    Learner,
    LogisticParams,
)
from riskloom.operators import splits
from riskloom.operators.frames import with_columns
from riskloom.workspace import run_concurrently

T = TypeVar("T")

_TREE_COUNT_FIELDS = {ForestParams: "trees", BoostingParams: "rounds"}


class TrainingSplit(NamedTuple):
    """The rows outside fold ``held_out``, or all rows if it is -1, with their class counts.

    ``is_whole`` is true if these are exactly the rows the feature statistics were computed from.
    """

    counts: splits.ClassCounts
    held_out: int = -1
    is_whole: bool = False


def group_shared_fits(settings: Sequence[Learner]) -> dict[Learner, list[int]]:
    """Group the indices of settings that differ only in tree count, keyed by the setting with the most trees."""
    groups = defaultdict(list)
    for idx, setting in enumerate(settings):
        count_field = _TREE_COUNT_FIELDS.get(type(setting))
        groups[replace(setting, **{count_field: 1}) if count_field else setting].append(
            idx
        )
    return {
        max((settings[idx] for idx in group), key=_n_trees): group
        for group in groups.values()
    }


def fit_all(
    rows: DataFrame,
    inputs: FeatureStats,
    settings: Sequence[Learner],
    training_splits: Sequence[TrainingSplit],
    callback: Callable[[Classifier, int, TrainingSplit], T],
) -> list[T]:
    """Fit every setting on every split and return each ``callback(classifier, setting index, split)``, in no particular order.

    Fits run concurrently, and each classifier is released after its callback. Ensembles that differ only
    in size share their trees, and boosted models on the same split share their passes over the data.
    """

    def fit_linear(
        learner: LogisticParams, setting_indices: Sequence[int], split: TrainingSplit
    ) -> list[T]:
        classifier = _fit_logistic(
            _filter_split_rows(split, rows), inputs, learner, split
        )
        return [callback(classifier, idx, split) for idx in setting_indices]

    def fit_forests(
        learner: ForestParams, setting_indices: Sequence[int], split: TrainingSplit
    ) -> list[T]:
        forests, n_fitted_trees, results = [], 0, []
        for idx in sorted(setting_indices, key=lambda idx: settings[idx].trees):
            if settings[idx].trees > n_fitted_trees:
                incremental_learner = replace(
                    learner,
                    trees=settings[idx].trees - n_fitted_trees,
                    seed=learner.seed + n_fitted_trees,
                )
                forests.append(
                    _fit_mllib(
                        inputs.with_vector(_filter_split_rows(split, rows)),
                        incremental_learner,
                        split,
                    )
                )
                n_fitted_trees = settings[idx].trees
            results.append(callback(ForestClassifier(tuple(forests)), idx, split))
        return results

    def fit_boosted(
        fit_groups: Mapping[BoostingParams, Sequence[int]], split: TrainingSplit
    ) -> list[T]:
        models = fit_boosted_trees(
            _filter_split_rows(split, rows),
            inputs,
            split.counts,
            fit_groups,
            len(training_splits),
        )
        return [
            callback(
                BoostedClassifier(intercept, trees.first(settings[idx].rounds)),
                idx,
                split,
            )
            for setting_indices, (intercept, trees) in zip(fit_groups.values(), models)
            for idx in setting_indices
        ]

    fit_groups = group_shared_fits(settings)
    boosters = {
        learner: setting_indices
        for learner, setting_indices in fit_groups.items()
        if isinstance(learner, BoostingParams)
    }
    tasks = [
        partial(fit_boosted, boosters, split) for split in training_splits if boosters
    ]
    tasks += [
        partial(
            fit_linear if isinstance(learner, LogisticParams) else fit_forests,
            learner,
            setting_indices,
            split,
        )
        for learner, setting_indices in fit_groups.items()
        if learner not in boosters
        for split in training_splits
    ]
    return [
        result
        for results in run_concurrently(rows.sparkSession, tasks)
        for result in results
    ]


def _n_trees(setting: Learner) -> int:
    return getattr(setting, _TREE_COUNT_FIELDS.get(type(setting), ""), 0)


def _filter_split_rows(split: TrainingSplit, rows: DataFrame) -> DataFrame:
    return rows.filter(f"fold_no <> {split.held_out}") if split.held_out >= 0 else rows


def _fit_mllib(
    vectors: DataFrame, learner: LogisticParams | ForestParams, split: TrainingSplit
) -> Transformer:
    weights = splits.class_weights(learner.weighting, split.counts)
    estimator = learner.estimator(
        sum(weights[label] * n for label, n in split.counts.items())
    )
    # Copying a forest drops its training summary, whose SparkSession would be serialized with every scoring task.
    return estimator.fit(
        with_columns(vectors, {WEIGHT: splits.row_weight(weights)})
    ).copy()


def _fit_logistic(
    rows: DataFrame, inputs: FeatureStats, learner: LogisticParams, split: TrainingSplit
) -> LinearClassifier:
    """Fit a logistic regression. One-hot features are scaled but kept sparse: centring would only shift the intercept."""
    scales = np.array(inputs.unit_scales)
    if not split.is_whole:
        # A feature may be constant in this split. MLlib would divide by a standard deviation that is only rounding
        # noise, which stalls the solver. Zeroing the feature gives the same optimum: a zero coefficient for it.
        vectors = inputs.with_vector(rows)
        min_values, max_values = vectors.select(
            Summarizer.metrics("min", "max").summary(vectors[FEATURES])
        ).first()[0]
        scales *= min_values.toArray() < max_values.toArray()
    model = _fit_mllib(inputs.with_vector(rows, scales), learner, split)
    return LinearClassifier(
        model.intercept, (model.coefficients.toArray() * scales).tolist()
    )
