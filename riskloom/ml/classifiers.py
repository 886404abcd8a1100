"""Fitted classifiers. Each scores rows preprocessed by its ``FeatureStats``, and can be saved and loaded."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.numbers import balanced_sum, sigmoid
from riskloom.functions.sql import literal, format_literals
from riskloom.ml.inputs import FeatureStats
from riskloom.operators.frames import select, with_columns
from riskloom.operators.learned import JsonSerializable
from riskloom.operators.metrics import PROBABILITY
from riskloom.operators.trees import TreeEnsemble, sum_leaf_values
from riskloom.sources import storage


@dataclass(frozen=True)
class LinearClassifier(JsonSerializable):
    """Logistic regression model whose log-odds are a weighted sum of the features."""

    intercept: float
    weights: list[float]

    def with_probability(self, prepared: DataFrame, inputs: FeatureStats) -> DataFrame:
        """Add the ``fraud_probability`` column."""
        weights = iter(self.weights)
        columns = iter(inputs.columns)
        terms = [f"{literal(next(weights))} * {next(columns)}" for _ in inputs.numeric]
        terms += [
            f"array({format_literals(islice(weights, n))}, 0D)[int({next(columns)})]"
            for n in inputs.level_counts
        ]
        return with_columns(
            prepared,
            {PROBABILITY: sigmoid(balanced_sum([literal(self.intercept), *terms]))},
        )


@dataclass(frozen=True)
class ForestClassifier:
    """Ensemble of one or more MLlib random forests, with all trees weighted equally."""

    groves: Sequence[RandomForestClassificationModel]

    def with_probability(self, prepared: DataFrame, inputs: FeatureStats) -> DataFrame:
        """Add the ``fraud_probability`` column."""
        scored = with_columns(inputs.with_vector(prepared), {"_votes": "0D"})
        for forest in self.groves:
            votes = (
                scored["_votes"]
                + vector_to_array("probability")[1] * forest.getNumTrees
            )
            scored = select(
                forest.transform(scored).withColumn("_votes", votes), scored.columns
            )
        n_trees = sum(forest.getNumTrees for forest in self.groves)
        return select(scored, prepared.columns, **{PROBABILITY: f"_votes / {n_trees}"})

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the forests to a new directory."""
        for idx, forest in enumerate(self.groves):
            forest.save(f"{path}/grove-{idx:04d}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ForestClassifier:
        """Load a classifier written by ``save``."""
        forest_dirs = storage.glob(spark, f"{path}/grove-*")
        return cls(
            [
                RandomForestClassificationModel.load(forest_dir.path)
                for forest_dir in forest_dirs
            ]
        )


@dataclass(frozen=True)
class BoostedClassifier:
    """Gradient-boosted tree model whose log-odds are the intercept plus the sum of the leaf values."""

    intercept: float
    trees: TreeEnsemble

    def with_probability(self, prepared: DataFrame, inputs: FeatureStats) -> DataFrame:
        """Add the ``fraud_probability`` column."""
        scored = prepared.withColumn(
            "_total", sum_leaf_values(self.trees, inputs.array)
        )
        return select(
            scored,
            prepared.columns,
            **{PROBABILITY: sigmoid(f"{literal(self.intercept)} + _total")},
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the intercept and tree nodes to a single JSON file."""
        arrays = {
            name: np.asarray(values).tolist()
            for name, values in self.trees._asdict().items()
        }
        storage.write_json(
            spark, path, {"intercept": self.intercept, **arrays}, indent=None
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedClassifier:
        """Load a classifier written by ``save``."""
        state = storage.read_json(spark, path)
        return cls(
            state["intercept"],
            TreeEnsemble(
                *(np.array(state[name]) for name in TreeEnsemble._fields[:-1]),
                state["depth"],
            ),
        )


Classifier = LinearClassifier | ForestClassifier | BoostedClassifier
CLASSIFIER_TYPES: dict[str, type[Classifier]] = {
    "linear": LinearClassifier,
    "forest": ForestClassifier,
    "boosted": BoostedClassifier,
}
