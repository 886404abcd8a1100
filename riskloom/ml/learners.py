"""Candidate classifiers with their default hyperparameters and search grids."""

from __future__ import annotations

import itertools
import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier

from riskloom.columns import LABEL, SEED
from riskloom.operators.splits import Weighting

WEIGHT = "weight"
# Maximum tree depth supported by MLlib.
MAX_TREE_DEPTH = 30
# Beyond this depth, caching each row's node IDs is cheaper than sending the trees to every task at each level.
MAX_SENT_DEPTH = 8


@dataclass(frozen=True)
class LogisticParams:
    """Hyperparameters for L2-regularized logistic regression.

    The objective is ``c`` times the total weighted log loss plus half the sum of squared coefficients.
    """

    c: float = 1.0
    max_iterations: int = 3_000
    tolerance: float = 1e-7
    weighting: Weighting = "balanced"

    def estimator(self, total_weight: float) -> Estimator:
        # MLlib averages the loss, so divide the penalty by the total weight to get the same optimum.
        return LogisticRegression(
            labelCol=LABEL,
            weightCol=WEIGHT,
            regParam=1 / (self.c * total_weight),
            standardization=False,
            maxIter=self.max_iterations,
            tol=self.tolerance,
        )


@dataclass(frozen=True)
class ForestParams:
    """Hyperparameters for a random forest that considers sqrt(n_features) features at each split."""

    trees: int = 150
    depth: int = 6
    min_leaf_rows: int = 20
    weighting: Weighting = "balanced"
    seed: int = SEED

    def estimator(self, total_weight: float) -> Estimator:
        return RandomForestClassifier(
            labelCol=LABEL,
            weightCol=WEIGHT,
            numTrees=self.trees,
            maxDepth=self.depth,
            minInstancesPerNode=self.min_leaf_rows,
            featureSubsetStrategy="sqrt",
            cacheNodeIds=self.depth > MAX_SENT_DEPTH,
            seed=self.seed,
        )


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient-boosted trees with log loss.

    There is no row or feature subsampling, so training is deterministic. ``l2`` regularizes leaf
    values, and ``min_leaf_weight`` is the minimum sum of Hessians in a leaf.
    """

    rounds: int
    depth: int
    rate: float
    weighting: Weighting
    l2: float = 1.0
    min_leaf_weight: float = 0.001

    def __post_init__(self) -> None:
        if min(self.rounds, self.depth) < 1 or self.l2 <= 0:
            raise ValueError(
                "Boosting needs at least one round, one level and a positive l2."
            )


Learner = LogisticParams | ForestParams | BoostingParams


@dataclass(frozen=True)
class Candidate:
    """A learner's baseline configuration for model comparison, and the grid to search if it is selected."""

    learner: Learner
    grid: Mapping[str, Sequence[float]] = field(default_factory=dict)
    max_settings: int = 10

    def settings(self, seed: int = SEED) -> list[Learner]:
        """Return the full grid, or a seeded random sample if it exceeds ``max_settings``, in grid order."""
        grid_points = list(itertools.product(*self.grid.values()))
        sampled_indices = random.Random(seed).sample(
            range(len(grid_points)), min(self.max_settings, len(grid_points))
        )
        return [
            replace(self.learner, **dict(zip(self.grid, grid_points[idx])))
            for idx in sorted(sampled_indices)
        ]


_BOOSTING_GRID = {
    "rounds": (200, 300, 400),
    "depth": (4, 6, 8),
    "rate": (0.01, 0.05, 0.1),
}

CANDIDATES: Mapping[str, Candidate] = {
    "logistic": Candidate(LogisticParams(), {"c": (0.01, 0.1, 1.0, 10.0)}),
    "random_forest": Candidate(
        ForestParams(), {"trees": (200, 300, 400), "depth": (10, 20, MAX_TREE_DEPTH)}
    ),
    "boosted_weighted": Candidate(BoostingParams(100, 6, 0.3, "fraud"), _BOOSTING_GRID),
    "boosted_balanced": Candidate(
        BoostingParams(100, 5, 0.1, "balanced"), _BOOSTING_GRID
    ),
    "boosted_plain": Candidate(BoostingParams(1_000, 6, 0.01, "none")),
}


def override_candidates(
    overrides: Mapping[str, Mapping], candidates: Mapping[str, Candidate] = CANDIDATES
) -> dict[str, Candidate]:
    """Return the candidates with overrides applied, such as ``{"random_forest": {"trees": 50, "grid": {}}}``.

    ``grid`` and ``max_settings`` override the candidate's search options; any other key overrides a
    hyperparameter of its learner.
    """
    if unknown := sorted(overrides.keys() - candidates.keys()):
        raise ValueError(
            f"Unknown candidates {unknown}; choose from {sorted(candidates)}."
        )
    updated = dict(candidates)
    for name, override in overrides.items():
        search_options = {
            key: value
            for key, value in override.items()
            if key in ("grid", "max_settings")
        }
        hyperparams = {
            key: value for key, value in override.items() if key not in search_options
        }
        updated[name] = replace(
            candidates[name],
            learner=replace(candidates[name].learner, **hyperparams),
            **search_options,
        )
    return updated
