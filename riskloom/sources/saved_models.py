"""Load externally trained linear and tree models stored as table rows."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Row, SparkSession

from riskloom.functions.sql import format_literals
from riskloom.sources import storage

log = logging.getLogger(__name__)

SCHEMA = """
    model_name string, model_family string, intercept double,
    features array<struct<
        feature_name string, fill_value double, center double, spread double, weight double>>,
    nodes array<struct<
        tree_no int, node_no int, feature_name string, threshold double,
        left_no int, right_no int, leaf_value double>>"""

MAX_MODELS = 1_000


class ModelNotFoundError(LookupError):
    """Raised when a requested model does not exist."""


class UnusableModelError(ValueError):
    """Raised when a model was saved without feature names, so input columns cannot be mapped to it."""


@dataclass(frozen=True)
class SavedModel:
    """One row of the model table. ``family`` is ``linear``, ``forest`` or ``boosted``."""

    name: str
    family: str
    intercept: float
    features: Sequence[Row]
    nodes: Sequence[Row]

    @property
    def feature_names(self) -> list[str]:
        """The model's input feature names, in order."""
        return [feature.feature_name for feature in self.features]


def _read_models(
    spark: SparkSession, path: str, names: Sequence[str] | None = None
) -> list[SavedModel]:
    if not storage.exists(spark, path):
        raise ModelNotFoundError(f"There is no model table at {path}.")
    models_df = spark.read.schema(SCHEMA).parquet(path)
    rows = (
        models_df.filter(f"model_name IN ({format_literals(names)})")
        if names
        else models_df
    ).take(MAX_MODELS + 1)
    if len(rows) > MAX_MODELS:
        raise ValueError(
            f"{path} holds over {MAX_MODELS} models; name the ones to load."
        )
    return sorted((SavedModel(*row) for row in rows), key=lambda model: model.name)


def load_models_by_name(
    spark: SparkSession, path: str, names: Sequence[str]
) -> list[SavedModel]:
    """Load the named models, raising an error if any is missing or has no feature names."""
    models_by_name = {model.name: model for model in _read_models(spark, path, names)}
    for name in names:
        if name not in models_by_name:
            raise ModelNotFoundError(f"There is no model {name!r} in {path}.")
        if not models_by_name[name].features:
            raise UnusableModelError(
                f"Model {name!r} in {path} was saved without feature names."
            )
    return [models_by_name[name] for name in names]


def load_usable_models(
    spark: SparkSession, path: str
) -> tuple[list[SavedModel], list[str]]:
    """Return all models that have feature names, and the names of those rejected for having none."""
    models = _read_models(spark, path)
    rejected_names = [model.name for model in models if not model.features]
    if len(rejected_names) == len(models):
        raise ModelNotFoundError(f"There is no model with feature names in {path}.")
    if rejected_names:
        log.warning(
            "Refused models saved without feature names: %s", ", ".join(rejected_names)
        )
    return [model for model in models if model.features], rejected_names
