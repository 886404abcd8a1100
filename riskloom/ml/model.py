"""Scoring and persistence for trained classifiers bundled with their preprocessing."""

from __future__ import annotations

import uuid
from collections.abc import Collection
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from riskloom.ml.classifiers import CLASSIFIER_TYPES, Classifier
from riskloom.ml.imputation import ForestImputer
from riskloom.ml.inputs import FeatureStats
from riskloom.operators import features, scoring
from riskloom.operators.encoding import Vocabulary
from riskloom.operators.frames import select, with_columns
from riskloom.operators.metrics import PROBABILITY, with_decision
from riskloom.sources import storage
from riskloom.sources.saved_models import (
    ModelNotFoundError,
    SavedModel,
    UnusableModelError,
    load_models_by_name,
)
from riskloom.sources.stages import IMPUTER, VOCABULARY, copy_preprocessing_artifacts

MANIFEST_FILE = "model.json"
_VERSIONS_DIR = "versions"


@dataclass(frozen=True)
class FraudModel:
    """A classifier with its imputation values, scaling statistics and category levels.

    If the training table was forest-imputed or one-hot encoded, a loaded model also includes the
    corresponding ``imputer`` or ``vocabulary``.
    """

    name: str
    inputs: FeatureStats
    classifier: Classifier
    imputer: ForestImputer | None = None
    vocabulary: Vocabulary | None = None

    @property
    def feature_names(self) -> list[str]:
        """The classifier's feature names, in input order."""
        return self.inputs.feature_names

    def fill(self, records: DataFrame) -> DataFrame:
        """Impute missing values as in training, where imputation ran before feature engineering."""
        if self.imputer is None:
            return records
        return select(
            self.imputer.transform(features.with_calendar_features(records)),
            records.columns,
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``fraud_probability`` and ``fraud_prediction``. Handles nulls, unseen levels and missing columns."""
        prepared_df = self.inputs.prepare(
            with_columns(df, self._indicators(df.columns))
        )
        scored_df = self.classifier.with_probability(prepared_df, self.inputs)
        return with_decision(select(scored_df, [*df.columns, PROBABILITY]))

    def zeroed_features(self, columns: Collection[str]) -> list[str]:
        """Return the features that default to 0 because they cannot be derived from ``columns``."""
        return self.inputs.absent_features({*columns, *self._indicators(columns)})

    def save(
        self, spark: SparkSession, path: str, training_table: str | None = None
    ) -> None:
        """Save a new version, including any imputer and vocabulary stored alongside ``training_table``.

        The manifest is written last, so readers keep using the previous version until the save completes.
        """
        version = uuid.uuid4().hex
        version_dir = f"{path}/{_VERSIONS_DIR}/{version}"
        self.classifier.save(spark, f"{version_dir}/classifier")
        manifest = {
            "model_name": self.name,
            "version": version,
            "family": next(
                family
                for family, classifier_cls in CLASSIFIER_TYPES.items()
                if isinstance(self.classifier, classifier_cls)
            ),
            "parts": [
                "classifier",
                *(
                    copy_preprocessing_artifacts(spark, training_table, version_dir)
                    if training_table
                    else []
                ),
            ],
            "feature_names": self.feature_names,
            "inputs": asdict(self.inputs),
        }
        storage.write_json(spark, f"{path}/{MANIFEST_FILE}", manifest)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FraudModel:
        """Load the latest version. Raises if the model is missing, is incomplete or has no feature names."""
        manifest = _read_manifest(spark, path)
        if not manifest.get("feature_names"):
            raise UnusableModelError(
                f"The model at {path} was saved without feature names."
            )
        artifact_paths = {
            artifact: f"{path}/{_VERSIONS_DIR}/{manifest['version']}/{artifact}"
            for artifact in manifest["parts"]
        }
        if missing := [
            artifact
            for artifact, location in artifact_paths.items()
            if not storage.exists(spark, location)
        ]:
            raise UnusableModelError(
                f"The model at {path} is incomplete: it lacks {', '.join(missing)}."
            )
        return cls(
            manifest["model_name"],
            FeatureStats(**manifest["inputs"]),
            CLASSIFIER_TYPES[manifest["family"]].load(
                spark, artifact_paths["classifier"]
            ),
            (
                ForestImputer.load(spark, artifact_paths[IMPUTER])
                if IMPUTER in artifact_paths
                else None
            ),
            (
                Vocabulary.load(spark, artifact_paths[VOCABULARY])
                if VOCABULARY in artifact_paths
                else None
            ),
        )

    def _indicators(self, columns: Collection[str]) -> dict[str, str]:
        return self.vocabulary.indicators(among=columns) if self.vocabulary else {}


@dataclass(frozen=True)
class TableModel:
    """Adapts a row of a model table to the ``FraudModel`` scoring interface."""

    saved: SavedModel

    @property
    def name(self) -> str:
        """The model's name in the model table."""
        return self.saved.name

    def fill(self, records: DataFrame) -> DataFrame:
        """Return ``records`` unchanged, since table models impute missing values during scoring."""
        return records

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``fraud_probability`` and ``fraud_prediction``."""
        return scoring.score(df, self.saved, features.get_available_inputs(df.columns))

    def zeroed_features(self, columns: Collection[str]) -> list[str]:
        """Return the features that default to 0 because they cannot be derived from ``columns``."""
        return scoring.zeroed_features(
            self.saved, features.get_available_inputs(columns)
        )


Model = FraudModel | TableModel


def is_trained_model(spark: SparkSession, path: str) -> bool:
    """Return whether a training job has saved, or started saving, a model at ``path``."""
    return any(
        storage.exists(spark, f"{path}/{name}")
        for name in (MANIFEST_FILE, _VERSIONS_DIR)
    )


def load_model(spark: SparkSession, path: str, model_name: str) -> Model:
    """Load the trained model at ``path``, falling back to ``model_name`` in the model table at that path."""
    if is_trained_model(spark, path):
        return FraudModel.load(spark, path)
    return TableModel(*load_models_by_name(spark, path, [model_name]))


class ReloadingModel:
    """Caches a model for streaming jobs and reloads it whenever training saves a new version."""

    def __init__(self, spark: SparkSession, path: str, model_name: str) -> None:
        self._spark, self._path = spark, path
        self._version = (
            _read_manifest(spark, path).get("version")
            if is_trained_model(spark, path)
            else None
        )
        self._model = load_model(spark, path, model_name)

    def get(self) -> Model:
        """Return the latest fully saved version of the model."""
        if self._version and (version := self._saved_version()) != self._version:
            self._version, self._model = version, FraudModel.load(
                self._spark, self._path
            )
        return self._model

    def _saved_version(self) -> str:
        try:
            return _read_manifest(self._spark, self._path)["version"]
        except UnusableModelError:
            # A concurrent save is replacing the manifest, so keep the current version.
            return self._version


def _read_manifest(spark: SparkSession, path: str) -> dict:
    if not storage.exists(spark, path):
        raise ModelNotFoundError(f"There is no trained model at {path}.")
    try:
        return storage.read_json(spark, f"{path}/{MANIFEST_FILE}")
    except (FileNotFoundError, ValueError) as error:
        raise UnusableModelError(
            f"The model at {path} is incomplete: it has no readable {MANIFEST_FILE}."
        ) from error
