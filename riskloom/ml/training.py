"""Classifier training, model comparison and hyperparameter tuning on a shared preprocessed training set."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from riskloom.columns import LABEL, ROW_ID, TIMESTAMP
from riskloom.functions.sql import literal
from riskloom.ml.classifiers import Classifier
from riskloom.ml.fitting import TrainingSplit, fit_all
from riskloom.ml.inputs import FeatureStats
from riskloom.ml.learners import Learner
from riskloom.ml.matrix import repartition_deterministically
from riskloom.ml.model import FraudModel
from riskloom.operators import splits
from riskloom.operators.frames import (
    aggregate,
    create_local_df,
    select,
    union_all,
    with_columns,
)
from riskloom.operators.metrics import PROBABILITY, evaluate, rank_models
from riskloom.operators.trees import log_loss_by_round
from riskloom.workspace import materialize


@dataclass(frozen=True)
class TrainingSet:
    """Preprocessed training rows with their feature statistics and class counts.

    Samples and folds are filters on ``rows``, so all fits share the same preprocessing.
    """

    rows: DataFrame
    inputs: FeatureStats
    counts: splits.ClassCounts

    @classmethod
    def prepare(
        cls,
        train_df: DataFrame,
        numeric: Sequence[str],
        categorical: Sequence[str] = (),
        drop_first: Collection[str] = (),
    ) -> TrainingSet:
        """Fit feature statistics and preprocess ``train_df``, which is scanned several times.

        Columns in ``drop_first`` have their first level dropped from the one-hot encoding.
        """
        feature_stats, class_counts = FeatureStats.fit(
            train_df, numeric, categorical, drop_first
        )
        passthrough_cols = [
            name for name in (ROW_ID, TIMESTAMP, LABEL) if name in train_df.columns
        ]
        repartitioned_df = repartition_deterministically(
            select(train_df, [*passthrough_cols, *numeric, *categorical]),
            sum(class_counts.values()),
        )
        return cls(
            select(
                feature_stats.prepare(repartitioned_df),
                [*passthrough_cols, *feature_stats.columns],
            ),
            feature_stats,
            class_counts,
        )

    @property
    def has_both_classes(self) -> bool:
        """Whether the rows include both fraud and non-fraud examples."""
        return len(self.counts) == 2

    def stored(self) -> TrainingSet:
        """Return a copy with materialized rows, which avoids recomputation across multiple fits."""
        return replace(self, rows=materialize(self.rows))

    def fit(self, learner: Learner, name: str = "model") -> FraudModel:
        """Fit ``learner`` on the full training set."""
        if not self.has_both_classes:
            raise ValueError(
                "The training rows must hold both fraud and other payments."
            )
        full_split = TrainingSplit(self.counts, is_whole=True)
        (classifier,) = fit_all(
            self.rows, self.inputs, [learner], [full_split], lambda fitted, *_: fitted
        )
        return FraudModel(name, self.inputs, classifier)

    def learning_curve(self, model: FraudModel) -> DataFrame:
        """Return a boosted model's mean training log loss after each boosting round."""
        losses = log_loss_by_round(
            self.rows,
            model.classifier.trees,
            model.classifier.intercept,
            self.inputs.array,
        )
        return select(losses, [], tree_no="int(round_no)", log_loss="log_loss")


class ComparisonResult(NamedTuple):
    """Predicted probabilities per model and validation row, and a leaderboard with one row per model."""

    scores: DataFrame
    leaderboard: DataFrame


def compare_models(
    training_set: TrainingSet, validation_df: DataFrame, learners: Mapping[str, Learner]
) -> ComparisonResult:
    """Fit all learners on the same training sample and rank them by validation average precision.

    If the sample is missing a class, every model predicts the sample's fraud rate.
    """
    feature_stats = training_set.inputs
    model_names = list(learners)
    sample_df = splits.with_exact_sample(training_set.rows).filter("in_sample")
    class_counts = splits.class_counts(sample_df)
    sample_df = materialize(
        repartition_deterministically(sample_df, sum(class_counts.values()))
    )
    holdout_df = materialize(
        select(
            feature_stats.prepare(validation_df),
            [ROW_ID, LABEL, *feature_stats.columns],
        )
    )

    def score_holdout(
        classifier: Classifier, model_idx: int, split: TrainingSplit
    ) -> DataFrame:
        scored_df = classifier.with_probability(holdout_df, feature_stats)
        return materialize(
            select(
                scored_df,
                [ROW_ID, LABEL, PROBABILITY],
                model_name=literal(model_names[model_idx]),
            )
        )

    if len(class_counts) == 2:
        scores = union_all(
            fit_all(
                sample_df,
                feature_stats,
                list(learners.values()),
                [TrainingSplit(class_counts)],
                score_holdout,
            )
        )
    else:
        constant_prediction = {PROBABILITY: literal(float(1 in class_counts))}
        scores = union_all(
            select(
                holdout_df,
                [ROW_ID, LABEL],
                **constant_prediction,
                model_name=literal(name),
            )
            for name in model_names
        )
    return ComparisonResult(
        scores, materialize(rank_models(evaluate(scores, by=["model_name"])))
    )


class TuningResult(NamedTuple):
    """The best hyperparameters, and the trial results with one row per ``setting_no`` and ``fold_no``."""

    best: Learner
    trials: DataFrame


def tune_hyperparameters(
    training_set: TrainingSet,
    settings: Sequence[Learner],
    n_folds: int = splits.NUM_FOLDS,
) -> TuningResult:
    """Select the setting with the highest mean cross-validated average precision, taking the first on ties.

    Class weights are recomputed for every fit, which ``CrossValidator`` does not support. A trial's
    ``pr_auc`` is null if its validation fold has no fraud or its training folds are missing a class.
    """
    spark = training_set.rows.sparkSession
    folds_df = splits.with_folds(training_set.rows, n_folds)
    fold_counts = aggregate(
        folds_df, ["fold_no", LABEL], {"n_rows": "count(*)"}
    ).collect()
    cv_splits = [
        TrainingSplit(
            {
                c: sum(
                    n
                    for fold, label, n in fold_counts
                    if fold != fold_no and label == c
                )
                for c in (0, 1)
            },
            fold_no,
        )
        for fold_no in range(n_folds)
    ]

    def score_fold(
        classifier: Classifier, setting_no: int, split: TrainingSplit
    ) -> DataFrame:
        scored_df = classifier.with_probability(
            folds_df.filter(f"fold_no = {split.held_out}"), training_set.inputs
        )
        # Materialize the scores so the model can be released before the next one is fitted.
        return materialize(
            select(
                scored_df, ["fold_no", LABEL, PROBABILITY], setting_no=str(setting_no)
            )
        )

    empty_scores = create_local_df(
        spark, [], f"fold_no int, {LABEL} int, {PROBABILITY} double, setting_no int"
    )
    trainable_splits = [split for split in cv_splits if all(split.counts.values())]
    scores = union_all(
        [
            empty_scores,
            *fit_all(
                folds_df, training_set.inputs, settings, trainable_splits, score_fold
            ),
        ]
    )

    join_keys = ["setting_no", "fold_no"]
    trial_ids = [
        (setting_no, fold_no)
        for setting_no in range(len(settings))
        for fold_no in range(n_folds)
    ]
    metrics_df = create_local_df(spark, trial_ids, "setting_no int, fold_no int").join(
        evaluate(scores, by=join_keys), join_keys, "left"
    )
    averaged_df = select(
        metrics_df,
        [*join_keys, "pr_auc"],
        mean_pr_auc="avg(pr_auc) OVER (PARTITION BY setting_no)",
    )
    is_chosen = "rank() OVER (ORDER BY mean_pr_auc DESC NULLS LAST, setting_no) = 1"
    trials = materialize(with_columns(averaged_df, {"is_chosen": is_chosen}))
    return TuningResult(settings[trials.filter("is_chosen").first().setting_no], trials)
