"""Naive single-machine reference implementations of the library's computations."""

from __future__ import annotations

import numpy as np
import pandas as pd

from riskloom.columns import FLAG_COLUMNS, NUMERIC_COLUMNS
from riskloom.queries.shared_sql import HISTORY_CTES, SPLIT_CTES
from tests.support import as_pandas, run_sql

INPUTS = [*NUMERIC_COLUMNS, *FLAG_COLUMNS]


def load_history(data_dir: str) -> pd.DataFrame:
    """Load all payments with corrected categories and NaN for missing values."""
    return as_pandas(run_sql(f"WITH {HISTORY_CTES} FROM history", data_dir))


def load_history_with_splits(data_dir: str) -> pd.DataFrame:
    """Load the labelled rows of ``load_history`` in time order, with their ``split_name``."""
    return as_pandas(
        run_sql(
            f"WITH {HISTORY_CTES}, {SPLIT_CTES} FROM split ORDER BY time_pos", data_dir
        )
    )


def _split_scores_by_class(labels, scores) -> tuple[np.ndarray, np.ndarray]:
    labels = np.asarray(labels, float)
    scores = np.asarray(scores, float)
    return (
        scores[(labels == 1) & np.isfinite(scores)],
        scores[(labels == 0) & np.isfinite(scores)],
    )


def roc_auc(labels, scores) -> float:
    """Return the fraction of positive-negative pairs in which the positive scores higher, counting ties as half."""
    positives, negatives = _split_scores_by_class(labels, scores)
    return (
        (np.sign(positives[:, None] - negatives).mean() + 1) / 2
        if len(positives) and len(negatives)
        else np.nan
    )


def average_precision(labels, scores) -> float:
    """Return the mean precision, using each positive example's score as the threshold."""
    positives, negatives = _split_scores_by_class(labels, scores)
    precisions = [
        (positives >= s).sum() / ((positives >= s).sum() + (negatives >= s).sum())
        for s in positives
    ]
    return np.mean(precisions) if precisions else np.nan


def z_scores(train_df: pd.DataFrame, df: pd.DataFrame) -> np.ndarray:
    """Median-impute and standardise the numeric and flag columns of ``df`` using statistics from ``train_df``."""
    medians = pd.Series(
        {
            name: train_df[name].median() if train_df[name].notna().any() else 0.0
            for name in INPUTS
        }
    )
    imputed_train_df = train_df[INPUTS].astype(float).fillna(medians)
    stddevs = imputed_train_df.std(ddof=0).where(
        imputed_train_df.min() < imputed_train_df.max(), 1.0
    )
    return (
        (df[INPUTS].astype(float).fillna(medians) - imputed_train_df.mean()) / stddevs
    ).to_numpy()


def logistic_probabilities(
    x_train: np.ndarray, labels, x_test: np.ndarray, c: float = 1.0
) -> np.ndarray:
    """Fit a class-balanced, L2-penalised logistic regression by Newton's method and score ``x_test``."""
    labels = np.asarray(labels, int)
    design = np.c_[np.ones(len(x_train)), x_train]
    weights = c * len(labels) / (2 * np.bincount(labels))[labels]
    penalty = np.diag([0.0] + [1.0] * x_train.shape[1])
    beta = np.zeros(design.shape[1])
    for _ in range(200):
        p = (1 + np.tanh(design @ beta / 2)) / 2
        gradient = design.T @ (weights * (p - labels)) + penalty @ beta
        beta -= (
            np.linalg.solve(
                (design.T * (weights * p * (1 - p))) @ design + penalty, gradient
            )
            / 2
        )
    return (1 + np.tanh((beta[0] + x_test @ beta[1:]) / 2)) / 2
