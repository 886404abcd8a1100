"""Exact, reproducible splits, samples, folds and class weights for labelled payments.

Each cutoff is computed from counts and applied as a filter, so no rows are sorted or shuffled.
Randomness comes from a seeded hash of the row id and is independent of the table's physical layout.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame

from riskloom.columns import IS_LABELLED, LABEL, ROW_ID, SEED, TIMESTAMP
from riskloom.functions.sql import literal
from riskloom.operators.frames import aggregate, with_columns
from riskloom.operators.ordering import with_row_number
from riskloom.operators.selection import GroupKey, RowCutoffIndex

# Cumulative row fractions at which the training and validation splits end.
TIME_SPLIT_CUTOFFS = (0.70, 0.85)
HOLDOUT_FRACTION = 0.30
SAMPLE_FRACTION = 0.30
NUM_FOLDS = 3
FRAUD_WEIGHT = 10.0

IS_TRAIN = "split_name = 'train'"
IS_VALIDATION = "split_name = 'validation'"
IS_TEST = "split_name = 'test'"
IS_HELD_OUT = "split_name <> 'train'"

Weighting = Literal["balanced", "fraud", "none"]
ClassCounts = Mapping[int, int]


def _split_name_expr(is_train: str, is_train_or_validation: str) -> str:
    case_expr = f"CASE WHEN {is_train} THEN 'train' WHEN {is_train_or_validation} THEN 'validation' ELSE 'test' END"
    return f"IF({IS_LABELLED}, {case_expr}, NULL)"


def _time_cutoff_predicates(df: DataFrame, fractions: Sequence[float]) -> list[str]:
    index = RowCutoffIndex(df.filter(IS_LABELLED), TIMESTAMP, ROW_ID)
    return index.first(
        [
            {g: math.floor(n * fraction) for g, n in index.sizes.items()}
            for fraction in fractions
        ]
    )


def get_training_rows(df: DataFrame, share: float = TIME_SPLIT_CUTOFFS[0]) -> DataFrame:
    """Return the earliest labelled rows, where ``share`` is the fraction to keep."""
    return df.filter(IS_LABELLED).filter(*_time_cutoff_predicates(df, [share]))


def with_time_split(
    df: DataFrame, cutoffs: tuple[float, float] = TIME_SPLIT_CUTOFFS
) -> DataFrame:
    """Add ``split_name`` by splitting the labelled rows chronologically. Unlabelled rows get null."""
    return with_columns(
        df, {"split_name": _split_name_expr(*_time_cutoff_predicates(df, cutoffs))}
    )


def numbered_time_split(
    df: DataFrame, cutoffs: tuple[float, float] = TIME_SPLIT_CUTOFFS
) -> DataFrame:
    """Return the labelled rows of ``with_time_split`` with the row number ``time_pos``. Requires a sort."""
    numbered_df = with_row_number(
        df.filter(IS_LABELLED), [TIMESTAMP, ROW_ID], "time_pos"
    )
    predicates = [
        f"time_pos <= floor(group_size * {literal(cutoff)})" for cutoff in cutoffs
    ]
    return with_columns(
        numbered_df, {"split_name": _split_name_expr(*predicates)}
    ).drop("group_size")


def _with_random_key(df: DataFrame, salt: str, seed: int) -> DataFrame:
    """Add a pseudorandom sort key. The salt keeps a sample independent of an earlier split."""
    return with_columns(
        df, {"_draw": f"xxhash64({literal(salt)}, {literal(seed)}, {ROW_ID})"}
    )


def _allocate_proportionally(
    total: int, sizes: Mapping[GroupKey, int]
) -> dict[GroupKey, int]:
    """Allocate ``total`` in proportion to ``sizes`` using the largest remainder method."""
    total_size = sum(sizes.values()) or 1
    allocations = {group: total * size // total_size for group, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda group: (-(total * sizes[group] % total_size), group)
    )
    for group in by_remainder[: total - sum(allocations.values())]:
        allocations[group] += 1
    return allocations


def with_stratified_split(
    df: DataFrame, held_out_share: float = HOLDOUT_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a random ``split_name`` stratified by label, dividing the holdout evenly into validation and test."""
    keyed_df = _with_random_key(df, "split", seed)
    index = RowCutoffIndex(keyed_df.filter(IS_LABELLED), "_draw", ROW_ID, [LABEL])
    n_holdout = math.ceil(sum(index.sizes.values()) * held_out_share)
    holdout_counts = _allocate_proportionally(n_holdout, index.sizes)
    test_counts = _allocate_proportionally((n_holdout + 1) // 2, holdout_counts)
    cutoffs = [
        {group: n - excluded[group] for group, n in index.sizes.items()}
        for excluded in (holdout_counts, test_counts)
    ]
    return with_columns(
        keyed_df, {"split_name": _split_name_expr(*index.first(cutoffs))}
    ).drop("_draw")


def with_split(df: DataFrame) -> DataFrame:
    """Split by time, falling back to a stratified random split if there is no timestamp column."""
    return with_time_split(df) if TIMESTAMP in df.columns else with_stratified_split(df)


def with_exact_sample(
    df: DataFrame, share: float = SAMPLE_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``in_sample``, true for exactly ``share`` of the rows, rounded half to even."""
    keyed_df = _with_random_key(df, "sample", seed)
    index = RowCutoffIndex(keyed_df, "_draw", ROW_ID)
    (sample_predicate,) = index.first(
        [{group: round(n * share) for group, n in index.sizes.items()}]
    )
    return with_columns(keyed_df, {"in_sample": sample_predicate}).drop("_draw")


def with_folds(train_df: DataFrame, n_folds: int = NUM_FOLDS) -> DataFrame:
    """Add ``fold_no`` for stratified k-fold: contiguous, equal-sized blocks per class, in time order."""
    index = RowCutoffIndex(
        train_df,
        TIMESTAMP if TIMESTAMP in train_df.columns else ROW_ID,
        ROW_ID,
        [LABEL],
    )
    cutoffs = [
        {group: (fold * n + n_folds - 1) // n_folds for group, n in index.sizes.items()}
        for fold in range(1, n_folds)
    ]
    past_cutoff_exprs = [
        f"int(NOT ({predicate}))" for predicate in index.first(cutoffs)
    ]
    return with_columns(train_df, {"fold_no": " + ".join(["0", *past_cutoff_exprs])})


def numbered_folds(train_df: DataFrame, n_folds: int = NUM_FOLDS) -> DataFrame:
    """Assign the same folds as ``with_folds`` and add the 0-based ``class_pos``. Requires a sort."""
    numbered_df = with_row_number(
        train_df, [TIMESTAMP, ROW_ID], "class_pos", by=[LABEL]
    )
    fold_no = f"int((class_pos - 1) * {n_folds} div group_size)"
    return with_columns(
        numbered_df, {"class_pos": "class_pos - 1", "fold_no": fold_no}
    ).drop("group_size")


def class_counts(df: DataFrame) -> ClassCounts:
    """Return the row count of each class present in the data."""
    return dict(
        aggregate(df.filter(IS_LABELLED), [LABEL], {"n_rows": "count(*)"}).collect()
    )


def class_weights(weighting: Weighting, counts: ClassCounts) -> dict[int, float]:
    """Return per-class weights: balanced by inverse frequency, ``FRAUD_WEIGHT`` for fraud, or uniform."""
    total = sum(counts.values())
    return {
        "balanced": {label: total / (2 * counts.get(label, 1)) for label in (0, 1)},
        "fraud": {0: 1.0, 1: FRAUD_WEIGHT},
        "none": {0: 1.0, 1: 1.0},
    }[weighting]


def row_weight(weights: Mapping[int, float]) -> str:
    """Return a SQL expression for a labelled row's weight."""
    return f"IF({LABEL} = 1, {literal(weights[1])}, {literal(weights[0])})"
