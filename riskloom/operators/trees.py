"""Tree ensembles stored as node arrays, with vectorized traversal over batches of rows.

The query plan is independent of the number of nodes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.columns import LABEL
from riskloom.operators.frames import aggregate, create_local_df, select

# Traversal batch size (rows x trees), chosen to keep the working arrays in the CPU cache.
_TRAVERSAL_BATCH_CELLS = 1 << 14


class TreeEnsemble(NamedTuple):
    """Node ``i`` routes a row to ``children[i, 0]`` if ``low[i] <= row[feature[i]] <= high[i]``, else to ``[i, 1]``.

    A leaf has a ``value``, and both of its children point to itself. ``depth`` bounds the path length.
    """

    roots: np.ndarray
    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    children: np.ndarray
    value: np.ndarray
    depth: int

    @classmethod
    def joined(cls, ensembles: Sequence[TreeEnsemble]) -> TreeEnsemble:
        """Concatenate several ensembles into one."""
        offsets = np.cumsum([0, *(len(ensemble.value) for ensemble in ensembles)])
        reindexed = [
            e._replace(roots=e.roots + offset, children=e.children + offset)
            for e, offset in zip(ensembles, offsets)
        ]
        *arrays, depths = zip(*reindexed)
        return cls(*map(np.concatenate, arrays), max(depths))

    def first(self, n_trees: int) -> TreeEnsemble:
        """Return an ensemble of the first ``n_trees`` trees."""
        return self._replace(roots=self.roots[:n_trees])

    def walk(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the leaf index for each row and tree, in consecutive batches of rows."""
        batch_size = max(1, _TRAVERSAL_BATCH_CELLS // max(1, len(self.roots)))
        children = self.children.ravel()
        for start in range(0, max(1, len(rows)), batch_size):
            batch = rows[start : start + batch_size]
            flat_batch = batch.ravel()
            row_offsets = np.arange(len(batch))[:, None] * rows.shape[1]
            nodes = np.tile(self.roots, (len(batch), 1))
            for _ in range(self.depth):
                values = flat_batch.take(row_offsets + self.feature.take(nodes))
                nodes = children.take(
                    2 * nodes
                    + (
                        (values < self.low.take(nodes))
                        | (values > self.high.take(nodes))
                    )
                )
            yield nodes

    def total(self, rows: np.ndarray) -> np.ndarray:
        """Sum each row's leaf values across all trees."""
        return np.concatenate(
            [self.value[leaves].sum(axis=1) for leaves in self.walk(rows)]
        )

    def shapley_values(self, rows: np.ndarray, baseline: np.ndarray) -> np.ndarray:
        """Compute each feature's exact contribution to ``total(row) - total(baseline)``.

        A coalition reaches a leaf if it includes every feature where only the row satisfies the path
        conditions, and none where only the baseline does. This game has a closed-form solution, so the
        cost is linear in the number of leaves.
        """
        counts = range(self.depth + 1)
        weights = np.array(
            [
                [1 / (a * math.comb(a + b, a)) if a else 0.0 for b in counts]
                for a in counts
            ]
        )
        contributions = np.zeros(rows.shape)
        values = np.vstack([baseline, rows]).T
        stack = [(root, {}) for root in self.roots]
        while stack:
            node, path_masks = stack.pop()
            left, right = self.children[node]
            if left != node:
                feature = self.feature[node]
                left_mask = (values[feature] >= self.low[node]) & (
                    values[feature] <= self.high[node]
                )
                for child, child_mask in ((left, left_mask), (right, ~left_mask)):
                    stack.append(
                        (
                            child,
                            path_masks
                            | {feature: path_masks.get(feature, True) & child_mask},
                        )
                    )
            elif path_masks:
                baseline_matches, row_matches = np.split(
                    np.array(list(path_masks.values())), [1], axis=1
                )
                required = row_matches > baseline_matches
                excluded = row_matches < baseline_matches
                n_required = required.sum(axis=0)
                n_excluded = excluded.sum(axis=0)
                payoff = self.value[node] * (row_matches | baseline_matches).all(axis=0)
                coefficients = (
                    required * weights[n_required, n_excluded]
                    - excluded * weights[n_excluded, n_required]
                )
                contributions[:, list(path_masks)] += (payoff * coefficients).T
        return contributions


def as_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a matrix with one row per array."""
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def sum_leaf_values(ensemble: TreeEnsemble, features_expr: str) -> Column:
    """Apply ``TreeEnsemble.total`` to a SQL array of doubles."""
    return F.arrow_udf(
        lambda rows: pa.array(ensemble.total(as_matrix(rows))), "double"
    )(F.expr(features_expr))


def log_loss_by_round(
    df: DataFrame, ensemble: TreeEnsemble, intercept: float, features_expr: str
) -> DataFrame:
    """Return ``(round_no, n_rows, log_loss)`` on labelled rows after each boosting round."""

    def sum_partition_losses(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        losses, n_rows = np.zeros(len(ensemble.roots)), 0
        for batch in batches:
            rows = as_matrix(batch["inputs"])
            is_fraud = batch["label"].to_numpy() == 1
            for sign, class_rows in ((-1, rows[is_fraud]), (1, rows[~is_fraud])):
                for leaves in ensemble.walk(class_rows):
                    losses += np.logaddexp(
                        0, sign * (intercept + ensemble.value[leaves].cumsum(axis=1))
                    ).sum(axis=0)
            n_rows += len(rows)
        yield pa.record_batch(
            {
                "round_no": np.arange(len(losses)),
                "n": np.full(len(losses), n_rows),
                "loss": losses,
            }
        )

    schema = "round_no bigint, n bigint, loss double"
    partial_sums_df = select(
        df, [], inputs=features_expr, label=f"int({LABEL})"
    ).mapInArrow(sum_partition_losses, schema)
    all_rounds_df = create_local_df(
        df.sparkSession,
        [(round_no, 0, 0.0) for round_no in range(len(ensemble.roots))],
        schema,
    )
    metric_exprs = {"n_rows": "sum(n)", "log_loss": "try_divide(sum(loss), sum(n))"}
    return aggregate(partial_sums_df.union(all_rounds_df), ["round_no"], metric_exprs)
