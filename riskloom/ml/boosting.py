"""Gradient-boosted trees with log loss, trained with one pass over the data per round.

Growing a tree level-wise takes one pass per level, which is what MLlib's booster does. Here tree
growth is pipelined, with as many trees in progress as there are levels. Each pass aggregates gradient
histograms for the next level of every in-progress tree, over all rows and features, and so completes
one tree. That tree's leaf values are Newton steps on the current gradients; only its upper splits were
chosen a few rounds earlier. Any number of models, such as the candidates of a hyperparameter search,
share the same passes.

Only histograms, whose size is independent of the row count, leave the executors.
"""

from __future__ import annotations

import gc
import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from riskloom.columns import LABEL
from riskloom.ml.histograms import slope_sums, total
from riskloom.ml.inputs import FeatureStats
from riskloom.ml.learners import BoostingParams
from riskloom.operators.frames import select
from riskloom.operators.splits import ClassCounts, class_weights
from riskloom.operators.trees import TreeEnsemble, as_matrix
from riskloom.workspace import get_checkpoint_dir

BINS = 32
# Checkpoint interval for the rows' running scores. In between, tasks re-evaluate the newer trees.
PASSES_PER_CHECKPOINT = 20
# With at least this many scores per task, caching at this interval is cheaper than re-evaluating the trees.
MIN_CACHED_SCORES, PASSES_PER_CACHE = 100_000, 4
# Gradients are quantized to multiples of this, so their sums are exact regardless of task completion order.
_GRAIN = 2.0**-20
# Task startup costs more than a pass over a few rows, so use one task per core while rows per core are in this range.
MIN_TASK_ROWS, MAX_TASK_ROWS = 25_000, 4_000_000
# Partitions with fewer rows than this are merged into one block.
_BLOCK_ROWS = 100_000
# With more tasks than this, histograms are pre-aggregated on the executors with treeReduce.
_DIRECT_TASKS = 16
# Threshold for gc.freeze(). A task allocates far fewer objects than this, and a worker's imports far more.
MAX_SEARCHED_OBJECTS = 10_000

# Bin codes and labels for a block of rows, plus each model's most recently persisted log-odds for them.
_Block = tuple[np.ndarray, np.ndarray, np.ndarray]


def fit_boosted_trees(
    rows: DataFrame,
    inputs: FeatureStats,
    counts: ClassCounts,
    learners: Iterable[BoostingParams],
    concurrent_fits: int = 1,
) -> list[tuple[float, TreeEnsemble]]:
    """Fit each learner on rows preprocessed by ``inputs`` and return its initial log-odds and trees.

    ``concurrent_fits`` is the number of calls sharing the cluster's cores. It does not affect the results.
    """
    get_checkpoint_dir(rows.sparkSession)
    packed = select(rows, [], row=f"{inputs.array} || array(double({LABEL}))")
    width = len(inputs.columns) + 1
    # Training makes hundreds of short passes over cached matrices; an RDD avoids query planning on each one.
    tables = packed.mapInArrow(_pack_batches, "table binary").rdd.map(
        lambda row: np.frombuffer(row[0]).reshape(-1, width)
    )
    # Rows are randomly partitioned, so every partition has nearly the same quantiles.
    quantiles = tables.map(partial(_quantiles, len(inputs.numeric))).treeReduce(
        np.maximum
    )
    grid = _BinIndex.of([np.unique(edges) for edges in quantiles], inputs.level_counts)

    models = [_BoosterState(learner, counts, grid) for learner in learners]
    cores = math.ceil(
        rows.sparkSession.sparkContext.defaultParallelism / concurrent_fits
    )
    n_rows = sum(counts.values())
    tasks = _task_count(n_rows, cores)
    persist_interval = (
        PASSES_PER_CACHE
        if n_rows * len(models) >= tasks * MIN_CACHED_SCORES
        else PASSES_PER_CHECKPOINT
    )
    repartitioned = tables.mapPartitionsWithIndex(
        partial(_pieces, grid, tasks, tables.getNumPartitions())
    ).partitionBy(tasks)
    blocks = _checkpoint_blocks(
        repartitioned.values().mapPartitions(
            partial(_init_blocks, [model.intercept for model in models])
        )
    )
    stale_rdds: list[RDD] = []
    try:
        for pass_no in count(1):
            if not (
                active_models := {
                    idx: model
                    for idx, model in enumerate(models)
                    if not model.is_complete
                }
            ):
                return [(model.intercept, model.trees()) for model in models]
            requests = {idx: model.next_order() for idx, model in active_models.items()}
            block_histograms = blocks.map(
                partial(_compute_histograms, grid.starts, requests)
            )
            histograms = (
                block_histograms.reduce(_merge_histograms)
                if tasks <= _DIRECT_TASKS
                else block_histograms.treeReduce(_merge_histograms)
            )
            for model, model_histograms in zip(active_models.values(), histograms):
                model.grow(model_histograms)
            if stale_rdds:
                stale_rdds.pop().unpersist()
            if pass_no % persist_interval == 0:
                # The next pass materializes the new scores from the previous ones, so unpersist those only afterwards.
                stale_rdds.append(blocks)
                blocks = blocks.map(
                    partial(_update_log_odds, [model.settle() for model in models])
                )
                blocks.persist(StorageLevel.MEMORY_AND_DISK)
                if pass_no % PASSES_PER_CHECKPOINT == 0:
                    blocks.checkpoint()
    finally:
        for cached_rdd in (*stale_rdds, blocks):
            cached_rdd.unpersist()


def _task_count(n_rows: int, cores: int) -> int:
    waves = math.ceil(n_rows / (cores * MAX_TASK_ROWS))
    return max(2, min(waves * cores, n_rows // MIN_TASK_ROWS))


def _checkpoint_blocks(blocks: RDD) -> RDD:
    blocks.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
    blocks.count()
    return blocks


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if matrices := [as_matrix(batch["row"]) for batch in batches]:
        yield pa.record_batch({"table": [np.concatenate(matrices).tobytes()]})


def _quantiles(n_numeric: int, table: np.ndarray) -> np.ndarray:
    return np.sort(table[:, :n_numeric], axis=0)[
        np.arange(1, BINS) * len(table) // BINS
    ].T


class _BinIndex(NamedTuple):
    """Assigns consecutive global bin indices to all numeric bins and categorical levels of all features.

    A split at bin ``i`` sends bins ``first[i]`` through ``i`` left: all bins up to ``i`` for a numeric feature,
    or a single level for a categorical one. In feature values, that is the range ``low[i]`` to ``high[i]``.
    """

    starts: np.ndarray
    feature: np.ndarray
    first: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, edges: Sequence[np.ndarray], level_counts: Sequence[int]) -> _BinIndex:
        # An extra edge just below the first one separates rare low values from a dominant value.
        numeric_bounds = [
            np.concatenate(
                [np.nextafter(feature_edges[:1], -np.inf), feature_edges, [np.inf]]
            )
            for feature_edges in edges
        ]
        upper_bounds = [
            *numeric_bounds,
            *(np.arange(n_levels + 1.0) for n_levels in level_counts),
        ]
        starts = np.cumsum([0, *map(len, upper_bounds)])
        high = np.concatenate(upper_bounds)
        feature = np.arange(len(upper_bounds)).repeat(np.diff(starts))
        is_categorical = feature >= len(edges)
        first = np.where(is_categorical, np.arange(len(high)), starts[feature])
        return cls(
            starts, feature, first, np.where(is_categorical, high, -np.inf), high
        )

    @property
    def size(self) -> int:
        return len(self.high)

    @property
    def code_type(self) -> np.dtype:
        return np.min_scalar_type(np.diff(self.starts).max())

    def codes(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's bin code per feature: its bin index relative to the feature's first bin."""
        spans = zip(self.starts, self.starts[1:], rows.T)
        codes = [
            self.high[start : end - 1].searchsorted(values)
            for start, end, values in spans
        ]
        return np.array(codes, self.code_type)

    def testing_codes(self, parts: Sequence[TreeEnsemble]) -> TreeEnsemble | None:
        """Merge trees into one ensemble, converting their thresholds from global bin indices to bin codes."""
        if not parts:
            return None
        trees = TreeEnsemble.joined(parts)
        low, high = (
            (bin_indices - self.starts[trees.feature]).astype(self.code_type)
            for bin_indices in (trees.low, trees.high)
        )
        return trees._replace(low=low, high=high)


def _pieces(
    grid: _BinIndex,
    tasks: int,
    partitions: int,
    partition: int,
    tables: Iterable[np.ndarray],
) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
    """Yield a partition's bin codes and labels keyed by task, so each task gets an equal share of the partitions."""
    for table in tables:
        codes = grid.codes(table)
        labels = table[:, -1].astype(np.int8)
        task_ids = (
            partition * tasks + np.arange(len(table)) * tasks // len(table)
        ) // partitions
        for task_id in np.unique(task_ids).tolist():
            yield task_id, (
                codes.compress(task_ids == task_id, axis=1),
                labels[task_ids == task_id],
            )


def _init_blocks(
    intercepts: Sequence[float], pieces: Iterator[tuple[np.ndarray, np.ndarray]]
) -> Iterator[_Block]:
    for codes, labels in pieces:
        while len(labels) < _BLOCK_ROWS and (next_piece := next(pieces, None)):
            codes = np.hstack([codes, next_piece[0]])
            labels = np.hstack([labels, next_piece[1]])
        yield codes, labels, np.tile(np.array(intercepts)[:, None], len(labels))


class _HistogramRequest(NamedTuple):
    """The inputs needed to compute one model's histograms in a pass.

    ``complete`` holds the finished trees not yet included in the persisted scores. ``under_way`` holds the
    in-progress trees, and ``widths`` the frontier size of each: how many of its last nodes can still split.
    """

    complete: TreeEnsemble | None
    under_way: TreeEnsemble
    widths: Sequence[int]
    weights: np.ndarray


def _freeze_imports() -> None:
    """Exclude a worker's imported libraries from the garbage collection that runs after each of its many short tasks."""
    if len(gc.get_objects()) > MAX_SEARCHED_OBJECTS:
        gc.collect()
        gc.freeze()


def _compute_histograms(
    starts: np.ndarray, orders: dict[int, _HistogramRequest], block: _Block
) -> list[list[np.ndarray]]:
    """For each model and in-progress tree, sum gradients and Hessians by node, then by frontier node and bin."""
    _freeze_imports()
    (codes, labels, log_odds), results = block, []
    # Pack the gradient and Hessian into one complex number to sum both in a single scan.
    grad_hess = np.empty(len(labels), complex)
    for model_idx, request in orders.items():
        probability = 0.5 + 0.5 * np.tanh(
            (log_odds[model_idx] + total(request.complete, codes)) / 2
        )
        scaled_weights = (request.weights / _GRAIN).take(labels)
        grad_hess.real = np.rint((probability - labels) * scaled_weights) * _GRAIN
        grad_hess.imag = (
            np.rint(probability * (1 - probability) * scaled_weights) * _GRAIN
        )
        results.append(
            slope_sums(request.under_way, request.widths, starts, codes, grad_hess)
        )
    return results


def _merge_histograms(
    left: list[list[np.ndarray]], right: list[list[np.ndarray]]
) -> list[list[np.ndarray]]:
    return [list(map(np.add, *pair)) for pair in zip(left, right)]


def _update_log_odds(news: Iterable[TreeEnsemble | None], block: _Block) -> _Block:
    codes, labels, log_odds = block
    return (
        codes,
        labels,
        np.stack(
            [
                model_log_odds + total(trees, codes)
                for model_log_odds, trees in zip(log_odds, news)
            ]
        ),
    )


class _BoosterState:
    """One learner's completed and in-progress trees. During training, thresholds are bin indices, not feature values."""

    def __init__(
        self, learner: BoostingParams, counts: ClassCounts, grid: _BinIndex
    ) -> None:
        weights = class_weights(learner.weighting, counts)
        self._learner = learner
        self._grid = grid
        self._weights = np.array([weights[0], weights[1]])
        self.intercept = math.log(weights[1] * counts[1] / (weights[0] * counts[0]))
        self._complete: list[TreeEnsemble] = []
        self._under_way: list[tuple[TreeEnsemble, int]] = []
        self._settled = 0

    @property
    def is_complete(self) -> bool:
        return len(self._complete) == self._learner.rounds

    def next_order(self) -> _HistogramRequest:
        """Start a new tree if any rounds remain, and return the histogram request for the next pass."""
        if len(self._complete) + len(self._under_way) < self._learner.rounds:
            self._under_way.append((_make_leaf_nodes(1), 1))
        new_trees, (active_trees, widths) = self._complete[self._settled :], zip(
            *self._under_way
        )
        return _HistogramRequest(
            self._grid.testing_codes(new_trees),
            self._grid.testing_codes(active_trees),
            widths,
            self._weights,
        )

    def grow(self, histograms: list[np.ndarray]) -> None:
        """Grow every in-progress tree by one level."""
        unpacked = [
            np.stack([histogram.real, histogram.imag]) for histogram in histograms
        ]
        self._under_way = [
            self._deepened(*tree_state, *tree_stats)
            for tree_state, *tree_stats in zip(
                self._under_way, unpacked[::2], unpacked[1::2]
            )
        ]
        if self._under_way[0][0].depth == self._learner.depth:
            self._complete.append(self._under_way.pop(0)[0])

    def settle(self) -> TreeEnsemble | None:
        """Return the completed trees not yet included in the persisted scores, and mark them as included."""
        new_trees, self._settled = self._complete[self._settled :], len(self._complete)
        return self._grid.testing_codes(new_trees)

    def trees(self) -> TreeEnsemble:
        """Return the completed trees with their thresholds converted to feature values."""
        trees = TreeEnsemble.joined(self._complete)
        return trees._replace(
            low=self._grid.low[trees.high], high=self._grid.high[trees.high]
        )

    def _deepened(
        self,
        tree: TreeEnsemble,
        width: int,
        node_sums: np.ndarray,
        histogram: np.ndarray,
    ) -> tuple[TreeEnsemble, int]:
        """Split the last ``width`` nodes where that reduces the loss. Return the new tree and the number of nodes added."""
        grid = self._grid
        learner = self._learner
        n_nodes = len(tree.value)
        cumulative = np.zeros((2, width, grid.size + 1))
        np.cumsum(
            histogram.reshape(2, width, grid.size), axis=2, out=cumulative[:, :, 1:]
        )
        parent_sums = node_sums[:, n_nodes - width :, None]
        left = cumulative[:, :, 1:] - cumulative[:, :, grid.first]
        right = parent_sums - left

        def leaf_score(sums: np.ndarray) -> np.ndarray:
            return sums[0] ** 2 / (sums[1] + learner.l2)

        gains = (leaf_score(left) + leaf_score(right) - leaf_score(parent_sums)) * (
            np.minimum(left[1], right[1]) >= learner.min_leaf_weight
        )
        (split_nodes,) = (gains.max(axis=1) > _GRAIN).nonzero()
        best_bins = gains[split_nodes].argmax(axis=1)
        parents = n_nodes - width + split_nodes
        child_sums = np.stack(
            [left[:, split_nodes, best_bins], right[:, split_nodes, best_bins]], axis=2
        ).reshape(2, 2 * len(best_bins))

        new_tree = TreeEnsemble.joined([tree, _make_leaf_nodes(2 * len(best_bins))])
        new_tree.feature[parents], new_tree.low[parents], new_tree.high[parents] = (
            grid.feature[best_bins],
            grid.first[best_bins],
            best_bins,
        )
        new_tree.children[parents] = n_nodes + np.arange(2 * len(best_bins)).reshape(
            -1, 2
        )
        gradient, hessian = np.hstack([node_sums, child_sums])
        newton_steps = -learner.rate * gradient / (hessian + learner.l2)
        return new_tree._replace(
            roots=tree.roots, value=newton_steps, depth=tree.depth + 1
        ), 2 * len(best_bins)


def _make_leaf_nodes(n_leaves: int) -> TreeEnsemble:
    zeros = np.zeros(n_leaves, np.int32)
    children = np.arange(n_leaves).repeat(2).reshape(-1, 2)
    return TreeEnsemble(
        np.zeros(1, np.int64),
        zeros.astype(np.int64),
        zeros,
        zeros,
        children,
        np.zeros(n_leaves),
        0,
    )
