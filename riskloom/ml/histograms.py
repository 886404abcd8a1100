"""Per-block NumPy routines for gradient boosting: leaf assignment and gradient histograms.

A block's ``codes`` array has shape (n_features, n_rows) and holds each row's bin index or category code.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from riskloom.operators.trees import TreeEnsemble

# Fixed overhead of the array operations for one split, measured in per-row tree traversal steps.
_STEPS_PER_SPLIT = 400
# Cost of one scatter-add, measured in multiply-add terms of a matrix product.
_TERMS_PER_ADDITION = 30


def predict_leaf_indices(
    trees: TreeEnsemble, codes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each row's leaf index, relative to the root, for every tree.

    A split matches either all codes up to a threshold or a single code. For large blocks, evaluating
    every split on all rows is faster than traversing the tree for each row.
    """
    n_rows = codes.shape[1]
    if (
        n_rows * trees.depth * len(trees.roots)
        <= _STEPS_PER_SPLIT * len(trees.value) // 2
    ):
        yield from (np.concatenate(list(trees.walk(codes.T))) - trees.roots).T
        return
    nodes = list(
        zip(
            *(
                field.tolist()
                for field in (trees.feature, trees.low, trees.high, trees.children)
            )
        )
    )
    for root, tree_size in zip(trees.roots.tolist(), _tree_sizes(trees)):
        yield np.broadcast_to(
            _subtree_leaf_indices(
                nodes, codes, root, root, np.min_scalar_type(tree_size).type
            ),
            n_rows,
        )


def _subtree_leaf_indices(
    nodes: Sequence[tuple], codes: np.ndarray, node: int, root: int, dtype: type
) -> np.ndarray:
    feature, low, high, (left, right) = nodes[node]
    if left == node:
        return dtype(node - root)
    left_leaves = _subtree_leaf_indices(nodes, codes, left, root, dtype)
    right_leaves = _subtree_leaf_indices(nodes, codes, right, root, dtype)
    goes_left = codes[feature] == high if low else codes[feature] <= high
    # Branchless equivalent of ``np.where``.
    leaves = goes_left.view(np.uint8).astype(dtype, copy=False)
    left_leaves ^= right_leaves
    leaves *= left_leaves
    leaves ^= right_leaves
    return leaves


def total(trees: TreeEnsemble | None, codes: np.ndarray) -> np.ndarray:
    """Return each row's leaf values summed over all trees."""
    sums = np.zeros(codes.shape[1])
    if trees:
        for leaves, root in zip(predict_leaf_indices(trees, codes), trees.roots):
            sums += trees.value[root:].take(leaves)
    return sums


def slope_sums(
    trees: TreeEnsemble,
    widths: Sequence[int],
    starts: np.ndarray,
    codes: np.ndarray,
    slopes: np.ndarray,
) -> list[np.ndarray]:
    """Aggregate the loss derivatives in ``slopes``, which are packed as complex numbers.

    Returns two arrays per tree: the sums per node, and the histograms of its last ``width`` nodes.
    ``starts`` gives the offset of each feature's first histogram bin.
    """
    tree_shapes = zip(_tree_sizes(trees), widths)
    sums = []
    for group_ids, group_leaves in _group_rows_by_leaves(
        trees, codes, _TERMS_PER_ADDITION * codes.size // starts[-1]
    ):
        histograms = np.zeros((group_leaves.shape[1], starts[-1]), complex)
        row_offsets = group_ids * starts[-1]
        for start, feature_codes in zip(starts, codes):
            np.add.at(histograms.ravel()[start:], row_offsets + feature_codes, slopes)
        group_sums = histograms[:, : starts[1]].sum(axis=1)
        for leaves, (tree_size, width) in zip(group_leaves, tree_shapes):
            membership = (
                leaves == np.arange(tree_size - width, tree_size)[:, None]
            ).astype(float)
            node_sums = np.bincount(
                leaves, group_sums.real, tree_size
            ) + 1j * np.bincount(leaves, group_sums.imag, tree_size)
            sums += [node_sums, (membership @ histograms.view(float)).view(complex)]
    return sums


def _tree_sizes(trees: TreeEnsemble) -> list[int]:
    return np.diff(trees.roots, append=len(trees.value)).tolist()


def _group_rows_by_leaves(
    trees: TreeEnsemble, codes: np.ndarray, max_cost: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each batch of consecutive trees, yield each row's group ID and each group's leaf in every tree.

    Consecutive trees are similar, so few distinct leaf combinations occur and rows only need to be
    aggregated once per batch. A batch ends before its group count times its node count exceeds ``max_cost``.
    """
    initial_grouping = np.zeros(codes.shape[1], np.intp), np.zeros((0, 1), np.intp)
    grouping, n_nodes = initial_grouping, 0
    for leaves, tree_size in zip(
        predict_leaf_indices(trees, codes), _tree_sizes(trees)
    ):
        refined = _refine_row_groups(*grouping, leaves, tree_size)
        if n_nodes and refined[1].shape[1] * (n_nodes + tree_size) > max_cost:
            yield grouping
            refined = _refine_row_groups(*initial_grouping, leaves, tree_size)
            n_nodes = 0
        grouping, n_nodes = refined, n_nodes + tree_size
    yield grouping


def _refine_row_groups(
    group_ids: np.ndarray, group_leaves: np.ndarray, leaves: np.ndarray, tree_size: int
) -> tuple[np.ndarray, np.ndarray]:
    pair_ids = group_ids * tree_size + leaves
    is_present = np.zeros(group_leaves.shape[1] * tree_size, bool)
    is_present[pair_ids] = True
    parent_group, leaf = np.divmod(is_present.nonzero()[0], tree_size)
    return (is_present.cumsum() - 1).take(pair_ids), np.vstack(
        [group_leaves[:, parent_group], leaf]
    )
