"""CART regression tree (Breiman et al., 1984), grown level-wise from aggregates per feature vector (cell)."""

from typing import NamedTuple

import numpy as np

_ROUNDING_TOLERANCE = 1e-12


class BootstrapSample(NamedTuple):
    """Per-cell statistics of a bootstrap sample: distinct row count, draw count and sum of the sampled targets."""

    n_rows: np.ndarray
    weight: np.ndarray
    total: np.ndarray


def _left_right_sums(
    values: np.ndarray, node_starts: np.ndarray, node_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right child sums for a split after each position in each feature's sort order."""
    node_totals = np.add.reduceat(values[0], node_starts)
    left = values.cumsum(axis=1) - (node_totals.cumsum() - node_totals)[node_ids]
    return left, node_totals[node_ids] - left


def grow_tree(
    x: np.ndarray,
    sort_order: np.ndarray,
    sample: BootstrapSample,
    max_depth: int,
    min_samples_leaf: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a tree and return the predictions for all cells and the squared error reduction per feature.

    `x` has shape (n_features, n_cells), and `sort_order` is its row-wise argsort. Each node is split at the midpoint
    of the adjacent values with the highest gain; ties go to the lowest feature index. Out-of-bag cells also get
    predictions. An empty sample predicts NaN.
    """
    (n_features, n_cells), importances = x.shape, np.zeros(len(x))
    if not sample.weight.any():
        return np.full(n_cells, np.nan), importances
    predictions = np.full(n_cells, sample.total.sum() / sample.weight.sum())
    cell_to_node = np.zeros(n_cells, np.intp)
    # For each feature, the in-bag cells of the active nodes, sorted by node and then by value.
    sorted_cells = sort_order[sample.weight[sort_order] > 0].reshape(n_features, -1)
    is_active = np.ones(n_cells, bool)
    for _ in range(max_depth):
        node_ids = cell_to_node[sorted_cells[0]]
        values = np.take_along_axis(x, sorted_cells, axis=1)
        node_starts = np.flatnonzero(np.diff(node_ids, prepend=-1))
        residual = (sample.total - sample.weight * predictions)[sorted_cells]
        left, right = _left_right_sums(
            sample.weight[sorted_cells], node_starts, node_ids
        )
        is_impure = np.logical_or.reduceat(
            np.abs(residual[0])
            > _ROUNDING_TOLERANCE * np.abs(sample.total[sorted_cells[0]]),
            node_starts,
        )
        is_valid_split = (
            (right > 0) & (values < np.roll(values, -1, axis=1)) & is_impure[node_ids]
        )
        if min_samples_leaf > 1:
            is_valid_split &= (
                np.minimum(
                    *_left_right_sums(
                        sample.n_rows[sorted_cells], node_starts, node_ids
                    )
                )
                >= min_samples_leaf
            )
        # Residuals sum to 0 within each node, so a single cumulative sum works across all nodes.
        gain = np.where(
            is_valid_split,
            residual.cumsum(axis=1) ** 2 * (left + right) / np.maximum(left * right, 1),
            -1,
        )

        nodes = np.arange(len(node_starts))
        feature_gain = np.maximum.reduceat(gain, node_starts, axis=1)
        best_gain = feature_gain.max(axis=0)
        best_feature = (
            feature_gain >= best_gain * (1 - 1e3 * _ROUNDING_TOLERANCE)
        ).argmax(axis=0)
        candidates = np.flatnonzero(
            gain[best_feature[node_ids], np.arange(len(node_ids))]
            == feature_gain[best_feature, nodes][node_ids]
        )
        split_index = candidates[np.searchsorted(node_ids[candidates], nodes)]
        lower = values[best_feature, split_index]
        upper = values[best_feature, (split_index + 1) % len(node_ids)]
        threshold = np.where((lower + upper) / 2 < upper, (lower + upper) / 2, lower)
        importances += np.bincount(best_feature, best_gain.clip(0), n_features)

        is_active[is_active] = best_gain[cell_to_node[is_active]] >= 0
        if not (cells := np.flatnonzero(is_active)).size:
            break
        parent = cell_to_node[cells]
        cell_to_node[cells] = child = 2 * (np.cumsum(best_gain >= 0) - 1)[parent] + (
            x[best_feature[parent], cells] > threshold[parent]
        )
        predictions[cells] = (
            np.bincount(child, sample.total[cells])
            / np.bincount(child, sample.weight[cells])
        )[child]
        sorted_cells = sorted_cells[is_active[sorted_cells]].reshape(n_features, -1)
        node_order = cell_to_node.astype(np.min_scalar_type(child.max()))[
            sorted_cells
        ].argsort(axis=1, kind="stable")
        sorted_cells = np.take_along_axis(sorted_cells, node_order, axis=1)
    return predictions, importances
