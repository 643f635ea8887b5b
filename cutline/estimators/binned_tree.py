"""Histogram-based split finding for regression trees on binned features.

`x` has one row of bin indices per cell. `stats` has one column per cell, holding its total bootstrap weight, its
weighted target sum and, when `min_leaf` exceeds 1, its number of distinct sampled rows.
"""

from collections.abc import Sequence

import numpy as np

_ROUNDING_TOLERANCE = 1e-12
_NODES_PER_STEP = 64


class Bins:
    """Bin layout for numeric features followed by categorical features, with one candidate split per bin.

    A numeric split sends all bins up to and including its own to the left; a categorical split sends only its own.
    """

    def __init__(self, sizes: Sequence[int], n_numeric: int):
        self.sizes = list(sizes)
        self.n_numeric = n_numeric
        self.dtype = np.min_scalar_type(max(sizes))
        self.places = [
            slice(end - size, end)
            for size, end in zip(sizes, np.cumsum(sizes), strict=True)
        ]
        self.column = np.repeat(np.arange(len(sizes)), sizes)
        self.number = np.concatenate(
            [np.arange(size, dtype=self.dtype) for size in sizes]
        )
        self.low = self.number * (self.column >= n_numeric)

    def sides(self, split: int) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the bins that can occur in a split's left and right children."""
        is_other_feature = self.column != self.column[split]
        is_left = (self.low[split] <= self.number) & (self.number <= self.number[split])
        return is_other_feature | is_left, is_other_feature | ~is_left

    def left_sums(
        self, x: np.ndarray, stats: np.ndarray, node_ids: np.ndarray, n_nodes: int
    ) -> np.ndarray:
        """Compute left-child sums, indexed by statistic, node and split."""
        left = np.empty((len(stats), n_nodes, len(self.column)))
        for column, (size, bin_slice) in enumerate(
            zip(self.sizes, self.places, strict=True)
        ):
            buckets = node_ids * size
            buckets += x[:, column]
            for sums, stat in zip(left, stats, strict=True):
                histogram = np.bincount(buckets, stat, n_nodes * size).reshape(
                    n_nodes, size
                )
                sums[:, bin_slice] = (
                    histogram.cumsum(axis=1) if column < self.n_numeric else histogram
                )
        return left

    def whole(self, left: np.ndarray) -> np.ndarray:
        """Return the node totals across both children."""
        first_feature = left[..., self.places[0]]
        return first_feature[..., -1] if self.n_numeric else first_feature.sum(axis=-1)


def find_best_splits(
    left: np.ndarray, totals: np.ndarray, min_leaf: int, magnitude: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split and its gain (reduction in squared error). Ties go to the first split.

    The gain is 0 if no split is valid, or if no gain exceeds the rounding error for sums of the given magnitude.
    """
    best_split = np.empty(left.shape[1], np.intp)
    best_gain = np.empty(left.shape[1])
    for start in range(0, len(best_split), _NODES_PER_STEP):
        batch = slice(start, start + _NODES_PER_STEP)
        batch_left = left[:, batch]
        total = totals[:, batch, None]
        weight_product = batch_left[0] * (total[0] - batch_left[0])
        is_valid = (
            weight_product > 0
            if min_leaf <= 1
            else (batch_left[2] >= min_leaf) & (batch_left[2] <= total[2] - min_leaf)
        )
        gain = (batch_left[1] - batch_left[0] * (total[1] / total[0])) ** 2
        gain /= np.maximum(weight_product, 1, out=weight_product)
        gain *= is_valid
        best_gain[batch] = gain.max(axis=1)
        best_split[batch] = (
            gain >= best_gain[batch, None] * (1 - 1e3 * _ROUNDING_TOLERANCE)
        ).argmax(axis=1)
    best_gain *= totals[0]
    return best_split, best_gain * (best_gain > (_ROUNDING_TOLERANCE * magnitude) ** 2)


def grow_subtree(
    bins: Bins, x: np.ndarray, stats: np.ndarray, max_depth: int, min_leaf: int
) -> tuple[np.ndarray, np.ndarray]:
    """Grow a subtree and return predictions for all cells, sampled or not, and the total gain per feature.

    Uses histogram subtraction: only the child with less weight is aggregated, and its sibling's sums are derived
    from the parent's.
    """
    node_ids = np.zeros(len(x), np.intp)
    row_start = np.arange(0, x.size, x.shape[1])
    left = bins.left_sums(x, stats, node_ids, 1)
    totals = stats.sum(axis=1, keepdims=True)
    is_sampled = stats[0] > 0
    magnitude = np.abs(stats[1]).sum()
    feature_gains = np.zeros(x.shape[1])
    # Nodes are numbered breadth-first. Internal nodes point to their two children; leaves point to themselves.
    means = [totals[1] / totals[0]]
    splits = node_ids[:0]
    child_ids = node_ids[:0]
    for depth in range(1, max_depth + 1):
        best_split, gain = find_best_splits(left, totals, min_leaf, magnitude)
        if not (n_parents := len(parents := np.flatnonzero(gain))):
            break
        feature_gains += np.bincount(bins.column[best_split], gain, len(feature_gains))
        left_stats = left[:, parents, best_split[parents]]
        right_stats = totals[:, parents] - left_stats
        left_larger = left_stats[0] > right_stats[0]
        totals = np.hstack(
            [
                np.where(left_larger, right_stats, left_stats),
                np.where(left_larger, left_stats, right_stats),
            ]
        )
        means.append(totals[1] / totals[0])

        first_child = len(splits) + len(best_split)
        children = np.arange(len(splits), first_child).repeat(2).reshape(-1, 2)
        children[parents] = (
            first_child
            + np.arange(n_parents)[:, None]
            + n_parents * np.column_stack([left_larger, ~left_larger])
        )
        splits = np.append(splits, best_split)
        child_ids = np.append(child_ids, children)
        # Bin indices are unsigned, so an index below the split's lower bound wraps around and also goes right.
        bin_offset = x.take(row_start + bins.column[splits].take(node_ids)) - bins.low[
            splits
        ].take(node_ids)
        node_ids = child_ids.take(
            node_ids
            + node_ids
            + (bin_offset > (bins.number - bins.low)[splits].take(node_ids))
        )
        if depth < max_depth:
            indices = np.flatnonzero(
                is_sampled
                & (node_ids >= first_child)
                & (node_ids < first_child + n_parents)
            )
            smaller_sums = bins.left_sums(
                x.take(indices, 0),
                stats.take(indices, 1),
                node_ids[indices] - first_child,
                n_parents,
            )
            left = left.take(np.tile(parents, 2), axis=1)
            left[:, :n_parents] = smaller_sums
            left[:, n_parents:] -= smaller_sums
    return np.concatenate(means)[node_ids], feature_gains
