"""Scalable histogram-based regression forests for all folds, following PLANET (Panda et al., 2009).

Nodes too large for one task are split using histograms, computed in passes shared by all trees and folds. The rows of
a smaller node are shuffled to one task, which grows the entire subtree. Trees mostly agree on their top splits, so
nodes covering the same *region* of feature space share one copy of its rows. Each row's Poisson bootstrap weight for
each tree is derived from its key, so results do not depend on where a split is computed.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_agg,
    broadcast,
    col,
    count,
    greatest,
    least,
    monotonically_increasing_id,
    posexplode,
    try_divide,
    when,
)

from cutline.estimators.binned_tree import Bins, find_best_splits, grow_subtree
from cutline.estimators.cell_forest import POISSON_CDF, CellForest
from cutline.estimators.sums import accumulate, as_matrix
from cutline.execution import materialize, create_small_df, stack
from cutline.functions.randomness import random_stream
from cutline.operators.quantiles import exact_quantiles

N_BINS = 32
# Maximum number of rows held by one task.
BRANCH_ROWS = 500_000
# Maximum histogram entries for one statistic on one tree level, and for one aggregation pass.
LEVEL_NUMBERS, _PASS_NUMBERS = 2**23, 2**21
_BLOCKS_PER_STEP = 16
_FEWEST_TASKS, _BRANCH_WAVES = 8, 3
_POISSON_LOOKUP = np.searchsorted(
    POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(float)
_NO_FOLD = -1
# A row's offset within its block, plus the sum and count of its held-out and in-sample votes (per-tree predictions).
_VOTE = np.dtype([("place", "i4"), ("sum", "f8", 2), ("count", "i4", 2)])
_VOTES = "block bigint, votes binary"


class _NodeRegion(NamedTuple):
    """A node's boolean mask of allowed bins, its depth, and the total number of rows in those bins."""

    allowed: bytes
    depth: int
    n_rows: int


# (tree index, held-out fold index)
_FitKey = tuple[int, int]


def bootstrap_counts(streams: np.ndarray, tree: int) -> np.ndarray:
    """Return each row's bootstrap count for a tree, using SplitMix64 seeded with the row's random stream."""
    mixed = streams.astype(np.uint64) + np.uint64(
        (tree + 1) * 0x9E3779B97F4A7C15 % 2**64
    )
    mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    return _POISSON_LOOKUP[(mixed >> 48).view(np.int64)]


def compute_bin_edges(examples: DataFrame, n_numeric: int) -> list[np.ndarray]:
    """Compute each numeric feature's inclusive upper bin edges, excluding the last bin.

    Low-cardinality features use midpoints between distinct values; the others use quantiles.
    """
    values = examples.select(
        posexplode(F.slice("x", 1, n_numeric)).alias("column", "value")
    )
    counts = materialize(values.groupBy("column", "value").count())
    discrete = [
        column
        for column, size in counts.groupBy("column").count().collect()
        if size <= N_BINS
    ]
    edges = [np.empty(0)] * n_numeric
    for column, points in (
        counts.filter(col("column").isin(discrete))
        .groupBy("column")
        .agg(array_agg("value"))
        .collect()
    ):
        distinct = np.sort(points)
        edges[column] = np.unique(distinct[:-1] / 2 + distinct[1:] / 2)
    quantiles = {f"q{step}": step / N_BINS for step in range(1, N_BINS)}
    continuous = counts.filter(~col("column").isin(discrete))
    for column, *points in exact_quantiles(
        continuous, ["column"], "value", quantiles, frequency="count"
    ).collect():
        # A value that spans several quantiles gets its own bin.
        distinct, repeats = np.unique(points, return_counts=True)
        edges[column] = np.union1d(
            distinct, np.nextafter(distinct[repeats > 1], -np.inf)
        )
    return edges


@dataclass(frozen=True)
class _ForestBuilder:
    """Training steps over materialized blocks of binned `rows`. The `block` ID is the `row_no` of its first row."""

    bins: Bins
    n_folds: int
    n_trees: int
    max_depth: int
    min_leaf: int

    @property
    def record(self) -> np.dtype:
        x = ("x", self.bins.dtype, (len(self.bins.sizes),))
        return np.dtype(
            [("stream", "i8"), ("actual", "f8"), ("fold", "i4"), x], align=True
        )

    def pack(
        self, examples: DataFrame, edges: Sequence[np.ndarray], folds: Sequence[int]
    ) -> DataFrame:
        def encode_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                rows = np.zeros(len(batch), self.record)
                rows["stream"], rows["actual"] = (
                    batch["stream"].to_numpy(),
                    batch["actual"].to_numpy(),
                )
                rows["fold"] = np.searchsorted(folds, batch["fold"].to_numpy())
                for column, values in enumerate(
                    as_matrix(batch["x"], len(self.bins.sizes)).T
                ):
                    rows["x"][:, column] = (
                        edges[column].searchsorted(values)
                        if column < len(edges)
                        else values
                    )
                yield pa.record_batch(
                    {"block": batch["row_no"][:1], "rows": [rows.tobytes()]}
                )

        return examples.select("row_no", *self.record.names).mapInArrow(
            encode_blocks, "block bigint, rows binary"
        )

    def _unpack(self, blocks: Sequence[pa.BinaryScalar]) -> np.ndarray:
        return np.frombuffer(
            b"".join(block.as_buffer() for block in blocks), self.record
        )

    def _within(self, rows: np.ndarray, region: _NodeRegion) -> np.ndarray:
        allowed = np.frombuffer(region.allowed, bool)
        in_region = np.ones(len(rows), bool)
        for column, bin_slice in enumerate(self.bins.places):
            if not allowed[bin_slice].all():
                in_region &= allowed[bin_slice][rows["x"][:, column]]
        return np.flatnonzero(in_region)

    def _amounts(self, rows: np.ndarray, tree: int) -> np.ndarray:
        weights = bootstrap_counts(rows["stream"], tree)
        return np.array(
            [
                weights,
                weights * rows["actual"],
                *([weights > 0] if self.min_leaf > 1 else []),
            ]
        )

    def _sum_up(
        self, blocks: DataFrame, nodes: Sequence[tuple[_NodeRegion, list[_FitKey]]]
    ) -> Iterator[tuple]:
        """Aggregate the left child's total row count and per-fit statistics for each region and candidate split."""

        def add_batch(
            batch: pa.RecordBatch, row_counts: np.ndarray, *sums: np.ndarray
        ) -> None:
            for start in range(0, len(batch), _BLOCKS_PER_STEP):
                chunk = self._unpack(batch["rows"][start : start + _BLOCKS_PER_STEP])
                for (region, fits), left_counts, left in zip(
                    nodes, row_counts, sums, strict=True
                ):
                    rows = chunk.take(self._within(chunk, region))
                    x = np.asfortranarray(rows["x"])
                    folds = rows["fold"].astype(np.intp)
                    left_counts += self.bins.left_sums(
                        x, np.ones((1, len(x))), 0 * folds, 1
                    )[0, 0]
                    for tree, tree_fits in groupby(
                        enumerate(fits), lambda indexed_fit: indexed_fit[1][0]
                    ):
                        by_fold = self.bins.left_sums(
                            x, self._amounts(rows, tree), folds, self.n_folds
                        )
                        for i, (_, test_fold) in tree_fits:
                            left[:, i] += by_fold[
                                :, np.arange(self.n_folds) != test_fold
                            ].sum(axis=1)

        n_stats = 2 + (self.min_leaf > 1)
        n_splits = len(self.bins.column)
        shapes = [
            (len(nodes), n_splits),
            *((n_stats, len(fits), n_splits) for _, fits in nodes),
        ]
        row_counts, *sums = accumulate(blocks, shapes, add_batch)
        return zip(nodes, row_counts, sums, strict=True)

    def _passes(
        self, blocks: DataFrame, nodes: Sequence[tuple[_NodeRegion, list[_FitKey]]]
    ) -> Iterator[tuple]:
        pass_ids = (
            np.cumsum([3 * len(fits) * len(self.bins.column) for _, fits in nodes])
            // _PASS_NUMBERS
        )
        for pass_id in np.unique(pass_ids):
            yield from self._sum_up(
                blocks, [nodes[i] for i in np.flatnonzero(pass_ids == pass_id)]
            )

    def cut_large_nodes(
        self, blocks: DataFrame, n_rows: int, fits: list[_FitKey]
    ) -> tuple[dict, dict, np.ndarray]:
        """Split nodes that are too large for one task.

        Return the pending subtrees and finished leaves, both keyed by region, and the gains by tree and feature.
        """
        subtrees = {}
        leaves = defaultdict(list)
        gains = np.zeros((self.n_trees, len(self.bins.sizes)))
        frontier = {
            _NodeRegion(np.ones(len(self.bins.column), bool).tobytes(), 0, n_rows): fits
        }
        while frontier:
            subtrees |= {
                region: sorted(keys)
                for region, keys in frontier.items()
                if region.n_rows <= BRANCH_ROWS
            }
            large_nodes = [
                (region, sorted(keys))
                for region, keys in frontier.items()
                if region.n_rows > BRANCH_ROWS
            ]
            frontier = defaultdict(list)
            for (region, region_fits), sizes, left in self._passes(blocks, large_nodes):
                allowed = np.frombuffer(region.allowed, bool)
                totals = self.bins.whole(left)
                for i in np.flatnonzero(totals[0]):
                    (tree, test_fold), magnitude = (
                        region_fits[i],
                        np.abs(left[1, i]).max(),
                    )
                    (split,), (gain,) = find_best_splits(
                        left[:, [i]], totals[:, [i]], self.min_leaf, magnitude
                    )
                    if not gain > 0 or region.depth == self.max_depth:
                        leaves[region].append((test_fold, totals[1, i] / totals[0, i]))
                        continue
                    gains[tree, self.bins.column[split]] += gain * (
                        test_fold == _NO_FOLD
                    )
                    for side, size in zip(
                        self.bins.sides(split),
                        (sizes[split], region.n_rows - sizes[split]),
                        strict=True,
                    ):
                        frontier[
                            _NodeRegion(
                                (allowed & side).tobytes(), region.depth + 1, int(size)
                            )
                        ].append((tree, test_fold))
        return subtrees, leaves, gains

    def leaf_votes(
        self, blocks: DataFrame, leaves: dict[_NodeRegion, list[tuple[int, float]]]
    ) -> DataFrame:
        """Compute votes for leaves that are too large for one task."""
        by_fold = {region: np.zeros(self.n_folds, _VOTE) for region in leaves}
        for region, means in leaves.items():
            for test_fold, mean in means:
                index = (slice(None), 1) if test_fold == _NO_FOLD else (test_fold, 0)
                by_fold[region]["sum"][index] += mean
                by_fold[region]["count"][index] += 1

        def predict_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_id, packed in (
                pair for batch in batches for pair in zip(*batch.columns)
            ):
                rows = self._unpack([packed])
                votes = np.zeros(len(rows), _VOTE)
                votes["place"] = np.arange(len(rows))
                for region, fold_votes in by_fold.items():
                    indices = self._within(rows, region)
                    for name in ("sum", "count"):
                        votes[name][indices] += fold_votes[name][rows["fold"][indices]]
                yield pa.record_batch(
                    {"block": [block_id.as_py()], "votes": [votes.tobytes()]}
                )

        return blocks.mapInArrow(predict_blocks, _VOTES)

    def _grow(
        self, rows: np.ndarray, depth: int, fits: Sequence[_FitKey]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Grow each fit's subtree on one region's rows. Return the votes and the gains by tree and feature."""
        x = np.ascontiguousarray(rows["x"])
        _, first_rows, cell_ids = np.unique(
            x.view(f"V{x[0].nbytes}").ravel(), return_index=True, return_inverse=True
        )
        x, folds = x[first_rows], rows["fold"].copy()
        votes = np.zeros(len(rows), _VOTE)
        total_gains = np.zeros((self.n_trees, x.shape[1]))
        for tree, tree_fits in groupby(fits, lambda fit: fit[0]):
            row_stats = self._amounts(rows, tree)
            for _, test_fold in tree_fits:
                buckets = np.where(folds == test_fold, len(x), cell_ids)
                stats = np.array(
                    [np.bincount(buckets, stat, len(x) + 1)[:-1] for stat in row_stats]
                )
                if not stats[0].any():
                    continue
                predicted, gains = grow_subtree(
                    self.bins, x, stats, self.max_depth - depth, self.min_leaf
                )
                indices, vote_type = (
                    (slice(None), 1)
                    if test_fold == _NO_FOLD
                    else (np.flatnonzero(folds == test_fold), 0)
                )
                votes["sum"][indices, vote_type] += predicted[cell_ids[indices]]
                votes["count"][indices, vote_type] += 1
                total_gains[tree] += gains * (test_fold == _NO_FOLD)
        return votes, total_gains

    def branch_votes(
        self,
        blocks: DataFrame,
        subtrees: dict[_NodeRegion, list[_FitKey]],
        n_tasks: int,
    ) -> DataFrame:
        """Compute votes for all subtrees. Their gains are encoded as in-sample votes with negative row numbers."""
        task_load = (
            sum(region.n_rows * len(fits) for region, fits in subtrees.items())
            / n_tasks
        )
        tasks = [
            (region, chunk.tolist())
            for region, fits in subtrees.items()
            for chunk in np.array_split(
                fits,
                min(
                    len(fits),
                    math.ceil(region.n_rows * len(fits) / math.ceil(task_load)),
                ),
            )
        ]
        tasks.sort(key=lambda task: -task[0].n_rows * len(task[1]))
        tasks_by_region = defaultdict(list)
        for task_id, (region, _) in enumerate(tasks):
            tasks_by_region[region].append(task_id)

        def route_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block_id, packed in (
                pair for batch in batches for pair in zip(*batch.columns)
            ):
                rows = self._unpack([packed])
                for region, task_ids in tasks_by_region.items():
                    if len(indices := self._within(rows, region).astype(np.int32)):
                        part = {
                            "block": block_id.as_py(),
                            "places": indices.tobytes(),
                            "rows": rows.take(indices).tobytes(),
                        }
                        copies = {
                            name: [value] * len(task_ids)
                            for name, value in part.items()
                        }
                        yield pa.record_batch(
                            {"task": pa.array(task_ids, pa.int32()), **copies}
                        )

        def fit_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts = pa.Table.from_batches(batches).sort_by("block")
            region, fits = tasks[parts["task"][0].as_py()]
            votes, gains = self._grow(self._unpack(parts["rows"]), region.depth, fits)
            offsets = [
                np.frombuffer(part, np.int32) for part in parts["places"].to_pylist()
            ]
            votes["place"] = np.concatenate(offsets)
            gain_records = np.zeros(gains.size, _VOTE)
            gain_records["place"], gain_records["sum"][:, 1] = (
                np.arange(gains.size),
                gains.ravel(),
            )
            chunks = [
                *np.split(votes, np.cumsum([*map(len, offsets)])[:-1]),
                gain_records,
            ]
            block_ids = [*parts["block"].to_pylist(), -gains.size]
            yield pa.record_batch(
                {"block": block_ids, "votes": [chunk.tobytes() for chunk in chunks]}
            )

        routed = blocks.mapInArrow(
            route_rows, "task int, block bigint, places binary, rows binary"
        )
        return routed.repartitionById(len(tasks), col("task")).mapInArrow(
            fit_subtrees, _VOTES
        )


def _aggregate_votes(votes: DataFrame) -> DataFrame:
    """Sum and count the `held_out` and `in_sample` votes for each `row_no`."""

    def aggregate_block(parts: pa.Table) -> pa.Table:
        records = np.frombuffer(b"".join(sorted(parts["votes"].to_pylist())), _VOTE)
        sums = [
            np.bincount(records["place"], values)
            for name in ("sum", "count")
            for values in records[name].T
        ]
        row_numbers = parts["block"][0].as_py() + np.arange(len(sums[0]))
        return pa.table(
            [row_numbers, *sums],
            ["row_no", "held_out", "in_sample", "n_held_out", "n_in_sample"],
        )

    schema = "row_no bigint, held_out double, in_sample double, n_held_out double, n_in_sample double"
    return materialize(votes.groupBy("block").applyInArrow(aggregate_block, schema))


def fit_binned_forest(
    examples: DataFrame,
    n_numeric: int,
    n_levels: Sequence[int],
    key: Sequence[str],
    test_folds: Sequence[int],
    *,
    n_trees: int,
    max_depth: int,
    min_leaf: int,
    seed: int,
) -> CellForest:
    """Fit one forest on all examples and one with each of `test_folds` held out. `examples` must not be empty.

    `x` holds the numeric features, followed by each categorical feature's index among its `n_levels`. Bins depend only
    on the features and are shared by all folds. Predictions are clipped to the range of the training targets, and are
    null if there are no training rows.
    """
    spark = examples.sparkSession
    n_tasks = max(_FEWEST_TASKS, spark.sparkContext.defaultParallelism)
    indexed = materialize(
        examples.coalesce(n_tasks).withColumn("row_no", monotonically_increasing_id())
    )
    fold_stats = sorted(
        indexed.groupBy("fold")
        .agg(count("*"), F.min("actual"), F.max("actual"))
        .collect()
    )
    folds, sizes, target_mins, target_maxes = map(np.array, zip(*fold_stats))
    edges = compute_bin_edges(indexed, n_numeric)
    bins = Bins(
        [*(len(feature_edges) + 1 for feature_edges in edges), *n_levels], n_numeric
    )
    builder = _ForestBuilder(bins, len(folds), n_trees, max_depth, min_leaf)
    seeded = indexed.withColumn("stream", random_stream(seed, "bootstrap", *key))
    blocks = materialize(builder.pack(seeded, edges, folds))

    test_fold_indices = [_NO_FOLD, *np.flatnonzero(np.isin(folds, test_folds)).tolist()]
    fits = [
        (tree, test_fold) for tree in range(n_trees) for test_fold in test_fold_indices
    ]
    subtrees, leaves, gains = builder.cut_large_nodes(blocks, int(sizes.sum()), fits)
    votes = (
        [builder.branch_votes(blocks, subtrees, _BRANCH_WAVES * n_tasks)]
        if subtrees
        else []
    )
    vote_totals = _aggregate_votes(stack([*votes, builder.leaf_votes(blocks, leaves)]))
    for row_no, gain in (
        vote_totals.filter(col("row_no") < 0).select("row_no", "in_sample").collect()
    ):
        gains.flat[row_no] += gain
    tree_gains = gains.sum(axis=1, keepdims=True)
    scored = materialize(indexed.drop("x").join(vote_totals, "row_no"))

    def get_predictions(name: str, excluded_folds: Sequence[int]) -> DataFrame:
        def get_target_range(fold: int) -> tuple[int, float, float]:
            is_training = (folds != fold) | (fold not in excluded_folds)
            return (
                fold,
                target_mins[is_training].min(initial=np.inf),
                target_maxes[is_training].max(initial=-np.inf),
            )

        ranges = create_small_df(
            spark,
            map(get_target_range, folds.tolist()),
            "fold bigint, least double, greatest double",
        )
        mean = least(greatest(try_divide(name, f"n_{name}"), "least"), "greatest")
        prediction = when(col(f"n_{name}") > 0, mean).alias("predicted")
        return scored.join(broadcast(ranges), "fold").select(
            *examples.drop("x").columns, prediction
        )

    held_out = get_predictions("held_out", test_folds).filter(
        col("fold").isin(list(test_folds))
    )
    return CellForest(
        held_out,
        get_predictions("in_sample", []),
        (gains / np.where(tree_gains, tree_gains, 1)).mean(axis=0),
    )
