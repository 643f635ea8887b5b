"""Regression forests for low-cardinality features, fitted for all folds from a single aggregation.

A *cell* is a group of rows with the same fold and feature vector. No split can separate them, so a tree needs only
three sums per cell. Each row gets an independent Poisson bootstrap weight per tree (Oza and Russell, 2001), which Spark
aggregates by cell. This is equivalent to row-level bagging, but the cost of growing a tree is independent of row count.
"""

import math
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    nanvl,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from cutline.estimators.regression_tree import BootstrapSample, grow_tree
from cutline.execution import materialize, repartition_by_keys
from cutline.functions.randomness import random_stream, uniform

# Limit the broadcast feature matrix of all cells to 16 MB.
MAX_CELL_VALUES = 2**21
MAX_CELLS = 100_000
POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(12)))
_ROWS_PER_PART = 10_000
_TREE_SCHEMA = (
    "held_out array<double>, in_sample array<double>, importances array<double>"
)


class CellForest(NamedTuple):
    """Examples with their out-of-fold and in-sample `predicted` values, plus feature importances."""

    held_out: DataFrame
    in_sample: DataFrame
    importances: np.ndarray


def collect_cells(examples: DataFrame, n_features: int) -> pa.Table | None:
    """Collect one `cell` per (`fold`, `x`) with `n_rows` and target range (`low`, `high`), or None if too many."""
    limit = min(MAX_CELLS, MAX_CELL_VALUES // max(n_features, 1))
    target_range = [F.min("actual").alias("low"), F.max("actual").alias("high")]
    cells = examples.groupBy("fold", "x").agg(count("*").alias("n_rows"), *target_range)
    table = cells.limit(limit + 1).toArrow()
    return (
        table.append_column("cell", pa.array(range(len(table)), pa.int32()))
        if len(table) <= limit
        else None
    )


def bootstrap_draws(
    rows: DataFrame, key: Sequence[str], n_trees: int, seed: int
) -> DataFrame:
    """Return each row once per `tree` that samples it, with its count in `times`. Deterministic given seed and key."""
    trees = explode(sequence(lit(1), lit(n_trees)))
    per_tree = rows.withColumn("row", xxhash64(*key)).withColumn("tree", trees)
    draws = per_tree.withColumn(
        "draw", uniform(random_stream(seed, "bootstrap", "row", "tree"))
    )
    weight = sum((col("draw") > threshold).cast("int") for threshold in POISSON_CDF)
    return draws.filter(col("draw") > POISSON_CDF[0]).select(
        *rows.columns, "tree", weight.alias("times")
    )


def _repartition_by_cell(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Co-locate each cell's rows before exploding by tree, so that their draws are aggregated map-side.

    Large cells are salted to spread them across several tasks.
    """
    salt = pmod(xxhash64(*key), ceil(col("n_rows") / _ROWS_PER_PART)).alias("part")
    return repartition_by_keys(
        rows.select(*key, "actual", "cell", salt), "cell", "part"
    ).sortWithinPartitions("cell", *key)


def _grow(
    draws: DataFrame,
    cells: pa.Table,
    test_folds: Sequence[int],
    max_depth: int,
    min_leaf: int,
) -> DataFrame:
    """Fit the trees and materialize one row per tree with its predictions for all cells and its feature importances."""
    x = cells["x"].combine_chunks().flatten().to_numpy().reshape(len(cells), -1).T
    broadcast_cells = draws.sparkSession.sparkContext.broadcast(
        (x, cells["fold"].to_numpy())
    )

    def fit_tree(sums: pa.Table) -> pa.Table:
        features, folds = broadcast_cells.value
        stats = np.zeros((len(BootstrapSample._fields), len(folds)))
        held_out = np.full(len(folds), np.nan)
        stats[:, sums["cell"].to_numpy()] = [
            sums[name].to_numpy() for name in BootstrapSample._fields
        ]
        # Permute the features for each tree so that tied features share importance.
        order = np.random.default_rng(sums["tree"][0].as_py()).permutation(
            len(features)
        )
        features = np.ascontiguousarray(features[order])
        sort_indices = features.argsort(axis=1)
        for fold in test_folds:
            votes, _ = grow_tree(
                features,
                sort_indices,
                BootstrapSample(*stats * (folds != fold)),
                max_depth,
                min_leaf,
            )
            held_out[folds == fold] = votes[folds == fold]
        in_sample, gains = grow_tree(
            features, sort_indices, BootstrapSample(*stats), max_depth, min_leaf
        )
        importances = gains[order.argsort()] / (gains.sum() or 1)
        return pa.table(
            {
                "held_out": [held_out],
                "in_sample": [in_sample],
                "importances": [importances],
            }
        )

    sums = draws.groupBy("tree", "cell").agg(
        count("*"), F.sum("times"), F.sum(col("times") * col("actual"))
    )
    by_tree = repartition_by_keys(
        sums.toDF("tree", "cell", *BootstrapSample._fields), "tree"
    ).groupBy("tree")
    return materialize(by_tree.applyInArrow(fit_tree, _TREE_SCHEMA))


def _training_range(cells: pa.Table, test_folds: Sequence[int]) -> pa.Table:
    """Return the minimum and maximum target of the training rows used to predict each cell."""
    fold, low, high = (cells[name].to_numpy() for name in ("fold", "low", "high"))
    target_mins = np.full(len(cells), low.min())
    target_maxes = np.full(len(cells), high.max())
    for test_fold in test_folds:
        target_mins[fold == test_fold] = low[fold != test_fold].min(initial=np.inf)
        target_maxes[fold == test_fold] = high[fold != test_fold].max(initial=-np.inf)
    return pa.table(
        {"cell": cells["cell"], "least": target_mins, "greatest": target_maxes}
    )


def fit_on_cells(
    examples: DataFrame,
    cells: pa.Table,
    key: Sequence[str],
    test_folds: Sequence[int],
    *,
    n_trees: int,
    max_depth: int,
    min_leaf: int,
    seed: int,
) -> CellForest:
    """Fit one forest on all examples and one with each of `test_folds` held out.

    `examples` must be materialized and non-empty. Predictions are clipped to the range of the training targets, and
    are null for a fold with no training rows.
    """
    spark = examples.sparkSession
    cell_lookup = broadcast(
        spark.createDataFrame(cells.select(["fold", "x", "cell", "n_rows"]))
    )
    indexed = examples.join(cell_lookup, ["fold", "x"])
    rows = indexed.select(*examples.drop("x").columns, "cell")
    trees = _grow(
        bootstrap_draws(_repartition_by_cell(indexed, key), key, n_trees, seed),
        cells,
        test_folds,
        max_depth,
        min_leaf,
    )

    def average_over_trees(name: str) -> DataFrame:
        """Average an array column element-wise, ignoring NaN votes from trees that sampled no training rows."""
        votes = trees.select(posexplode(name).alias("cell", "vote"))
        return votes.groupBy("cell").agg(avg(nanvl("vote", lit(None))).alias("vote"))

    def get_predictions(name: str, excluded_folds: Sequence[int]) -> DataFrame:
        means = average_over_trees(name).join(
            broadcast(spark.createDataFrame(_training_range(cells, excluded_folds))),
            "cell",
        )
        prediction = when(
            isnotnull("vote"), least(greatest("vote", "least"), "greatest")
        ).alias("predicted")
        return rows.join(
            broadcast(materialize(means.select("cell", prediction))), "cell"
        ).drop("cell")

    importances = np.array(
        [
            importance
            for _, importance in sorted(average_over_trees("importances").collect())
        ]
    )
    held_out = get_predictions("held_out", test_folds).filter(
        col("fold").isin(list(test_folds))
    )
    return CellForest(held_out, get_predictions("in_sample", []), importances)
