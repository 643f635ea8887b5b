"""Random forests with out-of-fold predictions and feature importances from a fit on all rows.

Regressions with few enough distinct feature vectors are fitted from aggregates, for all folds at once; see
`cell_forest`. Otherwise each feature has at most 32 candidate splits. Large regressions still fit all trees and folds
together; see `binned_forest`. All other forests use MLlib, which scans the rows once per sub-forest, tree level and
fold.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    count_distinct,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from cutline.estimators.binned_forest import LEVEL_NUMBERS, N_BINS, fit_binned_forest
from cutline.estimators.cell_forest import CellForest, collect_cells, fit_on_cells
from cutline.estimators.folds import MAX_FOLDS, for_training, level
from cutline.estimators.sums import indicators
from cutline.execution import (
    cached,
    collect_levels,
    materialize,
    run_concurrently,
    create_small_df,
    stack,
)
from cutline.functions.numeric import clip, null_as_zero

# MLlib keeps the forest in one process during training and ships it to executors on every pass. Trees are independent,
# so a large forest is trained as sub-forests of at most this many nodes, and their predictions are averaged.
GROVE_NODES = 500_000
# MLlib stores a bin index for every feature of every row, so each categorical level widens all rows.
MAX_LEVELS = 10_000
# MLlib's repeated scans are cheap enough up to this many rows.
SMALL_TABLE_ROWS = 25_000
_MAX_CONCURRENT_FITS = 6
_HISTOGRAM_MEGABYTES = 64
_LEVELS_PER_CHECKPOINT = 8
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class ForestSpec:
    """A forest's target, features and hyperparameters. Null features count as 0; rows with null targets are dropped."""

    target: str
    numeric: Sequence[str]
    categories: Sequence[str]
    max_depth: int
    min_leaf: int
    is_classifier: bool = False
    n_trees: int = 200

    @property
    def columns(self) -> list[str]:
        return [*self.numeric, *self.categories]


@dataclass(frozen=True)
class ForestResults:
    """`held_out` and `in_sample` contain `target_name`, the key columns, `fold`, `actual` and `predicted`."""

    held_out: DataFrame
    in_sample: DataFrame
    importances: DataFrame


def _encode_category(category: str, levels: list[str]) -> Column:
    return array(array_position(lit(levels).cast("array<string>"), col(category)) - 1.0)


class _Trainer:
    """Trains on data that is partitioned and materialized once for all forests, folds and sub-forests.

    Categorical features are one-hot encoded.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: Sequence[str],
        specs: Sequence[ForestSpec],
        seed: int,
    ):
        self.key, self.seed = key, seed
        categories = sorted({name for spec in specs for name in spec.categories})
        rows = materialize(
            rows.withColumns({f"{name}_level": level(name) for name in categories})
        )
        self.rows = materialize(for_training(rows, rows.count(), key))
        self.levels = {
            name: collect_levels(rows, f"{name}_level", MAX_LEVELS)
            for name in categories
        }
        self.folds = collect_levels(rows, "fold", MAX_FOLDS)

    def _estimator(self, spec: ForestSpec, tree_ids: np.ndarray) -> Estimator:
        return (
            RandomForestClassifier if spec.is_classifier else RandomForestRegressor
        )(
            numTrees=len(tree_ids),
            maxDepth=spec.max_depth,
            minInstancesPerNode=spec.min_leaf,
            featureSubsetStrategy="sqrt" if spec.is_classifier else "all",
            maxBins=N_BINS,
            maxMemoryInMB=_HISTOGRAM_MEGABYTES,
            cacheNodeIds=True,
            checkpointInterval=_LEVELS_PER_CHECKPOINT,
            seed=self.seed + (int(tree_ids[0]) << 32),
        )

    def _examples(
        self, spec: ForestSpec, encode: Callable[[str, list[str]], Column] = indicators
    ) -> DataFrame:
        numeric = array(
            *(null_as_zero(col(name)).cast("double") for name in spec.numeric)
        )
        features = concat(
            numeric,
            *(encode(f"{name}_level", self.levels[name]) for name in spec.categories),
        )
        name = lit(spec.target).alias("target_name")
        actual = col(spec.target).cast("double").alias("actual")
        return self.rows.select(
            name, *self.key, "fold", actual, features.alias("x")
        ).dropna(subset="actual")

    def _widths(self, spec: ForestSpec) -> list[int]:
        return [
            len(self.levels[name]) if name in spec.categories else 1
            for name in spec.columns
        ]

    def shares(self, spec: ForestSpec, importances: np.ndarray) -> list[float]:
        """Return normalized importances per column, summing over each categorical column's one-hot features."""
        widths = self._widths(spec)
        return (
            np.add.reduceat(importances, np.cumsum(widths) - widths)
            / (importances.sum() or 1)
        ).tolist()

    def run_on_sums(
        self, spec: ForestSpec, test_folds: Sequence[int]
    ) -> tuple[CellForest, list[float]] | None:
        """Fit all folds from cell or bin aggregates. Return the fit and normalized importances, or None if ineligible."""
        if spec.is_classifier:
            return None
        examples = self._examples(spec)
        widths = self._widths(spec)
        n_numeric = len(spec.numeric)
        params = {
            "n_trees": spec.n_trees,
            "max_depth": spec.max_depth,
            "min_leaf": spec.min_leaf,
        }
        if cells := collect_cells(examples, sum(widths)):
            fitted = fit_on_cells(
                examples, cells, self.key, test_folds, seed=self.seed, **params
            )
            return fitted, self.shares(spec, fitted.importances)
        n_splits = N_BINS * n_numeric + sum(widths[n_numeric:])
        if (
            n_splits * 2 ** (spec.max_depth - 1) > LEVEL_NUMBERS
            or examples.count() <= SMALL_TABLE_ROWS
        ):
            return None
        examples = self._examples(spec, _encode_category)
        fitted = fit_binned_forest(
            examples,
            n_numeric,
            widths[n_numeric:],
            self.key,
            test_folds,
            seed=self.seed,
            **params,
        )
        return fitted, (fitted.importances / (fitted.importances.sum() or 1)).tolist()

    def _grow(
        self, spec: ForestSpec, training: DataFrame, n_distinct: int
    ) -> Iterator[tuple[Model, float]]:
        """Yield each fitted sub-forest with its fraction of the trees. All fits reuse the same cached vectors."""
        label = F.round("actual", 12).alias(
            "label", metadata=_BINARY_LABEL_METADATA if spec.is_classifier else {}
        )
        trees_per_subforest = max(
            1, GROVE_NODES // (2 * min(2**spec.max_depth, n_distinct))
        )
        with cached(
            training.select(label, array_to_vector(col("x")).alias("features"))
        ) as vectors:
            for tree_ids in np.array_split(
                np.arange(spec.n_trees), math.ceil(spec.n_trees / trees_per_subforest)
            ):
                yield self._estimator(spec, tree_ids).fit(vectors), len(
                    tree_ids
                ) / spec.n_trees

    def run(self, spec: ForestSpec, fold: int | None) -> tuple[DataFrame, list[float]]:
        """Predict a held-out fold, or compute in-sample predictions and feature importances if `fold` is None.

        Each sub-forest scores each distinct feature vector once, and only the vector ID and vote are materialized.
        Predictions are clipped to the range of the training targets.
        """
        examples = self._examples(spec)
        training = examples if fold is None else examples.filter(col("fold") != fold)
        test = examples if fold is None else examples.filter(col("fold") == fold)
        aggregations = [count_distinct(xxhash64("x")), F.min("actual"), F.max("actual")]
        n_distinct, low, high = training.agg(*aggregations).first()
        if not n_distinct:
            return test.drop("x").withColumn("predicted", lit(None).cast("double")), []

        test_vectors = materialize(
            test.select("x")
            .distinct()
            .withColumn("vector_no", monotonically_increasing_id())
        )
        vote = (
            vector_to_array(col("probability"))[1]
            if spec.is_classifier
            else col("prediction")
        )
        votes = []
        importances = np.zeros(sum(self._widths(spec)))
        for subforest, weight in self._grow(spec, training, n_distinct):
            scored = subforest.transform(
                test_vectors.withColumn("features", array_to_vector(col("x")))
            )
            votes.append(
                materialize(scored.select("vector_no", (weight * vote).alias("vote")))
            )
            if fold is None:
                importances += weight * subforest.featureImportances.toArray()

        vote_totals = (
            stack(votes)
            .groupBy("vector_no")
            .agg(clip(F.sum("vote"), low, high).alias("predicted"))
        )
        predictions = materialize(
            test.join(test_vectors.join(vote_totals, "vector_no"), "x").drop(
                "x", "vector_no"
            )
        )
        return predictions, self.shares(spec, importances)


def train_forests(
    rows: DataFrame,
    key: Sequence[str],
    specs: Sequence[ForestSpec],
    seed: int,
    cross_validate: bool = True,
) -> ForestResults:
    """Train all forests concurrently on rows with a `fold`. Models are discarded once predictions are materialized."""
    spark = rows.sparkSession
    trainer = _Trainer(rows, key, specs, seed)
    test_folds = trainer.folds if cross_validate else []
    aggregate_fits = run_concurrently(
        spark,
        [partial(trainer.run_on_sums, spec, test_folds) for spec in specs],
        _MAX_CONCURRENT_FITS,
    )
    held_out = []
    in_sample = []
    importances = []
    mllib_specs = []
    for spec, result in zip(specs, aggregate_fits, strict=True):
        if result is None:
            mllib_specs.append(spec)
            continue
        fitted, column_importances = result
        held_out.append(fitted.held_out)
        in_sample.append(fitted.in_sample)
        importances += [
            (spec.target, *pair)
            for pair in zip(spec.columns, column_importances, strict=True)
        ]

    # Start the forests with the most features first, since they take the longest.
    mllib_specs.sort(key=lambda spec: -len(spec.columns))
    runs = [(spec, fold) for spec in mllib_specs for fold in (None, *test_folds)]
    results = run_concurrently(
        spark, [partial(trainer.run, *run) for run in runs], _MAX_CONCURRENT_FITS
    )
    for (spec, fold), (predictions, column_importances) in zip(
        runs, results, strict=True
    ):
        if fold is None:
            in_sample.append(predictions)
            importances += [
                (spec.target, *pair) for pair in zip(spec.columns, column_importances)
            ]
        else:
            held_out.append(predictions)
    return ForestResults(
        stack(held_out or [in_sample[0].limit(0)]),
        stack(in_sample),
        create_small_df(
            spark, importances, "target_name string, feature string, importance double"
        ),
    )
