"""Out-of-fold imputation, standardization and encoding of features, to prevent data leakage."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    floor,
    isnan,
    struct,
    when,
)

from cutline.estimators.folds import Folds, most_frequent, training_statistics
from cutline.execution import (
    broadcast_if_small,
    materialize,
    run_concurrently,
    create_small_df,
    stack,
)
from cutline.functions.numeric import null_as_zero, zero_below
from cutline.functions.windows import preceding_window
from cutline.operators.numbering import add_row_index

# Levels are indexed in blocks of this size so that no single task sorts all the levels of a fold.
LEVELS_PER_BLOCK = 100_000
BROADCAST_CODES = 500_000
_SMALLEST_Z = 1e-9


def _standardize(
    rows: DataFrame, numeric_cols: Sequence[str], folds: Folds
) -> DataFrame:
    fold_stats = zip(
        folds.labels,
        folds.fill.tolist(),
        folds.mean.tolist(),
        folds.scale.tolist(),
        strict=True,
    )
    stats_df = create_small_df(
        rows.sparkSession,
        fold_stats,
        "fold int, fills array<double>, means array<double>, scales array<double>",
    )
    z_scores = {
        f"{name}_z": (coalesce(name, col("fills")[i]) - col("means")[i])
        / col("scales")[i]
        for i, name in enumerate(numeric_cols)
    }
    clean_scores = {
        name: when(~isnan(score), zero_below(score, _SMALLEST_Z))
        for name, score in z_scores.items()
    }
    return (
        rows.join(broadcast(stats_df), "fold")
        .withColumns(clean_scores)
        .drop("fills", "means", "scales")
    )


def _build_category_indices(
    rows: DataFrame, category: str, folds: Sequence[int]
) -> DataFrame:
    """Build a lookup from each `fold` and raw value (`given`) to the imputed `level` and its `index`.

    Levels are indexed once globally. A fold's training set is missing only the levels exclusive to that fold, so a
    level's per-fold index is its global position minus the number of such levels that precede it.
    """
    fold_levels_df = materialize(
        rows.select("fold", col(category).alias("level")).dropna().distinct()
    )
    levels_df = fold_levels_df.groupBy("level").agg(
        when(count("*") == 1, F.min("fold")).alias("only_fold")
    )
    fold_modes = zip(folds, most_frequent(rows, category, folds), strict=True)
    modes_df = create_small_df(
        rows.sparkSession, fold_modes, fold_levels_df.schema.toDDL()
    ).dropna()

    is_unseen = col("only_fold").eqNullSafe(col("fold"))
    lookup_df = (
        stack([fold_levels_df.withColumn("given", col("level")), modes_df])
        .join(add_row_index(levels_df, ["level"], "position")[0], "level")
        .withColumn("block", floor(col("position") / LEVELS_PER_BLOCK))
    )
    unseen_before_block = F.sum(count_if(is_unseen)).over(
        preceding_window(Window.partitionBy("fold").orderBy("block"))
    )
    unseen_in_block = count_if(is_unseen).over(
        preceding_window(Window.partitionBy("fold", "block").orderBy("position"))
    )
    index = when(
        ~is_unseen,
        col("position") - null_as_zero(col("unseen_before")) - unseen_in_block,
    )
    offsets_df = lookup_df.groupBy("fold", "block").agg(
        unseen_before_block.alias("unseen_before")
    )
    code = struct("fold", "given", "level", index.cast("int").alias("index")).alias(
        "code"
    )
    return broadcast_if_small(
        lookup_df.join(offsets_df, ["fold", "block"]).select(code), BROADCAST_CODES
    )


def prepare_inputs(
    rows: DataFrame,
    key: Sequence[str],
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> DataFrame:
    """Return each row's key, `fold` and features, preprocessed with statistics fitted on all other folds.

    Numeric nulls are imputed with the training median. `NAME_z` is the z-score based on the mean and population
    standard deviation of the imputed training values. Constant features are only centered, and rounding noise is
    set to 0.

    Categorical nulls are imputed with the training mode, breaking ties by code point order. `NAME_index` is the
    value's index among the distinct training values, or null if it is unseen in training.

    A feature with no training values is not imputed and gets a null z-score or index.
    """
    rows = materialize(rows.select(*key, "fold", *numeric_cols, *categorical_cols))
    folds = training_statistics(rows, numeric_cols)
    lookup_dfs = run_concurrently(
        rows.sparkSession,
        [
            partial(_build_category_indices, rows, name, folds.labels)
            for name in categorical_cols
        ],
    )

    prepared_df = _standardize(rows, numeric_cols, folds)
    code = col("code")
    for name, lookup_df in zip(categorical_cols, lookup_dfs, strict=True):
        joined_df = prepared_df.join(
            lookup_df,
            (code["fold"] == col("fold")) & code["given"].eqNullSafe(col(name)),
            "left",
        )
        prepared_df = joined_df.withColumns(
            {name: code["level"], f"{name}_index": code["index"]}
        ).drop("code")
    encoded_cols = (
        column for name in categorical_cols for column in (name, f"{name}_index")
    )
    return prepared_df.select(
        *key, "fold", *(f"{name}_z" for name in numeric_cols), *encoded_cols
    )
