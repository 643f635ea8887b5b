"""Exact quantiles of groups that are too large for one task.

Spark's `percentile` collects all of a group's distinct values in a single task. This module first builds a
histogram with log-scale buckets. The cumulative counts identify the bucket containing each target position, and
only those buckets are refined further.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    floor,
    lit,
    log2,
    when,
)

from cutline.execution import materialize
from cutline.functions.numeric import is_finite
from cutline.functions.windows import cumulative_window, whole
from cutline.operators.scenarios import expand_scenarios

# Buckets per power of two. A fine bucket holds at most about six million distinct doubles.
_COARSE, _FINE = 2**6, 2**30
MAX_SORT_ROWS = 5_000_000
_MAX_BROADCAST_TARGETS = 100_000
_TARGET_COLUMNS = ["level", "is_upper", "fraction"]


def _bucket_id(resolution: int) -> Column:
    """Return an integer log-scale bucket ID that is monotonically non-decreasing in `value`."""
    value = col("value")
    magnitude = floor((log2(F.abs(value)) + 1100) * resolution)
    return when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)


def _select_target_buckets(buckets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the bucket containing each target position and convert the position to an offset within it."""
    offset = col("position") - (col("upto") - col("size"))
    target_buckets = buckets.filter(offset.between(0, col("size") - 1))
    return target_buckets.select(
        *keys, *_TARGET_COLUMNS, "cell", "size", offset.alias("position")
    )


def _locate_targets(
    values: DataFrame, keys: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    """Find the coarse buckets of the lower and upper interpolation targets for each group and quantile level."""
    window = Window.partitionBy(*keys).orderBy("cell")
    buckets = (
        values.groupBy(*keys, _bucket_id(_COARSE).alias("cell"))
        .agg(F.sum("weight").alias("size"))
        .withColumns(
            {
                "upto": F.sum("size").over(cumulative_window(window)),
                "last": F.sum("size").over(whole(window)) - 1,
            }
        )
    )
    specs = [
        {"level": name, "p": p, "is_upper": is_upper}
        for name, p in levels.items()
        for is_upper in (False, True)
    ]
    rank = col("p") * col("last")
    position = when(col("is_upper"), ceil(rank)).otherwise(floor(rank))
    targets = expand_scenarios(buckets, specs).withColumns(
        {"position": position, "fraction": rank - floor(rank)}
    )
    return _select_target_buckets(targets, keys)


def _refine_targets(
    values: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    sub_bucket: Column,
) -> DataFrame:
    """Split each target's bucket into sub-buckets and select the one containing the target position."""
    window = Window.partitionBy(*keys, *_TARGET_COLUMNS).orderBy("cell")
    sub_buckets = (
        values.withColumn("cell", bucket)
        .join(targets, [*keys, "cell"])
        .groupBy(*keys, *_TARGET_COLUMNS, "position", sub_bucket.alias("cell"))
        .agg(F.sum("weight").alias("size"))
    )
    return _select_target_buckets(
        sub_buckets.withColumn("upto", F.sum("size").over(cumulative_window(window))),
        keys,
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    levels: Mapping[str, float],
    frequency: str | None = None,
    max_sort_rows: int = MAX_SORT_ROWS,
) -> DataFrame:
    """Compute a linearly interpolated quantile per named level for each group with finite values.

    The input is scanned two or three times, so it should be materialized or cheap to recompute. Group keys must
    not be null.
    """
    weight = lit(1) if frequency is None else col(frequency)
    values = df.select(
        *keys, col(value_col).cast("double").alias("value"), weight.alias("weight")
    )
    values = values.filter(is_finite(col("value")))
    targets = materialize(_locate_targets(values, keys, levels))
    n_targets, n_oversized = targets.agg(
        count("*"), count_if(col("size") > max_sort_rows)
    ).first()

    def broadcast_if_small(targets_df: DataFrame) -> DataFrame:
        return (
            broadcast(targets_df) if n_targets <= _MAX_BROADCAST_TARGETS else targets_df
        )

    if n_oversized:
        targets = _refine_targets(
            values,
            broadcast_if_small(targets),
            keys,
            _bucket_id(_COARSE),
            _bucket_id(_FINE),
        )
    bounds = _refine_targets(
        values,
        broadcast_if_small(targets),
        keys,
        _bucket_id(_FINE if n_oversized else _COARSE),
        col("value"),
    )

    def interpolate_quantile(name: str) -> Column:
        bound = when(col("level") == name, col("cell"))
        fraction = F.max(when(col("level") == name, col("fraction")))
        return (F.min(bound) + (F.max(bound) - F.min(bound)) * fraction).alias(name)

    return bounds.groupBy(*keys).agg(*map(interpolate_quantile, levels))


def summarize(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    levels: Mapping[str, float],
    aggregates: Mapping[str, Column],
    is_materialized: bool = False,
) -> DataFrame:
    """Compute standard aggregates and exact quantiles per group from a single evaluation of the input.

    Set `is_materialized` to skip the checkpoint when the input is cheap to derive from materialized data.
    """
    materialized = df if is_materialized else materialize(df)
    aggregated = materialized.groupBy(*keys).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return aggregated.join(
        exact_quantiles(materialized, keys, value_col, levels), list(keys), "left"
    )
