"""Compute the Pareto frontier (skyline) without comparing all pairs of rows.

A point can only be dominated by one that precedes it in descending lexicographic order (Chomicki et al., 2003).
The non-dominated points in a sorted prefix are therefore on the frontier and can prune most remaining candidates.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from cutline.execution import materialize, create_small_df, stack

POINTS_PER_STEP = 10_000


def _filter_not_dominated_by(
    points: np.ndarray, reference_points: np.ndarray
) -> np.ndarray:
    """Keep points that exceed each reference point on at least one objective. Exact matches are dropped."""
    for reference_point in reference_points:
        points = points[(points > reference_point).any(axis=1)]
    return points


def _skyline(points: np.ndarray) -> np.ndarray:
    remaining = points[np.lexsort(points.T[::-1])[::-1]]
    frontier = [points[:0]]
    while len(remaining):
        frontier.append(remaining[:1].copy())
        remaining = _filter_not_dominated_by(remaining, frontier[-1])
    return np.vstack(frontier)


def _prune(points: DataFrame, frontier_points: np.ndarray) -> DataFrame:
    """Drop known frontier points, the points they dominate, and points dominated within their own batch."""

    def prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            local_frontier = _skyline(
                _filter_not_dominated_by(
                    np.column_stack(batch.columns), frontier_points
                )
            )
            yield pa.record_batch(list(local_frontier.T), schema=batch.schema)

    return points.mapInArrow(prune_batches, points.schema)


def compute_pareto_frontier(
    df: DataFrame, objectives: Sequence[str], points_per_step: int = POINTS_PER_STEP
) -> DataFrame:
    """Return the distinct objective vectors on the frontier. Objectives must be non-null doubles; higher is better.

    Each iteration collects up to `points_per_step` candidates to the driver, until the frontier is complete.
    """
    schema = ", ".join(f"{name} double" for name in objectives)
    candidates = df.select(*objectives)
    frontier_points = np.empty((0, len(objectives)))
    chunks = []
    while True:
        candidates = materialize(_prune(candidates, frontier_points))
        top_candidates = (
            candidates.orderBy(*map(desc, objectives)).limit(points_per_step).collect()
        )
        frontier_points = _skyline(
            np.array(top_candidates, float).reshape(-1, len(objectives))
        )
        chunk = create_small_df(df.sparkSession, frontier_points.tolist(), schema)
        if len(top_candidates) < points_per_step:
            return stack([*chunks, chunk])
        chunks.append(materialize(chunk))


def mark_frontier(
    df: DataFrame, objectives: Sequence[str], points_per_step: int = POINTS_PER_STEP
) -> DataFrame:
    """Add `on_frontier`. Rows with equal objectives do not dominate each other, so they get the same flag."""
    df = materialize(df)
    frontier = compute_pareto_frontier(df, objectives, points_per_step).withColumn(
        "on_frontier", lit(True)
    )
    joined = df.join(frontier, list(objectives), "left")
    return joined.select(
        *df.columns, col("on_frontier").isNotNull().alias("on_frontier")
    )
