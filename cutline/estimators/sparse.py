"""Sparse vector columns, stored as arrays of (`index`, `value`) structs sorted by index with zeros omitted.

Sums and cross products are plain aggregations over the entries. Their cost scales with the number of nonzero
entries, regardless of the cardinality of a categorical column.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    inline,
    lit,
    map_from_entries,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from cutline.estimators.sums import parent_rows
from cutline.functions.numeric import null_as_zero

# Maximum number of dense matrix elements held in one process (256 MB).
MAX_MATRIX_ELEMENTS = 2**25


def entry(index: Column | int, value: Column | float = 1.0) -> Column:
    return struct(
        lit(index).cast("int").alias("index"), lit(value).cast("double").alias("value")
    )


def _present(entries: Column) -> Column:
    return F.filter(entries, lambda x: x["index"].isNotNull() & (x["value"] != 0))


def sparse_vector(*entries: Column) -> Column:
    """Build a sparse vector, dropping null indices and null or zero values. Entries must be sorted by index."""
    return _present(array(*entries))


def from_dense(values: Column | str, start_index: int) -> Column:
    """Convert a dense array to a sparse vector with indices starting at `start_index`."""
    return _present(transform(values, lambda value, i: entry(start_index + i, value)))


def dense_slice(vector_col: str, indices: range) -> Column:
    """Return the values in a range of indices as a dense array."""
    value_map = map_from_entries(
        F.filter(vector_col, lambda x: x["index"].between(indices[0], indices[-1]))
    )
    return array(
        *(null_as_zero(try_element_at(value_map, lit(index))) for index in indices)
    )


def scale_vector(vector_col: str, factor: Column) -> Column:
    return transform(vector_col, lambda x: entry(x["index"], x["value"] * factor))


def sum_sparse(df: DataFrame, group_cols: Sequence[str], vector_col: str) -> DataFrame:
    """Sum vectors per group. Partial aggregation reduces each group to its distinct indices before the shuffle."""
    return (
        df.select(*group_cols, inline(vector_col))
        .groupBy(*group_cols, "index")
        .agg(F.sum("value").alias("value"))
        .groupBy(*group_cols)
        .agg(sort_array(collect_list(struct("index", "value"))).alias(vector_col))
    )


def cross_products(
    df: DataFrame,
    vector_col: str,
    group_cols: Sequence[str] = (),
    weight: Column | float = 1.0,
    outcomes_from: int | None = None,
) -> DataFrame:
    """Return the upper triangle of each group's weighted Gram matrix as `left`, `right` and `product`.

    Index pairs that never co-occur are omitted. Indices at or above `outcomes_from` are outcomes. Each is multiplied
    only with itself and the predictors, so the cost is linear in the number of outcomes.
    """
    position = col("place")
    left_entry = col("first")
    right_entry = col("second")
    slice_length = size(vector_col) - position
    if outcomes_from is not None:
        slice_length = when(
            left_entry["index"] < outcomes_from, slice_length
        ).otherwise(1)
    return (
        df.select(
            *group_cols,
            vector_col,
            lit(weight).alias("weight"),
            posexplode(vector_col).alias("place", "first"),
        )
        .select(
            *group_cols,
            "weight",
            left_entry,
            explode(F.slice(vector_col, position + 1, slice_length)).alias("second"),
        )
        .groupBy(
            *group_cols,
            left_entry["index"].alias("left"),
            right_entry["index"].alias("right"),
        )
        .agg(
            F.sum(col("weight") * left_entry["value"] * right_entry["value"]).alias(
                "product"
            )
        )
    )


def check_matrix_size(width: int, n_matrices: int = 1) -> None:
    """Raise ValueError if the square matrices would exceed the per-process size limit."""
    if n_matrices * width**2 > MAX_MATRIX_ELEMENTS:
        raise ValueError(
            f"{n_matrices} matrices of {width} by {width} exceed the {MAX_MATRIX_ELEMENTS} numbers that a fit holds"
        )


def symmetric_matrix(products: pa.Table, width: int) -> np.ndarray:
    """Build a dense symmetric matrix from collected `cross_products`. Negative indices count from the end."""
    left, right, product = (
        products[name].to_numpy() for name in ("left", "right", "product")
    )
    matrix = np.zeros((width, width))
    matrix[left, right] = matrix[right, left] = product
    return matrix


def densify(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert a batch of sparse vectors to a dense matrix with one row per vector."""
    entries = vectors.flatten()
    matrix = np.zeros((len(vectors), width))
    matrix[parent_rows(vectors), entries.field("index").to_numpy()] = entries.field(
        "value"
    ).to_numpy()
    return matrix
