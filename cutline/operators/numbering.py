"""Assign globally ordered row indexes without moving all rows to a single partition."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id, shiftright

from cutline.execution import materialize

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_INDEX_BITS = 33


def add_row_index(
    df: DataFrame, order_by: Sequence[str], index_col: str
) -> tuple[DataFrame, int]:
    """Add a zero-based row index in sort order (nulls first) and return the materialized DataFrame and row count.

    Each task sorts and indexes one range partition, and only the partition sizes are collected. Tied rows land in
    the same partition and are indexed in arbitrary order. `df` is evaluated twice, so it should be materialized or
    cheap to compute.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = materialize(
        partitioned.withColumn(index_col, monotonically_increasing_id())
    )
    partition_id = shiftright(index_col, _ROW_INDEX_BITS).cast("int")
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = np.cumsum([0, *(sizes.get(i, 0) for i in range(max(sizes, default=0)))])
    return indexed.withColumn(
        index_col, lit(offsets)[partition_id] + col(index_col) % 2**_ROW_INDEX_BITS
    ), sum(sizes.values())
