"""Vector and matrix sums over a DataFrame. Result size depends on the model, never on the row count."""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, expr, lit, transform, zip_with

from cutline.execution import get_partition_count

# Maximum bytes of partial sums that a single process merges at once.
MERGE_BYTES = 128 * 2**20
_ROWS_PER_STEP = 2048


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def level_indices(values: pa.Array, levels: Sequence) -> np.ndarray:
    """Return each value's index in `levels`, which must contain every value."""
    level_to_index = {level: position for position, level in enumerate(levels)}
    encoded = values.dictionary_encode()
    return np.array(
        [level_to_index[level] for level in encoded.dictionary.to_pylist()], int
    )[encoded.indices.to_numpy()]


def parent_rows(lists: pa.Array) -> np.ndarray:
    """Return the parent row index of each element of the flattened lists."""
    return np.repeat(np.arange(len(lists)), lists.value_lengths())


def sum_by_parent(values: np.ndarray, parent_indices: np.ndarray) -> np.ndarray:
    """Sum flattened list values by parent row. The lists must be non-empty."""
    return np.add.reduceat(values, np.flatnonzero(np.diff(parent_indices, prepend=-1)))


def indicators(category: str, levels: list[str]) -> Column:
    """One-hot encode a categorical column as an array."""
    return transform(
        lit(levels).cast("array<string>"),
        lambda level: (level == col(category)).cast("double"),
    )


def sum_vectors(vector_col: str, width: int) -> Column:
    """Aggregate function: return the element-wise sum of an array column."""
    return expr(
        f"array({', '.join(f'sum({vector_col}[{index}])' for index in range(width))})"
    )


def dot(left: Column | str, right: Column | str) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def accumulate(
    df: DataFrame,
    shapes: Sequence[tuple[int, ...]],
    update_fn: Callable[..., None],
    merge_bytes: int = MERGE_BYTES,
) -> list[np.ndarray]:
    """Call `update_fn(batch, *totals)` for every Arrow batch on the executors and return the totals.

    Each task emits one partial result. These are merged by tree aggregation until few enough remain to collect.
    """
    end_offsets = np.cumsum([math.prod(shape) for shape in shapes])

    def unpack(buffer: np.ndarray) -> list[np.ndarray]:
        return [
            part.reshape(shape)
            for part, shape in zip(
                np.split(buffer, end_offsets[:-1]), shapes, strict=True
            )
        ]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = np.zeros(end_offsets[-1])
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_STEP):
                update_fn(batch.slice(start, _ROWS_PER_STEP), *unpack(buffer))
        yield pa.record_batch({"sums": [buffer.tobytes()]})

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partials = (
            np.frombuffer(part.as_buffer())
            for batch in batches
            for part in batch["sums"]
        )
        yield pa.record_batch(
            {"sums": [sum(partials, np.zeros(end_offsets[-1])).tobytes()]}
        )

    n_partitions = get_partition_count(df.sparkSession)
    fan_in = max(2, merge_bytes // (8 * int(end_offsets[-1])))
    partials_df = df.coalesce(n_partitions).mapInArrow(
        aggregate_partition, "sums binary"
    )
    while n_partitions > fan_in:
        n_partitions = math.ceil(n_partitions / fan_in)
        partials_df = partials_df.repartition(n_partitions).mapInArrow(
            merge_partials, "sums binary"
        )
    return unpack(
        sum(
            (np.frombuffer(row["sums"]) for row in partials_df.collect()),
            np.zeros(end_offsets[-1]),
        )
    )
