"""Deterministic random numbers derived from a seed and a row's keys.

Unlike `rand`, they do not depend on partitioning or row order, so retried tasks produce the same values.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import cos, lit, log, shiftrightunsigned, sqrt, xxhash64


def random_stream(seed: int, namespace: str, *keys: Column | str) -> Column:
    """Return a non-negative random stream ID. Different namespaces and keys give independent streams."""
    return shiftrightunsigned(
        xxhash64(lit(seed).cast("bigint"), lit(namespace), *keys), 1
    )


def uniform(stream_id: Column | str, draw_index: Column | int = 1) -> Column:
    """Return the stream's sample at `draw_index`, uniformly distributed on the open interval (0, 1)."""
    return (
        shiftrightunsigned(xxhash64(stream_id, lit(draw_index).cast("int")), 12) + 0.5
    ) / 2.0**52


def normal(stream_id: Column | str, draw_index: Column) -> Column:
    """Return a standard normal sample using the Box-Muller transform. `draw_index` must be positive."""
    return sqrt(-2 * log(uniform(stream_id, draw_index))) * cos(
        math.tau * uniform(stream_id, -draw_index)
    )
