"""Deduplicate records, keeping the latest revision for each key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct


def revision_key(order_by: Sequence[str]) -> Column:
    return col(order_by[0]) if len(order_by) == 1 else struct(*order_by)


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order_by` values for each key. Tied rows must be exact duplicates.

    Uses an aggregation rather than a window, so partial aggregation reduces a key with millions of duplicates to
    one row per input partition before the shuffle.
    """
    revision = revision_key(order_by)
    return df.groupBy(*keys).agg(
        *(max_by(name, revision).alias(name) for name in df.columns if name not in keys)
    )
