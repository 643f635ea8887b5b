"""Window functions for shares and ranks. Windows are partitioned by round or season and never span a whole table."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, exp, rank, try_divide


def whole(window: WindowSpec) -> WindowSpec:
    """Extend an ordered window's frame to the full partition, so totals reuse its sort and sum in a fixed order."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def average_rank(ordered_window: WindowSpec) -> Column:
    """Return the one-based rank, assigning tied rows the mean of their positions."""
    return (rank().over(ordered_window) + count("*").over(ordered_window)) / 2


def share_of_total(value: Column, window: WindowSpec) -> Column:
    """Divide the value by the window total, falling back to equal shares if the total is 0."""
    return coalesce(
        try_divide(value, F.sum(value).over(window)), 1 / count("*").over(window)
    )


def relative_weight(log_weight: Column, window: WindowSpec) -> Column:
    """Return exp(log_weight) relative to the window maximum, normalizing in log space to avoid overflow."""
    return exp(log_weight - F.max(log_weight).over(window))
