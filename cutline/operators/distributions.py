"""Histograms and summary statistics of a column within groups of any size."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    map_from_entries,
    sequence,
    size,
    stddev_samp,
    struct,
    transform,
    try_element_at,
    when,
)

from cutline.execution import broadcast_if_small, materialize
from cutline.functions.numeric import rounded_sort_key, null_as_zero
from cutline.operators.quantiles import summarize
from cutline.settings import require_positive

QUANTILES = {"q05": 0.05, "q25": 0.25, "q50": 0.5, "q75": 0.75, "q95": 0.95}
_MAX_BROADCAST_EDGES = 1_000_000


def histogram(rows: DataFrame, by: Sequence[str], value: str, bins: int) -> DataFrame:
    """Compute an equal-width histogram from each group's minimum to its maximum, including empty bins.

    Bins include their lower edge, and the last bin also includes its upper edge. Values and edges are rounded to
    nine decimal places before comparison.
    """
    require_positive("bins", bins)
    all_not_null = reduce(and_, (col(column).isNotNull() for column in (*by, value)))
    value_counts = materialize(rows.filter(all_not_null).groupBy(*by, value).count())
    margin = when(F.min(value) == F.max(value), 0.5).otherwise(0.0)
    ranges = value_counts.groupBy(*by).agg(
        (F.min(value) - margin).alias("low"), (F.max(value) + margin).alias("high")
    )

    def bin_edge(index: Column) -> Column:
        return col("low") + (col("high") - col("low")) * index / bins

    bin_numbers = sequence(lit(1), lit(bins))
    bin_no = col("bin_no")
    upper_edges = transform(
        bin_numbers, lambda index: rounded_sort_key(bin_edge(index), 9)
    )
    bin_index = size(F.filter("edges", lambda edge: edge <= col("rounded")))
    return (
        value_counts.withColumn("rounded", rounded_sort_key(col(value), 9))
        .join(
            broadcast_if_small(
                ranges.withColumn("edges", upper_edges), _MAX_BROADCAST_EDGES // bins
            ),
            list(by),
        )
        .groupBy(*by, "low", "high", least(bin_index + 1, lit(bins)).alias("bin_no"))
        .agg(F.sum("count").alias("count"))
        .groupBy(*by, "low", "high")
        .agg(map_from_entries(collect_list(struct(bin_no, "count"))).alias("counts"))
        .withColumn("bin_no", explode(bin_numbers))
        .select(
            *by,
            bin_no,
            bin_edge(bin_no - 1).alias("bin_low"),
            bin_edge(bin_no).alias("bin_high"),
            null_as_zero(try_element_at("counts", bin_no)).alias("n_values"),
        )
    )


def describe(rows: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Compute the count, mean, sample stddev, min, max and exact quantiles for each group with non-null values."""
    agg_funcs = {"avg": avg, "std": stddev_samp, "min": F.min, "max": F.max}
    aggregates = {
        "n_values": count("*"),
        **{f"{value}_{name}": func(value) for name, func in agg_funcs.items()},
    }
    return summarize(
        rows.select(*by, value).filter(col(value).isNotNull()),
        by,
        value,
        QUANTILES,
        aggregates,
    )
