"""Numeric column expressions that propagate nulls and do not raise in ANSI mode."""

from collections.abc import Mapping
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    greatest,
    least,
    lit,
    log,
    log1p,
    regr_sxx,
    regr_sxy,
    regr_syy,
    rint,
    sqrt,
    try_divide,
    when,
)

# Width of the central 90% normal interval and half-width of the central 95% interval, in standard deviations.
WIDTH_90 = 3.2897072539
Z_95 = 1.96
SHARE_EPSILON = 1e-9
# Differences below this threshold are treated as floating-point summation error.
ROUNDING_TOLERANCE = 1e-12


def is_finite(value: Column) -> Column:
    return F.abs(value) < float("inf")


def clip(
    value: Column, lower: Column | float = 0.0, upper: Column | float = 1.0
) -> Column:
    """Clip the value to [lower, upper]. Return null for null, NaN and infinite values."""
    return when(is_finite(value), least(greatest(value, lit(lower)), lit(upper)))


def null_as_zero(value: Column) -> Column:
    return coalesce(value, lit(0))


def zero_below(value: Column, threshold: float = ROUNDING_TOLERANCE) -> Column:
    return when(F.abs(value) < threshold, 0.0).otherwise(value)


def rounded_sort_key(value: Column, decimals: int) -> Column:
    """Return a sort key rounded to `decimals` places, so that ties do not depend on summation order."""
    return rint(value * 10.0**decimals)


def logit(share: Column, eps: float = SHARE_EPSILON) -> Column:
    """Return the log odds of a share (the fan vote index), clipping the share to [eps, 1 - eps] to stay finite."""
    clipped = clip(share, eps, 1 - eps)
    return log(clipped) - log1p(-clipped)


def interval_sd(lower: Column, upper: Column, confidence_level: float) -> Column:
    """Return the standard deviation implied by a central normal interval at the given confidence level.

    The result is 0 if the bounds are inverted and null if either bound is null.
    """
    if not 0 < confidence_level < 1:
        raise ValueError(
            f"the level of an interval must lie between 0 and 1, got {confidence_level}"
        )
    width = {0.9: WIDTH_90, 0.95: 2 * Z_95}.get(
        confidence_level
    ) or 2 * NormalDist().inv_cdf((1 + confidence_level) / 2)
    return clip((upper - lower) / width, 0.0, float("inf"))


def blend(judge_score: Column, fan_score: Column, alpha: float | Column) -> Column:
    return judge_score * alpha + fan_score * (1 - alpha)


def proportion_se(proportion: Column, count: Column) -> Column:
    return sqrt(try_divide(proportion * (1 - proportion), count))


def root_mean_square(value: Column) -> Column:
    """Aggregate function: return the root mean square of the non-null values."""
    return sqrt(avg(value * value))


def correlation(left: Column, right: Column) -> Column:
    """Aggregate function: return the Pearson correlation of non-null pairs, or null if either column is constant."""
    return try_divide(
        regr_sxy(left, right), sqrt(regr_sxx(left, right) * regr_syy(left, right))
    )


def has_variation(value: Column) -> Column:
    """Aggregate function: return whether the values differ by more than the rounding tolerance."""
    return F.max(value) - F.min(value) > ROUNDING_TOLERANCE


def entropy(count: Column) -> Column:
    """Aggregate function: return the Shannon entropy -sum(p ln p) of label counts, given one row per label."""
    total = F.sum(count)
    return when(
        F.count(count) > 1, log(total) - F.sum(count * log(count)) / total
    ).otherwise(0.0)


def bin_label(
    value: Column,
    lower_edge: float,
    upper_edges: Mapping[str, float],
    default_label: str,
) -> Column:
    """Return the label of the right-closed bin containing the value, or `default_label` if there is none."""
    label = when(value <= lower_edge, default_label)
    for name, edge in upper_edges.items():
        label = label.when(value <= edge, name)
    return label.otherwise(default_label)
