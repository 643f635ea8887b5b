"""Trade-off reports that compare scoring rules using scorecard metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    row_number,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    var_samp,
)

from cutline.execution import broadcast_if_small, materialize
from cutline.functions.numeric import (
    Z_95,
    rounded_sort_key,
    null_as_zero,
    root_mean_square,
)
from cutline.keys import SCENARIO
from cutline.operators.outcomes import merit_se
from cutline.operators.pareto import mark_frontier
from cutline.operators.quantiles import summarize

_MAX_BROADCAST_RULES = 100_000
OBJECTIVES = ["champion_mode_prob", "robustness_score", "tpi_season_avg"]


def with_frontier(scores: DataFrame) -> DataFrame:
    """Flag Pareto-optimal scenarios as `on_frontier` using rounded, null-as-0 objectives (raw values in `measured`)."""
    objectives_df = scores.withColumn(
        "robustness_score", 1 - col("robust_fail_rate")
    ).select(
        *SCENARIO,
        struct(*OBJECTIVES).alias("measured"),
        *(F.round(null_as_zero(col(name)), 9).alias(name) for name in OBJECTIVES),
    )
    return mark_frontier(objectives_df, OBJECTIVES)


def select_frontier(flagged_scenarios: DataFrame) -> DataFrame:
    return flagged_scenarios.filter("on_frontier").select(*SCENARIO, *OBJECTIVES)


def frontier_summary(flagged_scenarios: DataFrame) -> DataFrame:
    return flagged_scenarios.groupBy("rule_name").agg(
        count("*").alias("n_configurations"),
        avg("measured.champion_mode_prob").alias("avg_predictability"),
        avg("measured.robustness_score").alias("avg_robustness"),
        avg("measured.tpi_season_avg").alias("avg_tpi"),
        count_if("on_frontier").alias("pareto_optimal_count"),
    )


def bands(scores: DataFrame, merit_std_error: Column | None = None) -> DataFrame:
    """Return merit, fan influence and failure rate with 95% bands, plus a robustness rank, per rule and shock size.

    `merit_std_error` is each row's standard error of merit. It defaults to the standard error of the trial mean.
    """
    merit_std_error = merit_se() if merit_std_error is None else merit_std_error
    failure_rate = col("robust_fail_rate")
    between_season_var = null_as_zero(
        try_divide(var_samp(failure_rate), count(failure_rate))
    )
    within_season_var = null_as_zero(avg(col("robust_fail_rate_se") ** 2))
    robustness_window = Window.partitionBy("outlier_mult").orderBy(
        rounded_sort_key(col("fail_mean"), 9).asc_nulls_last(), "rule_name"
    )
    return (
        scores.groupBy("rule_name", "outlier_mult")
        .agg(
            avg("tpi_season_avg").alias("tpi_mean"),
            (Z_95 * null_as_zero(avg(merit_std_error))).alias("tpi_band"),
            avg("fan_vs_uniform_contrast").alias("fan_mean"),
            (
                Z_95 * null_as_zero(root_mean_square(col("fan_vs_uniform_contrast_se")))
            ).alias("fan_band"),
            avg(failure_rate).alias("fail_mean"),
            (Z_95 * sqrt(between_season_var + within_season_var)).alias("fail_band"),
        )
        .withColumn("robustness_rank", row_number().over(robustness_window))
    )


def target_zone(
    scores: DataFrame,
    entropy_range: tuple[float, float] = (0.5, 0.8),
    min_merit: float = 0.7,
) -> DataFrame:
    """Return each rule's champion entropy quartiles and how often it meets both `entropy_range` and `min_merit`."""
    in_zone = F.round("champion_entropy", 9).between(*entropy_range) & (
        F.round("tpi_season_avg", 9) >= min_merit
    )
    return summarize(
        scores.select("rule_name", "champion_entropy", in_zone.alias("in_zone")),
        ["rule_name"],
        "champion_entropy",
        levels={"entropy_q1": 0.25, "entropy_median": 0.5, "entropy_q3": 0.75},
        aggregates={
            "n_rows": count("*"),
            "n_in_zone": count_if("in_zone"),
            "zone_rate": count_if("in_zone") / count("*"),
        },
    )


def consistency(scores: DataFrame) -> DataFrame:
    """Return merit's coefficient of variation per season and rule, with each rule's consistency across seasons."""
    metrics = {
        "tpi": "tpi_season_avg",
        "fan": "fan_vs_uniform_contrast",
        "robust": "robust_fail_rate",
    }
    merit_cv = try_divide(stddev_samp("tpi_season_avg"), avg("tpi_season_avg"))
    season_stats = materialize(
        scores.groupBy("season", "rule_name").agg(
            F.round(null_as_zero(merit_cv), 9).alias("tpi_cv"),
            *(avg(metric).alias(metric) for metric in metrics.values()),
        )
    )
    rule_stats = season_stats.groupBy("rule_name").agg(
        *(
            (1 / (stddev_samp(metric) + 0.01)).alias(f"{name}_consistency")
            for name, metric in metrics.items()
        )
    )
    joined = season_stats.join(
        broadcast_if_small(rule_stats, _MAX_BROADCAST_RULES), "rule_name"
    )
    return joined.select("season", "rule_name", "tpi_cv", *rule_stats.columns[1:])
