"""Backtests of the percent and rank rules against recorded exits, and the reports built on them.

With inferred shares, match rates measure in-sample fit rather than predictive accuracy, because the shares were
derived from the same exits.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    col,
    count,
    count_if,
    lit,
    regr_intercept,
    regr_slope,
    row_number,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from cutline.execution import materialize
from cutline.functions.numeric import correlation, null_as_zero, has_variation
from cutline.functions.text import concat_names
from cutline.functions.windows import whole
from cutline.keys import MECHANISMS, NAME, VOTE
from cutline.operators.rules import (
    loses_judges_vote,
    percent_score,
    rank_score,
    elimination_window,
)
from cutline.operators.scenarios import expand_scenarios
from cutline.settings import EQUAL_WEIGHT

POLICY = ["mechanism", "count_withdraw_as_exit"]
_RULE_VARIANTS = ("percent", "rank", "percent_judge_save", "rank_judge_save")
_MEANS = {
    f"mean_{label}_{exit_flag}": (column, exit_flag)
    for label, column in (("fan_share", "fan_share"), ("judge_pct", "judge_score_pct"))
    for exit_flag in ("observed", "pred_percent", "pred_rank")
}


def compare_rounds(
    shares: DataFrame,
    alpha: float = EQUAL_WEIGHT,
    count_withdraw_as_exit: Sequence[bool] = (True,),
) -> DataFrame:
    """Compare each rule's predicted exits with the observed exits per round, mechanism and withdrawal policy.

    Rankings do not depend on the policy, so each round is sorted once per rule before being expanded by policy.
    """
    windows = {
        "percent": elimination_window(-percent_score(alpha)),
        "rank": elimination_window(rank_score(alpha)),
    }
    ranked = shares.withColumns(
        {
            **{
                f"{rule}_place": row_number().over(window)
                for rule, window in windows.items()
            },
            **{
                f"{rule}_voted_off": loses_judges_vote(window)
                for rule, window in windows.items()
            },
            "n_eliminated": count_if("eliminated_this_week").over(
                whole(windows["percent"])
            ),
        }
    )
    policies = [
        {
            "count_withdraw_as_exit": include_withdrawals,
            "observed": col(
                "is_exit" if include_withdrawals else "eliminated_this_week"
            ),
            "k": col("n_exit" if include_withdrawals else "n_eliminated"),
        }
        for include_withdrawals in count_withdraw_as_exit
    ]
    k = col("k")
    has_exits = k > 0
    judge_save_applies = (k == 1) & (col("n_active") > 1)
    predictions = expand_scenarios(ranked, policies).withColumns(
        {
            **{
                f"pred_{rule}": when(has_exits, col(f"{rule}_place") <= k)
                for rule in windows
            },
            **{
                f"pred_{rule}_judge_save": when(
                    judge_save_applies, col(f"{rule}_voted_off")
                )
                for rule in windows
            },
        }
    )

    def exits_match(left: str, right: str) -> Column:
        return bool_and(col(left) == col(right)).cast("int")

    return predictions.groupBy(
        *VOTE, "count_withdraw_as_exit", "n_active", k.alias("n_exit")
    ).agg(
        concat_names(col(NAME), col("observed")).alias("observed_exit"),
        *(
            concat_names(col(NAME), col(f"pred_{variant}")).alias(
                f"pred_exit_{variant}"
            )
            for variant in _RULE_VARIANTS
        ),
        *(
            exits_match(f"pred_{variant}", "observed").alias(f"match_{variant}")
            for variant in _RULE_VARIANTS
        ),
        (1 - exits_match("pred_percent", "pred_rank")).alias("diff_percent_rank"),
        *(
            avg(when(col(exit_flag), col(column))).alias(name)
            for name, (column, exit_flag) in _MEANS.items()
        ),
        count_if("was_missing").alias("missing_fan_share_n"),
    )


def summarize_seasons(rounds: DataFrame) -> DataFrame:
    """Aggregate match rates per season, mechanism and policy over the rounds in which each rule applies."""
    n_exit = col("n_exit")
    return rounds.groupBy("season", *POLICY).agg(
        count("*").alias("n_weeks"),
        count_if(n_exit > 0).alias("n_exit_weeks"),
        count_if(n_exit == 1).alias("n_single_exit_weeks"),
        count_if(n_exit > 1).alias("n_multi_exit_weeks"),
        *(
            avg(f"match_{variant}").alias(f"match_rate_{variant}")
            for variant in _RULE_VARIANTS
        ),
        count_if(col("diff_percent_rank") == 1).alias("diff_weeks_percent_vs_rank"),
        *(avg(name).alias(name) for name in _MEANS),
        avg((col("missing_fan_share_n") > 0).cast("int")).alias(
            "missing_fan_share_week_rate"
        ),
        F.sum("missing_fan_share_n").alias("missing_fan_share_total"),
    )


def controversy_rate() -> Column:
    """Return the fraction of a season's exit weeks in which the two rules disagree, or 0 if it has no exit weeks."""
    return null_as_zero(try_divide("diff_weeks_percent_vs_rank", "n_exit_weeks"))


def _divergence() -> Column:
    return F.abs(col("mean_fan_share_observed") - col("mean_judge_pct_observed"))


def source_deltas(seasons: DataFrame) -> DataFrame:
    """Pivot each season's results by mechanism and compute the deltas. Expects a single withdrawal policy."""

    def pivot_value(mechanism: str, column: str) -> Column:
        return F.max(when(col("mechanism") == mechanism, col(column)))

    metric_cols = [
        *(f"match_rate_{variant}" for variant in _RULE_VARIANTS),
        "diff_weeks_percent_vs_rank",
        "missing_fan_share_total",
    ]
    return seasons.groupBy("season", "n_weeks", "n_exit_weeks").agg(
        *(
            pivot_value(mechanism, column).alias(f"{column}_fan_{mechanism}")
            for column in metric_cols
            for mechanism in MECHANISMS
        ),
        *(
            (pivot_value("percent", column) - pivot_value("rank", column)).alias(
                f"delta_{column}"
            )
            for column in ("match_rate_rank", "match_rate_percent_judge_save")
        ),
    )


def source_performance(seasons: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of the match and disagreement rates per mechanism."""
    rates = ("match_rate_percent", "match_rate_rank", "controversy_rate")
    agg_funcs = {"mean": avg, "std": stddev_samp}
    return (
        seasons.withColumn("controversy_rate", controversy_rate())
        .groupBy("mechanism")
        .agg(
            count("*").alias("n_rows"),
            *(
                func(rate).alias(f"{rate}_{name}")
                for rate in rates
                for name, func in agg_funcs.items()
            ),
        )
    )


def headline_deltas(seasons: DataFrame) -> DataFrame:
    """Return a one-row summary of rule disagreement and the effect of a judges' save on match rates."""

    def judge_save_delta(rule: str) -> Column:
        return col(f"match_rate_{rule}_judge_save") - col(f"match_rate_{rule}")

    return seasons.agg(
        count("*").alias("n_seasons"),
        avg("diff_weeks_percent_vs_rank").alias("diff_weeks_mean"),
        stddev_samp("diff_weeks_percent_vs_rank").alias("diff_weeks_std"),
        avg(controversy_rate()).alias("disagreement_rate_mean"),
        *(
            avg(judge_save_delta(rule)).alias(f"judge_save_delta_{rule}")
            for rule in ("percent", "rank")
        ),
    )


def score_controversy(
    seasons: DataFrame, n_controversial: int = 3, n_divergent: int = 10
) -> DataFrame:
    """Score each season by its mean absolute z-score across five metrics.

    Flags the top `n_controversial` seasons by score and the top `n_divergent` by weeks in which the rules disagree.
    """
    metrics = {
        "z_diff_weeks": col("diff_weeks_percent_vs_rank"),
        "z_match_percent": col("match_rate_percent"),
        "z_match_rank": col("match_rate_rank"),
        "z_judge_save": col("match_rate_percent")
        - col("match_rate_percent_judge_save"),
        "z_divergence": _divergence(),
    }
    season_metrics = materialize(
        seasons.select(
            "season", *(value.alias(name) for name, value in metrics.items())
        )
    )
    scaling_stats = season_metrics.agg(
        *(
            when(has_variation(col(name)), struct(avg(name), stddev_samp(name))).alias(
                name
            )
            for name in metrics
        )
    ).first()
    z_scores = {
        name: (
            null_as_zero((col(name) - mean_std[0]) / mean_std[1])
            if mean_std
            else lit(0.0)
        )
        for name, mean_std in scaling_stats.asDict().items()
    }
    score = F.round(sum(F.abs(z) for z in z_scores.values()) / len(z_scores), 9)

    def is_in_top_n(n: int, sort_col: Column) -> Column:
        top_rows = season_metrics.orderBy(sort_col.desc(), "season").limit(n).collect()
        return col("season").isin([row["season"] for row in top_rows])

    return season_metrics.select(
        "season",
        *(F.round(z, 9).alias(name) for name, z in z_scores.items()),
        score.alias("controversy_score"),
        is_in_top_n(n_controversial, score).alias("is_top_controversial"),
        is_in_top_n(n_divergent, col("z_diff_weeks")).alias("is_top_divergent"),
    )


def divergence_trend(seasons: DataFrame, extreme_weeks: int = 3) -> DataFrame:
    """Regress weeks of rule disagreement on the fan-judge share gap of exited contestants. Returns one row."""
    x = _divergence()
    y = col("diff_weeks_percent_vs_rank")
    return seasons.agg(
        count(x).alias("n_seasons"),
        count(when(y >= extreme_weeks, x)).alias("n_extreme_seasons"),
        when(has_variation(x), regr_slope(y, x)).alias("slope"),
        when(has_variation(x), regr_intercept(y, x)).alias("intercept"),
        when(has_variation(x), correlation(y, x)).alias("correlation"),
    )
