"""Feature engineering for contestants, appearances and rule study results."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lit,
    log1p,
    pmod,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from cutline.execution import materialize
from cutline.functions.numeric import bin_label, interval_sd, null_as_zero, zero_below
from cutline.functions.windows import preceding_window, whole
from cutline.keys import APPEARANCE, CONTESTANT, MECHANISMS, ROUND, SCENARIO
from cutline.operators.comparison import POLICY, controversy_rate
from cutline.operators.outcomes import HEADLINE_METRICS
from cutline.settings import require_known

# Maps each era to its last season number (inclusive).
ERAS = {"early": 10, "mid": 20, "late": 30, "recent": 40}
RECORDED_FEATURES = [
    "judge_score_total",
    "judge_score_pct",
    "judge_rank",
    "n_active",
    "season_week_judge_total",
]
DERIVED_FEATURES = [
    "weeks_seen_prev",
    "judge_pct_cummean_prev",
    "judge_pct_cumstd_prev",
    "judge_pct_delta_prevmean",
    "judge_pct_z",
    "judge_rank_norm",
]
COMPARISON_MEASURES = [
    "n_weeks",
    "n_exit_weeks",
    "match_rate_percent",
    "match_rate_rank",
    "diff_weeks_percent_vs_rank",
    "mean_fan_share_observed",
    "mean_judge_pct_observed",
    "exit_rate",
    "controversy_rate",
]


def _with_season_no(df: DataFrame, pages: DataFrame) -> DataFrame:
    return df.join(pages.select("season", "season_no"), "season", "left")


def with_era(df: DataFrame, pages: DataFrame) -> DataFrame:
    era = bin_label(col("season_no"), 0, ERAS, "other")
    return _with_season_no(df, pages).select(*df.columns, era.alias("season_era"))


def with_fold(df: DataFrame, pages: DataFrame, n_folds: int | None = None) -> DataFrame:
    """Add a cross-validation `fold`: the season number, modulo `n_folds` if given, or 0 if the season has no page."""
    season_no = null_as_zero(col("season_no"))
    fold = season_no if n_folds is None else pmod(season_no, lit(n_folds))
    return _with_season_no(df, pages).select(*df.columns, fold.alias("fold"))


def _season_outcomes(
    panel: DataFrame, estimates: DataFrame, mechanism: str
) -> DataFrame:
    require_known("mechanism", [mechanism], MECHANISMS)
    valid_estimates = estimates.filter(
        (col("mechanism") == mechanism) & col("share_mean").isNotNull()
    )
    n_estimated = count("share_mean")
    variance = F.sum(
        null_as_zero(interval_sd(col("index_p05"), col("index_p95"), 0.9)) ** 2
    )
    return (
        panel.filter("active_flag")
        .join(valid_estimates, APPEARANCE, "left")
        .groupBy(*CONTESTANT)
        .agg(
            avg("judge_score_pct").alias("judge_score_pct_mean"),
            count("*").alias("n_weeks_active"),
            avg("share_mean").alias("fan_share_mean"),
            avg("index_mean").alias("fan_vote_index_mean"),
            try_divide(sqrt(variance), n_estimated).alias("fan_vote_index_sd_mean"),
            n_estimated.alias("n_weeks_estimated"),
        )
    )


def _covariates(attributes: DataFrame) -> DataFrame:
    age = col("celebrity_age_during_season").cast("double")
    return attributes.select(
        *CONTESTANT,
        "pro_name",
        col("celebrity_industry").alias("industry"),
        age.alias("age"),
        (age * age).alias("age_sq"),
        col("is_us").cast("int").alias("is_us"),
        log1p(null_as_zero(col("state_population_2020"))).alias("log_state_pop"),
    )


def contestant_dataset(
    panel: DataFrame, attributes: DataFrame, estimates: DataFrame, mechanism: str
) -> DataFrame:
    """Return covariates, judge share and fan index for each contestant with a partner, an industry and an estimate."""
    outcomes = _season_outcomes(panel, estimates, mechanism).filter(
        col("n_weeks_estimated") > 0
    )
    return (
        _covariates(attributes)
        .dropna(subset=["pro_name", "industry"])
        .join(outcomes, CONTESTANT)
    )


def contestant_inputs(
    panel: DataFrame, attributes: DataFrame, estimates: DataFrame, mechanism: str
) -> DataFrame:
    """Return the `contestant_dataset` inputs for all contestants, keeping nulls. Unscored contestants get 0 weeks."""
    count_cols = ["n_weeks_active", "n_weeks_estimated"]
    week_counts = _season_outcomes(panel, estimates, mechanism).select(
        *CONTESTANT, *count_cols
    )
    return (
        _covariates(attributes)
        .join(week_counts, CONTESTANT, "left")
        .fillna(0, count_cols)
    )


def exit_features(panel: DataFrame) -> DataFrame:
    """Build historical and current-week features and the label for each active appearance, excluding withdrawals."""
    share = col("judge_score_pct")
    round_window = whole(Window.partitionBy(*ROUND).orderBy(desc("judge_score_total")))
    history_window = preceding_window(Window.partitionBy(*CONTESTANT).orderBy("week"))
    history_mean = coalesce(avg(share).over(history_window), share)
    z_score = try_divide(
        share - avg(share).over(round_window),
        zero_below(stddev_samp(share).over(round_window)),
    )
    return (
        panel.filter(col("active_flag") & ~col("withdrew_this_week"))
        .withColumn("judge_pct_z", zero_below(null_as_zero(z_score)))
        .withColumns(
            {
                "label": col("eliminated_this_week").cast("int"),
                "weeks_seen_prev": count("*").over(history_window),
                "judge_pct_cummean_prev": history_mean,
                "judge_pct_cumstd_prev": zero_below(
                    null_as_zero(stddev_samp(share).over(history_window))
                ),
                "judge_pct_delta_prevmean": zero_below(share - history_mean),
                "judge_rank_norm": col("judge_rank") / col("n_active"),
            }
        )
        .select(*APPEARANCE, "label", "pro_name", *RECORDED_FEATURES, *DERIVED_FEATURES)
    )


def comparison_features(seasons: DataFrame, pages: DataFrame) -> DataFrame:
    """Derive rates and era for each comparison sweep row. `is_best` flags the best match per policy and per era."""
    rates = {
        "exit_rate": col("n_exit_weeks") / greatest("n_weeks", lit(1)),
        "controversy_rate": controversy_rate(),
    }
    join_keys = ["season", *POLICY]
    features = materialize(
        with_era(
            seasons.withColumns(rates).select(*join_keys, *COMPARISON_MEASURES), pages
        )
    )
    match_rate = col("match_rate_percent")
    sort_key = struct(
        -match_rate,
        "mechanism",
        ~col("count_withdraw_as_exit"),
        "season",
        "count_withdraw_as_exit",
    )
    best_matches = (
        features.groupingSets(
            [["count_withdraw_as_exit"], ["season_era"]],
            "count_withdraw_as_exit",
            "season_era",
        )
        .agg(
            when(count("*") > 1, F.min(when(match_rate.isNotNull(), sort_key))).alias(
                "best"
            )
        )
        .select(*(f"best.{column}" for column in join_keys), lit(True).alias("is_best"))
        .distinct()
    )
    # Safe to broadcast: at most one row for each of two policies and five eras.
    return features.join(broadcast(best_matches), join_keys, "left").withColumn(
        "is_best", col("is_best").isNotNull()
    )


def design_features(scores: DataFrame, pages: DataFrame) -> DataFrame:
    """Derive predictability, balance, robustness, an interaction term and the era for each scorecard row."""
    features = scores.select(
        *SCENARIO,
        "n_sims",
        *HEADLINE_METRICS,
        (col("champion_mode_prob") * (1 - col("champion_entropy"))).alias(
            "champion_predictability"
        ),
        (col("tpi_season_avg") * col("fan_vs_uniform_contrast")).alias(
            "system_balance"
        ),
        (1 - col("robust_fail_rate")).alias("robustness_score"),
        (col("alpha") * col("outlier_mult")).alias("alpha_outlier_interaction"),
    )
    return with_era(features, pages)
