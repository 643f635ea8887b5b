"""Apply scoring rules to historical rounds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from cutline.functions.numeric import rounded_sort_key, blend
from cutline.keys import NAME, RULES, VOTE
from cutline.operators.scenarios import expand_scenarios
from cutline.operators.shares import compress
from cutline.settings import EQUAL_WEIGHT, require_known

SCORE_DECIMALS = 12
# Judge weights for the first and last week of a season under the dynamic rule.
FIRST_WEEK_WEIGHT, LAST_WEEK_WEIGHT = 0.35, 0.65


def percent_score(alpha: float | Column, fan_share_col: str = "fan_share") -> Column:
    """Return the weighted average of judge and fan shares; lower is worse."""
    return blend(col("judge_score_pct"), col(fan_share_col), alpha)


def rank_score(alpha: float) -> Column:
    """Return the weighted average of judge and fan ranks; higher is worse."""
    return blend(col("judge_rank"), col("fan_rank"), alpha)


def dynamic_weight(alpha: float | Column) -> Column:
    """Return a judge weight that increases linearly over the season, or `alpha` for a single-week season."""
    progress = try_divide("week_index", col("n_weeks") - 1)
    return coalesce(
        FIRST_WEEK_WEIGHT + (LAST_WEEK_WEIGHT - FIRST_WEEK_WEIGHT) * progress,
        lit(alpha),
    )


def elimination_window(risk_score: Column, *extra_keys: str) -> WindowSpec:
    """Return a window that orders each round by descending risk score, breaking ties by ascending name."""
    return Window.partitionBy(*VOTE, *extra_keys).orderBy(
        rounded_sort_key(risk_score, SCORE_DECIMALS).desc(), NAME
    )


def loses_judges_vote(window: WindowSpec) -> Column:
    """Flag the bottom-two contestant with the lower judge total, or the only contestant in a round."""
    sort_key = struct("judge_score_total", NAME)
    position = row_number().over(window)
    opponent_key = when(position == 1, lead(sort_key).over(window)).otherwise(
        lag(sort_key).over(window)
    )
    return (position <= 2) & coalesce(sort_key < opponent_key, lit(True))


def _score_by_rule(
    shares: DataFrame, rules: Sequence[str], alpha: float, dynamic_alpha: float | Column
) -> DataFrame:
    """Replicate rows per rule, adding the rule's `score` and a risk score (`danger`, where higher is worse)."""
    require_known("rule", rules, RULES)
    scores = {
        "percent": percent_score(alpha),
        "rank": rank_score(alpha),
        "percent_judge_save": percent_score(alpha),
        "percent_sqrt": percent_score(alpha, "share_sqrt"),
        "percent_log": percent_score(alpha, "share_log"),
        "percent_cap": percent_score(alpha, "share_cap"),
        "dynamic_weight": percent_score(dynamic_alpha),
    }
    scored = expand_scenarios(
        compress(shares), [{"rule_name": rule, "score": scores[rule]} for rule in rules]
    )
    return scored.withColumn(
        "danger",
        when(col("rule_name") == "rank", col("score")).otherwise(-col("score")),
    )


def predict_exits(
    shares: DataFrame, rules: Sequence[str] = RULES, alpha: float = EQUAL_WEIGHT
) -> DataFrame:
    """Predict who exits each round under each rule, using the observed number of exits.

    `shares` must include the columns added by `with_week_positions`.
    """
    window = elimination_window(col("danger"), "rule_name")
    is_judge_save = (col("rule_name") == "percent_judge_save") & (col("n_exit") == 1)
    exit_order = when(is_judge_save, when(loses_judges_vote(window), 1)).otherwise(
        row_number().over(window)
    )
    return (
        _score_by_rule(
            shares.filter(col("n_exit") > 0), rules, alpha, dynamic_weight(alpha)
        )
        .withColumn("exit_order", exit_order)
        .filter(col("exit_order") <= col("n_exit"))
        .select(*VOTE, "rule_name", NAME, "exit_order", "score")
    )


def final_winners(
    shares: DataFrame, rules: Sequence[str] = RULES, alpha: float = EQUAL_WEIGHT
) -> DataFrame:
    """Select the winner among each season's observed finalists under each rule.

    `shares` must include the columns added by `with_week_positions`. The judges' save and dynamic weighting do not
    apply when selecting a winner.
    """
    finalists = shares.filter(col("week_index") == col("n_weeks") - 1)
    sort_key = struct(
        rounded_sort_key(col("danger"), SCORE_DECIMALS),
        col(NAME).alias("winner"),
        "score",
    )
    return (
        _score_by_rule(finalists, rules, alpha, alpha)
        .groupBy("season", "mechanism", "rule_name")
        .agg(F.min(sort_key).alias("best"))
        .select("season", "mechanism", "rule_name", "best.winner", "best.score")
    )
