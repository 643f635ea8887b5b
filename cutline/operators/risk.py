"""Compute exit probabilities from vote shares.

Exits are sampled sequentially without replacement, with weights exp(danger / tau), where `danger` is the risk
score (Plackett, 1975).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    bool_and,
    col,
    collect_list,
    concat,
    desc,
    element_at,
    exp,
    get,
    getbit,
    least,
    lit,
    row_number,
    sequence,
    size,
    transform,
    when,
)

from cutline.functions.numeric import correlation, null_as_zero, zero_below
from cutline.functions.text import concat_names
from cutline.functions.windows import relative_weight, whole
from cutline.keys import NAME, VOTE
from cutline.operators.rules import percent_score, rank_score, elimination_window
from cutline.settings import EQUAL_WEIGHT, TEMPERATURE

# The exact probability of a set of k exits takes 2^k steps; rounds over this limit are flagged `too_many_exits`.
MAX_EXITS = 6
# An exiting contestant with e^200 times the weight of the survivors is drawn before them with probability 1, up to
# rounding error, so capping the ratio does not change the result.
MAX_LOG_ODDS = 200.0
_EPSILON = 1e-100


def round_status() -> Column:
    return (
        when(col("n_exit") > MAX_EXITS, "too_many_exits")
        .otherwise("ok")
        .alias("status")
    )


def _with_risk_score(shares: DataFrame, alpha: float) -> DataFrame:
    is_percent = col("mechanism") == "percent"
    blended = shares.withColumn(
        "blend", when(is_percent, percent_score(alpha)).otherwise(rank_score(alpha))
    )
    return blended.withColumn(
        "danger", when(is_percent, -col("blend")).otherwise(col("blend"))
    )


def first_exit_probabilities(
    shares: DataFrame, alpha: float = EQUAL_WEIGHT, tau: float = TEMPERATURE
) -> DataFrame:
    """Add each contestant's blended score (`blend`) and probability of exiting first (`exit_probability`)."""
    round_window = whole(Window.partitionBy(*VOTE).orderBy(desc("raw_share")))
    weighted = _with_risk_score(shares, alpha).withColumn(
        "weight", relative_weight(col("danger") / tau, round_window)
    )
    probability = col("weight") / F.sum("weight").over(round_window)
    return weighted.withColumn("exit_probability", zero_below(probability, _EPSILON))


def _with_weights(shares: DataFrame, alpha: float, tau: float) -> DataFrame:
    """Add the elimination order and sampling weights relative to the highest-risk surviving contestant."""
    window = elimination_window(col("danger"))
    max_survivor_risk = F.max(when(~col("is_exit"), col("danger"))).over(whole(window))
    weight = exp(least((col("danger") - max_survivor_risk) / tau, lit(MAX_LOG_ODDS)))
    return _with_risk_score(shares, alpha).withColumns(
        {"weight": weight, "place": row_number().over(window)}
    )


def _exit_set_probability_agg() -> Column:
    """Build an aggregate for the probability that a round's first draws are its observed exits, in any order.

    Uses dynamic programming over subsets: `probs[mask]` is the probability when only the exits in the bitmask
    `mask` remain to be drawn. Only positive terms are summed, so it is numerically stable when one weight dominates.
    """
    exit_weights = collect_list(
        when(col("is_exit") & (col("n_exit") <= MAX_EXITS), col("weight"))
    )
    survivor_weight = null_as_zero(F.sum(when(~col("is_exit"), col("weight"))))

    def sum_array(terms: Column) -> Column:
        return aggregate(terms, lit(0.0), lambda acc, term: acc + null_as_zero(term))

    def append_subset_prob(probs: Column, mask: Column) -> Column:
        def compute_draw_term(weight: Column, i: Column) -> Column:
            remaining_mask = mask - F.pow(lit(2), i).cast("int")
            return when(getbit(mask, i) == 1, weight * get(probs, remaining_mask))

        total_weight = survivor_weight + sum_array(
            transform(exit_weights, lambda w, i: w * getbit(mask, i))
        )
        return concat(
            probs,
            array(sum_array(transform(exit_weights, compute_draw_term)) / total_weight),
        )

    subset_masks = sequence(lit(1), F.pow(lit(2), size(exit_weights)).cast("int") - 1)
    probability = aggregate(
        subset_masks,
        array(lit(1.0)),
        append_subset_prob,
        lambda probs: zero_below(least(element_at(probs, -1), lit(1.0)), _EPSILON),
    )
    return when(col("n_exit") == 0, 1.0).when(col("n_exit") <= MAX_EXITS, probability)


def exit_set_probabilities(
    shares: DataFrame, alpha: float = EQUAL_WEIGHT, tau: float = TEMPERATURE
) -> DataFrame:
    """Compute the probability of the observed set of exits for each round and mechanism."""
    return (
        _with_weights(shares, alpha, tau)
        .groupBy(*VOTE, "n_active", "n_exit")
        .agg(round_status(), _exit_set_probability_agg().alias("set_probability"))
    )


def fit_diagnostics(
    shares: DataFrame, alpha: float = EQUAL_WEIGHT, tau: float = TEMPERATURE
) -> DataFrame:
    """Summarize share uncertainty and goodness of fit to the observed exits for each round and mechanism."""
    is_predicted_exit = col("place") <= col("n_exit")
    has_exits = col("n_exit") > 0
    return (
        _with_weights(shares, alpha, tau)
        .groupBy(*VOTE, "n_active", "n_exit")
        .agg(
            F.min("fan_share").alias("fan_share_min"),
            F.max("fan_share").alias("fan_share_max"),
            F.round(avg(col("share_p95") - col("share_p05")), 9).alias(
                "fan_share_width_mean"
            ),
            F.round(avg(col("index_p95") - col("index_p05")), 9).alias(
                "fan_index_width_mean"
            ),
            F.round(correlation(col("judge_rank"), col("fan_rank")), 9).alias(
                "judge_fan_rank_corr"
            ),
            concat_names(col(NAME), col("is_exit")).alias("observed_exit"),
            concat_names(col(NAME), is_predicted_exit).alias("pred_exit"),
            when(
                has_exits, bool_and(is_predicted_exit == col("is_exit")).cast("int")
            ).alias("match_pred"),
            when(has_exits, _exit_set_probability_agg()).alias("observed_exit_prob"),
        )
    )
