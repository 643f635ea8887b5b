"""Published fan share estimates and their divergence from each other and from the judge shares.

An *estimates* table has one row per round, contestant and mechanism, with `share_mean`, `share_p05` and `share_p95`,
and their logit-scale equivalents `index_mean`, `index_p05` and `index_p95`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, try_divide, when

from cutline.functions.numeric import rounded_sort_key, correlation, logit, null_as_zero
from cutline.functions.windows import average_rank, whole
from cutline.keys import APPEARANCE, MECHANISMS, ROUND
from cutline.operators.revisions import get_latest_records

ESTIMATE_KEY = [*APPEARANCE, "mechanism"]
ESTIMATE_STATS = ("mean", "p05", "p95")


def get_latest_estimates(published: DataFrame) -> DataFrame:
    """Return the latest revision of each estimate, even if it is invalid. Values outside [0, 1] become null."""
    share_cols = [f"share_{stat}" for stat in ESTIMATE_STATS]
    latest = get_latest_records(
        published.filter(col("mechanism").isin(*MECHANISMS)),
        ESTIMATE_KEY,
        ["estimate_id"],
    )
    valid_shares = [
        when(col(column).between(0, 1), col(column)).alias(column)
        for column in share_cols
    ]
    return latest.select(*ESTIMATE_KEY, "estimate_id", *valid_shares)


def with_vote_index(estimates: DataFrame) -> DataFrame:
    return estimates.withColumns(
        {f"index_{stat}": logit(col(f"share_{stat}")) for stat in ESTIMATE_STATS}
    )


def from_posterior(posterior: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert inferred shares to the estimates schema. The vote index was computed per draw, so it is kept as is."""
    return posterior.select(
        *ESTIMATE_KEY,
        *(col(f"fan_share_{stat}").alias(f"share_{stat}") for stat in ESTIMATE_STATS),
        *(
            col(f"fan_vote_index_{stat}").alias(f"index_{stat}")
            for stat in ESTIMATE_STATS
        ),
        *extra_cols,
    )


def source_distance(estimates: DataFrame) -> DataFrame:
    """Compute total variation distance and rank correlation between the mechanisms for each round that has both."""
    mechanism_col = col("mechanism")
    pivoted = (
        estimates.repartition(*ROUND)
        .groupBy(*APPEARANCE)
        .agg(
            *(
                null_as_zero(
                    F.sum(when(mechanism_col == mechanism, col("share_mean")))
                ).alias(mechanism)
                for mechanism in MECHANISMS
            ),
            *(
                bool_or(mechanism_col == mechanism).alias(f"has_{mechanism}")
                for mechanism in MECHANISMS
            ),
        )
    )
    for mechanism in MECHANISMS:
        window = Window.partitionBy(*ROUND).orderBy(mechanism)
        normalized = null_as_zero(
            try_divide(mechanism, F.sum(mechanism).over(whole(window)))
        )
        pivoted = pivoted.withColumns(
            {
                f"{mechanism}_share": normalized,
                f"{mechanism}_rank": average_rank(window),
            }
        )
    return (
        pivoted.groupBy(*ROUND)
        .agg(
            count("*").alias("n_contestants"),
            F.round(
                F.sum(F.abs(col("percent_share") - col("rank_share"))) / 2, 9
            ).alias("tv_distance"),
            F.round(correlation(col("percent_rank"), col("rank_rank")), 9).alias(
                "rank_corr"
            ),
            (bool_or("has_percent") & bool_or("has_rank")).alias("has_both"),
        )
        .filter("has_both")
        .drop("has_both")
    )


def find_divergent_appearances(
    panel: DataFrame, estimates: DataFrame, low: float = 0.3, high: float = 0.7
) -> DataFrame:
    """Return appearances where the judge share is above `high` and the fan share is below `low`, or vice versa."""
    judge_share, fan_share, low_threshold, high_threshold = (
        rounded_sort_key(share, 12)
        for share in (col("judge_score_pct"), col("share_mean"), lit(low), lit(high))
    )
    favoured_by = when(
        (judge_share > high_threshold) & (fan_share < low_threshold), "judges"
    ).when((judge_share < low_threshold) & (fan_share > high_threshold), "fans")
    return (
        panel.filter("active_flag")
        .join(estimates.filter(col("mechanism") == "percent"), APPEARANCE)
        .select(
            *APPEARANCE,
            favoured_by.alias("favoured_by"),
            "judge_score_pct",
            "share_mean",
            "eliminated_this_week",
        )
        .filter(col("favoured_by").isNotNull())
    )
