"""Data quality checks for a stored panel. Issues are reported, never repaired."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    isnan,
    lit,
    struct,
    when,
)

from cutline.functions.numeric import null_as_zero
from cutline.keys import CONTESTANT, ROUND

SHARE_TOLERANCE = 1e-6
EXIT_FLAGS = {"eliminated": "eliminated_this_week", "withdrew": "withdrew_this_week"}


def _issue_codes(conditions: dict[str, Column]) -> Column:
    return concat_ws(
        "|", *(when(condition, code) for code, condition in conditions.items())
    ).alias("issues")


def check_rounds(panel: DataFrame, tolerance: float = SHARE_TOLERANCE) -> DataFrame:
    """Check that each round's `n_active` is correct and that its active contestants' judge shares sum to one."""
    is_active = col("active_flag")
    share = col("judge_score_pct")
    is_share_missing = share.isNull() | isnan(share)
    totals = {
        "n_rows": count("*"),
        "n_active_sum": count_if(is_active),
        "pct_sum_active": null_as_zero(
            F.sum(when(is_active & ~is_share_missing, share))
        ),
        "n_pct_nan_active": count_if(is_active & is_share_missing),
        "n_eliminated_flags": count_if("eliminated_this_week"),
        "n_withdrew_flags": count_if("withdrew_this_week"),
    }
    reported_count = col("n_active")
    reported_mode = F.min(
        when(reported_count.isNotNull(), struct(-col("n_rows"), reported_count))
    )["n_active"]
    rounds = (
        panel.groupBy(*ROUND, reported_count)
        .agg(*(total.alias(name) for name, total in totals.items()))
        .groupBy(*ROUND)
        .agg(
            *(F.sum(name).alias(name) for name in totals),
            reported_mode.cast("int").alias("n_active_reported"),
            count("*").alias("n_active_nunique"),
        )
        .withColumn(
            "pct_abs_err",
            when(col("n_active_sum") > 0, F.round(F.abs(col("pct_sum_active") - 1), 9)),
        )
    )
    return rounds.select(
        *ROUND,
        "n_rows",
        "n_active_sum",
        "n_active_reported",
        "n_active_nunique",
        "pct_sum_active",
        "pct_abs_err",
        "n_pct_nan_active",
        "n_eliminated_flags",
        "n_withdrew_flags",
        _issue_codes(
            {
                "n_active_not_constant": col("n_active_nunique") > 1,
                "n_active_mismatch": ~col("n_active_reported").eqNullSafe(
                    col("n_active_sum")
                ),
                "judge_score_pct_sum_not_1": col("pct_abs_err") > tolerance,
                "judge_score_pct_nan_on_active": col("n_pct_nan_active") > 0,
            }
        ),
    )


def check_contestants(panel: DataFrame) -> DataFrame:
    """Check that each contestant who exited has exactly one exit flag, with the correct type and week."""
    constant_cols = [
        "exit_type",
        "elimination_week",
        "exit_week_inferred",
        "last_active_week",
    ]
    reported_week = col("elimination_week")
    inferred_week = col("exit_week_inferred")
    summary = panel.groupBy(*CONTESTANT).agg(
        *(
            when(F.min(name) == F.max(name), F.min(name)).alias(name)
            for name in constant_cols
        ),
        count("*").alias("n_rows"),
        *(count_if(flag).alias(f"n_{kind}_flags") for kind, flag in EXIT_FLAGS.items()),
        # These sets are bounded by the number of weeks in a season, regardless of duplicate rows.
        *(
            collect_set(when(col(flag), col("week"))).alias(f"{kind}_weeks")
            for kind, flag in EXIT_FLAGS.items()
        ),
    )
    has_exit_type = {kind: col("exit_type").eqNullSafe(kind) for kind in EXIT_FLAGS}
    flag_counts = {kind: col(f"n_{kind}_flags") for kind in EXIT_FLAGS}
    week_mismatch = {
        kind: ~array_contains(f"{kind}_weeks", inferred_week) for kind in EXIT_FLAGS
    }
    conditions = {
        **{
            f"expected_{kind}_flag_once": has_exit_type[kind] & (flag_counts[kind] != 1)
            for kind in EXIT_FLAGS
        },
        **{
            f"unexpected_{kind}_flag": ~has_exit_type[kind] & (flag_counts[kind] > 0)
            for kind in EXIT_FLAGS
        },
        **{
            f"{kind}_flag_not_on_exit_week_inferred": has_exit_type[kind]
            & week_mismatch[kind]
            for kind in EXIT_FLAGS
        },
        "exit_week_inferred_mismatch_results_week": (
            reported_week <= col("last_active_week")
        )
        & (reported_week != inferred_week),
    }
    return summary.select(
        *CONTESTANT,
        *constant_cols,
        "n_rows",
        *flag_counts.values(),
        _issue_codes(conditions),
    )


def summarize_issues(
    round_report: DataFrame, contestant_report: DataFrame
) -> DataFrame:
    """Count the checked and failed groups. Always returns one row, even for an empty panel."""
    is_round = col("is_round")
    has_issues = col("issues") != ""
    combined_report = round_report.select(
        lit(True).alias("is_round"), "issues", "pct_abs_err"
    ).unionByName(
        contestant_report.select(lit(False).alias("is_round"), "issues"),
        allowMissingColumns=True,
    )
    return combined_report.agg(
        count_if(is_round).alias("n_rounds"),
        count_if(is_round & has_issues).alias("n_bad_rounds"),
        count_if(~is_round).alias("n_contestants"),
        count_if(~is_round & has_issues).alias("n_bad_contestants"),
        F.max("pct_abs_err").alias("max_pct_abs_err"),
    )
