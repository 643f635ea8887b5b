"""Build the weekly panel from wide score sheets and compute metrics based only on judge scores."""

import re
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    count,
    count_if,
    cume_dist,
    dense_rank,
    expr,
    get,
    inline_outer,
    least,
    lit,
    posexplode_outer,
    struct,
    trim,
    when,
    zip_with,
)

from cutline.execution import repartition_by_keys
from cutline.functions import text
from cutline.functions.windows import average_rank, whole
from cutline.keys import CONTESTANT, NAME, ROUND
from cutline.operators.revisions import get_latest_records
from cutline.operators.scenarios import with_columns_evaluated_once
from cutline.sources.schemas import SCORE_COLUMN_PATTERN

# Maps home state spellings in the source sheets to the names used in the population table.
STATE_SPELLINGS = {
    "Washington D.C.": "District of Columbia",
    "Washington, D.C.": "District of Columbia",
    "New Hamshire": "New Hampshire",
}


def score_columns(columns: Iterable[str]) -> list[tuple[str, int, int]]:
    """Return (name, week, judge) for each column named like `week3_judge2_score`."""
    matches = (re.fullmatch(SCORE_COLUMN_PATTERN, column) for column in columns)
    parsed_columns = [
        (match[0], int(match[1]), int(match[2])) for match in matches if match
    ]
    if not parsed_columns:
        raise ValueError("the sheets have no column named like week1_judge1_score")
    return parsed_columns


def get_latest_sheets(sheets: DataFrame) -> DataFrame:
    """Return the latest sheet for each contestant, dropping sheets with a null season or name."""
    content = struct(
        *(name for name in sheets.columns if name not in CONTESTANT)
    ).alias("content")
    packed = sheets.filter(_has_key()).select(*CONTESTANT, "sheet_id", content)
    return get_latest_records(packed, CONTESTANT, ["sheet_id"]).select(
        *CONTESTANT, "content.*"
    )


def distinct_contestants(sheets: DataFrame) -> DataFrame:
    return sheets.filter(_has_key()).select(*CONTESTANT).distinct()


def _has_key() -> Column:
    return col("season").isNotNull() & col(NAME).isNotNull()


def _text_array(columns: Iterable[str]) -> Column:
    return expr(f"array({', '.join(f'string({column})' for column in columns)})")


def _explode_score_cells(sheets: DataFrame) -> DataFrame:
    columns, weeks, judges = zip(*score_columns(sheets.columns), strict=True)
    week, judge = (get(lit(list(numbers)), "position") for numbers in (weeks, judges))
    return (
        get_latest_sheets(
            sheets.select(*CONTESTANT, "sheet_id", _text_array(columns).alias("cells"))
        )
        .select(*CONTESTANT, posexplode_outer("cells").alias("position", "cell"))
        .select("season", week.alias("week"), NAME, judge.alias("judge"), "cell")
    )


def unpivot_scores(sheets: DataFrame) -> DataFrame:
    """Unpivot to one row per contestant and score column. Cells without a valid score become null."""
    return (
        _explode_score_cells(sheets)
        .withColumn("judge_score", text.mark(col("cell")))
        .drop("cell")
    )


def profile_scores(sheets: DataFrame) -> DataFrame:
    """Count nonzero, zero, blank or `N/A`, and unparseable scores in the latest sheets, by week and judge."""
    score = col("mark")
    is_blank = coalesce(trim("cell"), lit("")).isin("", "N/A")
    nonzero_score = when(score != 0, score)
    invalid_cell = when(score.isNull() & ~is_blank, col("cell"))
    return (
        _explode_score_cells(sheets)
        .withColumn("mark", text.mark(col("cell")))
        .groupBy("week", "judge")
        .agg(
            count("*").alias("n_sheets"),
            count(nonzero_score).alias("n_marks"),
            count_if(score == 0).alias("n_zeros"),
            count_if(is_blank).alias("n_blank"),
            count(invalid_cell).alias("n_unreadable"),
            F.min(invalid_cell).alias("unreadable_example"),
            F.min(nonzero_score).alias("lowest_mark"),
            F.max(nonzero_score).alias("highest_mark"),
        )
    )


def sheet_totals(sheets: DataFrame) -> DataFrame:
    """Return each contestant's latest sheet, with its score cells reduced to an array of weekly totals.

    Cells are summed before deduplication to reduce the amount of data shuffled.
    """
    columns_by_week = defaultdict(list)
    for column, week, _ in score_columns(sheets.columns):
        columns_by_week[week].append(column)
    totals = zip_with(
        lit(list(columns_by_week)),
        "cells",
        lambda week, scores: struct(
            week.alias("week"), text.sum_of_marks(scores).alias("judge_score_total")
        ),
    )
    return get_latest_sheets(
        with_columns_evaluated_once(
            sheets, cells=array(*map(_text_array, columns_by_week.values()))
        ).select(
            *CONTESTANT,
            "sheet_id",
            col("ballroom_partner").alias("pro_name"),
            "results",
            "placement",
            F.filter(totals, lambda week: week["judge_score_total"].isNotNull()).alias(
                "totals"
            ),
        )
    )


def panel_from_totals(totals: DataFrame) -> DataFrame:
    """Build the weekly panel from the output of `sheet_totals`, partitioned by season.

    Contestant rows are shuffled before being exploded into weeks. Downstream windows and aggregations whose keys
    include the season reuse that partitioning.
    """
    week = col("week")
    total = col("judge_score_total")
    exit_type = col("exit_type")
    active_weeks = F.filter("totals", lambda week: week["judge_score_total"] > 0)[
        "week"
    ]
    appearances = (
        repartition_by_keys(totals, "season")
        .withColumns(
            {
                "last_active_week": array_max(active_weeks),
                "exit_type": text.exit_type(col("results")),
                "elimination_week": text.announced_week(col("results")),
            }
        )
        .withColumn(
            "exit_week_inferred",
            when(exit_type != "unknown", least("elimination_week", "last_active_week")),
        )
        .select("*", inline_outer("totals"))
        .filter(week <= col("last_active_week"))
    )
    is_active = total > 0
    is_exit_week = week.eqNullSafe(col("exit_week_inferred"))
    # Inactive rows sort last, so they do not affect the ranks of active rows.
    rank_window = Window.partitionBy(*ROUND).orderBy(total.desc())
    round_total = (
        F.sum(when(is_active, text.to_fixed_point(total))).over(whole(rank_window))
        / text.UNITS_PER_MARK
    )
    return appearances.select(
        *ROUND,
        NAME,
        "pro_name",
        "results",
        "placement",
        total,
        "last_active_week",
        is_active.alias("active_flag"),
        exit_type,
        "elimination_week",
        "exit_week_inferred",
        (is_exit_week & (exit_type == "eliminated")).alias("eliminated_this_week"),
        (is_exit_week & (exit_type == "withdrew")).alias("withdrew_this_week"),
        round_total.alias("season_week_judge_total"),
        when(is_active, total / round_total).alias("judge_score_pct"),
        when(is_active, average_rank(rank_window)).alias("judge_rank"),
        count_if(is_active).over(whole(rank_window)).alias("n_active"),
    )


def build_panel(sheets: DataFrame) -> DataFrame:
    """Return one row per contestant and scored week, up to their last week with a positive total."""
    return panel_from_totals(sheet_totals(sheets))


def is_exit() -> Column:
    return col("eliminated_this_week") | col("withdrew_this_week")


def with_week_positions(panel: DataFrame) -> DataFrame:
    """Add a zero-based `week_index` and the season's `n_weeks`, including weeks with no active contestants."""
    season_window = Window.partitionBy("season").orderBy("week")
    return panel.withColumn(
        "week_index", dense_rank().over(season_window) - 1
    ).withColumn("n_weeks", F.max("week_index").over(whole(season_window)) + 1)


def contestant_attributes(sheets: DataFrame, population: DataFrame) -> DataFrame:
    """Each contestant's static attributes, with the home state's population for those from the United States."""

    def null_if_empty(column: str) -> Column:
        return text.empty_as_null(col(column)).alias(column)

    is_us = col("celebrity_homecountry_region").eqNullSafe("United States")
    return (
        get_latest_sheets(sheets)
        .withColumn("state_name", when(is_us, null_if_empty("celebrity_homestate")))
        .replace(STATE_SPELLINGS, subset="state_name")
        .join(population, "state_name", "left")
        .select(
            *CONTESTANT,
            col("ballroom_partner").alias("pro_name"),
            null_if_empty("celebrity_industry"),
            null_if_empty("celebrity_homestate"),
            null_if_empty("celebrity_homecountry_region"),
            "celebrity_age_during_season",
            null_if_empty("results"),
            "placement",
            is_us.alias("is_us"),
            col("population").alias("state_population_2020"),
        )
    )


def compute_attrition(panel: DataFrame) -> DataFrame:
    """Compute active and exit counts per round, and the fraction of the season's cast still competing."""
    round_counts = (
        panel.filter("active_flag")
        .groupBy(*ROUND)
        .agg(
            count("*").alias("n_active"),
            count_if("eliminated_this_week").alias("n_eliminated"),
            count_if("withdrew_this_week").alias("n_withdrew"),
            count_if(col("week") == col("last_active_week")).alias("n_last_seen"),
        )
    )
    # Each contestant has exactly one last active week, so these counts sum to the cast size.
    cast_size = F.sum("n_last_seen").over(Window.partitionBy("season"))
    return round_counts.withColumn("remaining_share", col("n_active") / cast_size).drop(
        "n_last_seen"
    )


def compute_merit(panel: DataFrame) -> DataFrame:
    """Compute each contestant's `tpi`: the mean fraction of active contestants with an equal or lower judge score."""
    score_percentile = cume_dist().over(
        Window.partitionBy(*ROUND).orderBy("judge_score_total")
    )
    return (
        panel.filter("active_flag")
        .withColumn("standing", score_percentile)
        .groupBy(*CONTESTANT)
        .agg(
            count("*").alias("n_weeks_active"),
            avg("judge_score_pct").alias("judge_score_pct_mean"),
            avg("standing").alias("tpi"),
        )
    )


def final_leaders(panel: DataFrame) -> DataFrame:
    """Return each season's final week, number of finalists and the finalist with the highest judge score."""
    leader_sort_key = struct(
        (-col("week")).alias("weeks_back"),
        (-col("judge_score_total")).alias("shortfall"),
        NAME,
        "n_active",
        "judge_score_pct",
    )
    return (
        panel.filter("active_flag")
        .groupBy("season")
        .agg(F.min(leader_sort_key).alias("leader"))
        .select(
            "season",
            (-col("leader.weeks_back")).alias("final_week"),
            col("leader.n_active").alias("n_finalists"),
            col(f"leader.{NAME}").alias("top_judge_final"),
            col("leader.judge_score_pct").alias("top_judge_pct"),
        )
    )
