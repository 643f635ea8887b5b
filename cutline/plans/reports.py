"""Build the report tables for a study's figures from its stored results, without rerunning any stages."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cutline.execution import collect_levels, run_concurrently
from cutline.operators import (
    comparison,
    effects,
    estimates,
    inference,
    outcomes,
    tradeoffs,
)
from cutline.sources.results import ResultFolder
from cutline.sources.schemas import WEEKS

REPORTS = (
    "uncertainty_matrix",
    "inferred_shares_side_by_side",
    "rule_deltas",
    "controversial_seasons",
    "divergence_trend",
    "effect_comparison",
    "age_effect_curve",
    "rule_tradeoffs",
    "target_zone_rates",
    "rule_consistency",
)


def _report_builders(study: ResultFolder) -> dict[str, Callable[[], DataFrame]]:
    panel, shares, rounds = map(
        study.read, ("weekly_panel", "fan_share_inference", "fan_share_uncertainty")
    )
    seasons = study.read("rule_comparison_by_season")
    coefficients = study.read("attribute_effects")
    scores = study.read("rule_design_evaluation")
    percent_rounds = rounds.filter(col("mechanism") == "percent")
    weeks = sorted({*WEEKS, *collect_levels(percent_rounds, "week")})
    return {
        "uncertainty_matrix": lambda: inference.uncertainty_matrix(
            percent_rounds, weeks
        ),
        "inferred_shares_side_by_side": lambda: inference.pair_mechanisms(
            shares, rounds
        ),
        "rule_deltas": lambda: comparison.headline_deltas(seasons),
        "controversial_seasons": lambda: comparison.score_controversy(seasons),
        "divergence_trend": lambda: comparison.divergence_trend(seasons),
        "effect_comparison": lambda: effects.judges_against_fans(coefficients),
        "age_effect_curve": lambda: effects.age_curve(coefficients),
        "rule_tradeoffs": lambda: tradeoffs.bands(
            scores, outcomes.bootstrap_merit_se()
        ),
        "target_zone_rates": lambda: tradeoffs.target_zone(scores),
        "rule_consistency": lambda: tradeoffs.consistency(scores),
        "example_rounds": lambda: inference.stored_examples(
            shares, percent_rounds
        ).drop("mechanism"),
        "divergent_contestants": lambda: estimates.find_divergent_appearances(
            panel, estimates.from_posterior(shares)
        ),
    }


def write_reports(study: ResultFolder, report_folder: ResultFolder) -> None:
    """Write all report tables concurrently. If a study table is missing, nothing is written."""

    def make_writer(
        name: str, builder: Callable[[], DataFrame]
    ) -> Callable[[], DataFrame]:
        return lambda: report_folder.write(name, builder())

    run_concurrently(
        study.spark,
        [
            make_writer(name, builder)
            for name, builder in _report_builders(study).items()
        ],
    )
