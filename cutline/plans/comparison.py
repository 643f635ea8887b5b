"""Compare how well the percent rule, the rank rule and a judges' save reproduce the recorded exits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cutline.keys import MECHANISMS
from cutline.operators import comparison
from cutline.plans.inputs import Inputs
from cutline.settings import EQUAL_WEIGHT, ComparisonGrid, ComparisonSettings
from cutline.sources.results import ResultFolder


def _compare_rounds(inputs: Inputs, settings: ComparisonSettings) -> DataFrame:
    shares = inputs.shares([settings.mechanism])
    return comparison.compare_rounds(
        shares, settings.alpha, [settings.count_withdraw_as_exit]
    )


def _summarize_seasons(
    spark: SparkSession, data_dir: str, settings: ComparisonSettings
) -> DataFrame:
    return comparison.summarize_seasons(
        _compare_rounds(Inputs(spark, data_dir), settings)
    )


def sweep_seasons(
    inputs: Inputs, grid: ComparisonGrid = ComparisonGrid(), alpha: float = EQUAL_WEIGHT
) -> DataFrame:
    rounds = comparison.compare_rounds(
        inputs.shares(grid.mechanisms), alpha, grid.count_withdraw_as_exit
    )
    return comparison.summarize_seasons(rounds)


def rule_comparison_by_round(
    spark: SparkSession,
    data_dir: str,
    settings: ComparisonSettings = ComparisonSettings(),
) -> DataFrame:
    """Return each rule's predicted exits per round and whether they match the recorded exits."""
    return _compare_rounds(Inputs(spark, data_dir), settings).drop(*comparison.POLICY)


def write_comparison(
    inputs: Inputs, results: ResultFolder, settings: ComparisonSettings
) -> DataFrame:
    rounds = comparison.compare_rounds(
        inputs.shares(MECHANISMS), settings.alpha, [settings.count_withdraw_as_exit]
    )
    seasons = comparison.summarize_seasons(
        results.write("rule_comparison_by_round", rounds)
    )
    filtered = seasons.filter(col("mechanism") == settings.mechanism).withColumn(
        "alpha", lit(settings.alpha)
    )
    tables = {
        "rule_comparison_by_season": filtered,
        "estimate_source_deltas": comparison.source_deltas(seasons),
    }
    return results.write_all(tables)["rule_comparison_by_season"].drop(
        "alpha", *comparison.POLICY
    )


def rule_comparison_by_season(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ComparisonSettings = ComparisonSettings(),
) -> DataFrame:
    """Write each rule's match rate against the recorded exits and how often the rules disagree, per season.

    The stored table includes the run parameters. Also writes `rule_comparison_by_round` for both mechanisms, and
    `estimate_source_deltas` with the differences between them.
    """
    return write_comparison(
        Inputs(spark, data_dir), ResultFolder(spark, output_dir), settings
    )


def write_comparison_sweep(
    inputs: Inputs, results: ResultFolder, grid: ComparisonGrid, alpha: float
) -> DataFrame:
    return results.write("rule_comparison_sweep", sweep_seasons(inputs, grid, alpha))


def rule_comparison_sweep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: ComparisonGrid = ComparisonGrid(),
) -> DataFrame:
    """Write the season comparison for every estimate mechanism and withdrawal policy to a single table."""
    return write_comparison_sweep(
        Inputs(spark, data_dir), ResultFolder(spark, output_dir), grid, EQUAL_WEIGHT
    )


def estimate_source_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's rule results under both estimate mechanisms side by side, with their differences."""
    grid = ComparisonGrid(count_withdraw_as_exit=(True,))
    return comparison.source_deltas(sweep_seasons(Inputs(spark, data_dir), grid))


def estimate_source_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return match and disagreement rates across all seasons for each estimate mechanism."""
    return comparison.source_performance(sweep_seasons(Inputs(spark, data_dir)))


def rule_deltas(
    spark: SparkSession,
    data_dir: str,
    settings: ComparisonSettings = ComparisonSettings(),
) -> DataFrame:
    """Return summary metrics: how often the two rules disagree, and the effect of a judges' save."""
    return comparison.headline_deltas(_summarize_seasons(spark, data_dir, settings))


def controversial_seasons(
    spark: SparkSession,
    data_dir: str,
    settings: ComparisonSettings = ComparisonSettings(),
) -> DataFrame:
    """Score how unusual each season's rule results are, and flag the most controversial and most rule-sensitive."""
    return comparison.score_controversy(_summarize_seasons(spark, data_dir, settings))


def divergence_trend(
    spark: SparkSession,
    data_dir: str,
    settings: ComparisonSettings = ComparisonSettings(),
) -> DataFrame:
    """Measure whether the rules disagree more in seasons where fans and judges diverge on exiting contestants."""
    return comparison.divergence_trend(_summarize_seasons(spark, data_dir, settings))
