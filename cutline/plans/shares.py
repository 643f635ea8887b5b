"""Clean published fan share estimates, join them to rounds, and analyze them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cutline.keys import APPEARANCE, SHOCK_MODES
from cutline.operators import distributions, estimates, risk, shares
from cutline.plans.inputs import Inputs
from cutline.settings import DEFAULT_SEED, SHOCK_SIZES, Shock
from cutline.sources.tables import read_table


def current_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest revision of each published estimate, with invalid values set to null."""
    return estimates.get_latest_estimates(
        read_table(spark, data_dir, "share_estimates")
    )


def round_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active contestant's fan share (imputed if missing, normalized per round) and rank per mechanism."""
    judge_cols = ["judge_score_total", "judge_score_pct", "judge_rank", "n_active"]
    shares_df = Inputs(spark, data_dir).shares()
    return shares_df.select(
        *estimates.ESTIMATE_KEY,
        *judge_cols,
        "is_exit",
        "was_missing",
        "fan_share",
        "fan_rank"
    )


def exit_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contestant's probability of being the first to exit in each week."""
    probabilities = risk.first_exit_probabilities(Inputs(spark, data_dir).shares())
    return probabilities.select(*estimates.ESTIMATE_KEY, "blend", "exit_probability")


def exit_set_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability of each round's recorded exits given the estimated shares."""
    return risk.exit_set_probabilities(Inputs(spark, data_dir).shares())


def share_fit_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-round diagnostics of the estimates' precision and their fit to the recorded exits."""
    return risk.fit_diagnostics(Inputs(spark, data_dir).shares())


def estimate_source_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-round distance between the estimates under the percent and rank mechanisms."""
    return estimates.source_distance(current_estimates(spark, data_dir))


def compressed_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each round's shares under square root, log and cap transforms that reduce the favourite's lead."""
    compressed = shares.compress(Inputs(spark, data_dir).shares(["percent"]))
    return compressed.select(
        *APPEARANCE, "fan_share", "share_sqrt", "share_log", "share_cap"
    )


def imputed_shares(
    spark: SparkSession,
    data_dir: str,
    replicates: int = 50,
    sigma_scale: float = 1.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample share vectors from the estimates' intervals to propagate their uncertainty downstream."""
    return shares.impute(
        Inputs(spark, data_dir).shares(["percent"]), replicates, sigma_scale, seed
    ).drop("mechanism")


def shocked_shares(
    spark: SparkSession,
    data_dir: str,
    sizes: Sequence[float] = SHOCK_SIZES,
    target: str = "lowest",
    name: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each round's shares after boosting one contestant's votes, for all three shock modes and each size.

    `target` is the `lowest` scoring contestant, the `named` one, or a seeded draw from the bottom three (`bottom_k`).
    """
    shocks = [Shock(mode, size, target, name) for mode in SHOCK_MODES for size in sizes]
    return shares.shock(Inputs(spark, data_dir).shares(["percent"]), shocks, seed).drop(
        "mechanism"
    )


def divergent_contestants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weeks in which judges and fans gave a contestant opposing ratings."""
    inputs = Inputs(spark, data_dir)
    return estimates.find_divergent_appearances(inputs.panel, inputs.estimates)


def share_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Return a histogram of the current estimates for each mechanism."""
    return distributions.histogram(
        current_estimates(spark, data_dir), ["mechanism"], "share_mean", bins
    )


def share_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, spread and exact quantiles of the estimates per mechanism and week."""
    estimates_df = current_estimates(spark, data_dir).withColumnRenamed(
        "share_mean", "share"
    )
    return distributions.describe(estimates_df, ["mechanism", "week"], "share")
