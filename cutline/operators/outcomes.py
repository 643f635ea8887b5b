"""Evaluate scoring rules from simulated trials: win frequency, winner merit and robustness to attacks.

Trials are pre-aggregated into counts, so a scenario's downstream cost depends on its number of distinct outcomes
rather than its number of trials.
"""

from collections.abc import Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    arrow_udf,
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    lit,
    map_from_entries,
    percentile,
    pmod,
    posexplode,
    shiftright,
    sort_array,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    var_samp,
    when,
)

from cutline.execution import repartition_by_keys
from cutline.functions.numeric import (
    Z_95,
    clip,
    entropy,
    interval_sd,
    null_as_zero,
    proportion_se,
    zero_below,
)
from cutline.functions.randomness import random_stream
from cutline.keys import ATTACKS, NAME, SCENARIO, SETTING
from cutline.operators.panel import final_leaders, compute_merit
from cutline.operators.quantiles import summarize
from cutline.operators.scenarios import expand_scenarios, parameter_grid
from cutline.settings import DEFAULT_SEED, DesignGrid, require_positive

# Maps each attack's winner column to its failure rate column. A trial fails if that winner is not the judges'
# top-scoring finalist, which can also happen without any attack.
FAIL_RATES = {
    "shocked_winner": "robust_fail_rate",
    **{f"{attack}_winner": f"robust_fail_rate_{attack}" for attack in ATTACKS},
}
HEADLINE_METRICS = [
    "champion_mode_prob",
    "champion_entropy",
    "tpi_season_avg",
    "fan_vs_uniform_contrast",
    "robust_fail_rate",
]
_WORDS_PER_BITMAP = 8


def count_distinct_trials(trial_log: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count distinct trials with a winner as `n_trials` per group and `id_block`. Supports streaming input.

    Each block of consecutive IDs shares a small bitmap, so duplicates set the same bit. Because a scenario's trials
    are logged close together, this needs far less shuffle and streaming state than a distinct on the trial ID.
    """
    word_index = shiftright("trial_id", 6)
    bit_mask = expr("shiftleft(1L, int(trial_id & 63))")
    slot = pmod(word_index, lit(_WORDS_PER_BITMAP))
    n_trials = sum(
        bit_count(bit_or(when(slot == i, bit_mask).otherwise(0)))
        for i in range(_WORDS_PER_BITMAP)
    )
    trials_with_winner = trial_log.filter(col("winner").isNotNull())
    return trials_with_winner.groupBy(*by, (word_index - slot).alias("id_block")).agg(
        n_trials.alias("n_trials")
    )


def count_logged_trials(
    trial_log: DataFrame,
    attacks: Sequence[str] = (),
    by: Sequence[str] = tuple(SCENARIO),
) -> DataFrame:
    """Aggregate the trial log into `scorecard` input, including the winner columns of any additional `attacks`."""
    winner_cols = [
        "winner",
        "uniform_winner",
        "shocked_winner",
        *(f"{attack}_winner" for attack in attacks),
    ]
    return count_distinct_trials(trial_log, [*by, *winner_cols])


def _concentration_aggs() -> list[Column]:
    """Build aggregates for the most frequent winner and win concentration. Expects one row per winner with `wins`."""
    n_sims = F.sum("wins")
    mode_prob = F.max("wins") / n_sims
    return [
        F.min(struct(-null_as_zero(col("wins")), "winner"))["winner"].alias(
            "champion_mode"
        ),
        mode_prob.alias("champion_mode_prob"),
        proportion_se(mode_prob, n_sims).alias("champion_mode_prob_se"),
        entropy(col("wins")).alias("champion_entropy"),
    ]


def winner_concentration(trials: DataFrame) -> DataFrame:
    """Compute the distinct winner count and win concentration per scenario, weighting rows by `n_trials`."""
    return (
        trials.groupBy(*SCENARIO, "winner")
        .agg(F.sum("n_trials").alias("wins"))
        .groupBy(*SCENARIO)
        .agg(
            F.sum("wins").alias("n_sims"),
            F.count("*").alias("n_winners"),
            *_concentration_aggs(),
        )
    )


def _winner_merit_aggs() -> list[Column]:
    """Build aggregates of `tpi` weighted by `wins`. Only cast members have a `tpi`, so cast size bounds `merits`."""
    has_merit = col("tpi").isNotNull() & col("wins").isNotNull()
    merits = sort_array(collect_list(when(has_merit, struct("tpi", "wins"))))
    count = F.sum(when(has_merit, col("wins")).otherwise(0))
    mean = try_divide(F.sum(col("tpi") * col("wins")), count)
    sum_of_squares = aggregate(
        merits, lit(0.0), lambda acc, x: acc + x["wins"] * (x["tpi"] - mean) ** 2
    )
    interval = percentile("tpi", [0.05, 0.95], null_as_zero(col("wins")))
    return [
        count.alias("tpi_n"),
        mean.alias("tpi_season_avg"),
        when(count > 1, zero_below(sqrt(try_divide(sum_of_squares, count - 1)))).alias(
            "tpi_std"
        ),
        get(interval, 0).alias("tpi_p05"),
        get(interval, 1).alias("tpi_p95"),
        merits.alias("merits"),
    ]


def _rate_with_se(name: str, successes: Column, trials: Column) -> list[Column]:
    rate = try_divide(F.sum(successes), F.sum(trials))
    return [rate.alias(name), proportion_se(rate, F.sum(trials)).alias(f"{name}_se")]


def _wins_by_name(
    trials: DataFrame, by: Sequence[str], attack_cols: Sequence[str]
) -> DataFrame:
    """Count baseline `wins` and wins under each attack (one column per attack) per scenario and contestant."""
    winner_cols = ["winner", *attack_cols]
    unpivoted = trials.select(
        *by,
        "n_trials",
        (col("winner") != col("uniform_winner")).cast("int").alias("differs"),
        posexplode(array(*winner_cols)).alias("role", "winner"),
    )
    baseline_wins, *attack_wins = (
        when(col("role") == i, col("n_trials")) for i in range(len(winner_cols))
    )
    return (
        unpivoted.filter(col("winner").isNotNull())
        .groupBy(*by, "winner")
        .agg(
            F.sum(baseline_wins).alias("wins"),
            F.sum(when(col("differs").isNotNull(), baseline_wins)).alias(
                "compared_with_uniform"
            ),
            F.sum(baseline_wins * col("differs")).alias("unlike_uniform"),
            *(
                F.sum(wins).alias(column)
                for column, wins in zip(attack_cols, attack_wins, strict=True)
            ),
        )
    )


def scorecard(
    trials: DataFrame, panel: DataFrame, by: Sequence[str] = tuple(SCENARIO)
) -> DataFrame:
    """Compute one row of metrics per scenario, with a failure rate for each attack column present in `trials`.

    Input rows are weighted by `n_trials`. The `merits` column holds the distribution of winner merit for use by
    `with_merit_interval`.
    """
    fail_rates = {
        winner_col: rate_col
        for winner_col, rate_col in FAIL_RATES.items()
        if winner_col in trials.columns
    }
    is_upset = (col("winner") != col("top_judge_final")).cast("int")
    merit_lookup = (
        compute_merit(panel)
        .groupBy("season")
        .agg(map_from_entries(collect_list(struct(NAME, "tpi"))).alias("cast"))
    )
    return (
        _wins_by_name(trials, by, list(fail_rates))
        .join(final_leaders(panel).join(merit_lookup, "season"), "season", "left")
        .withColumn("tpi", try_element_at("cast", "winner"))
        .groupBy(*by)
        .agg(
            F.sum("wins").alias("n_sims"),
            F.max("n_finalists").alias("n_finalists"),
            F.max("top_judge_final").alias("top_judge_final"),
            *_concentration_aggs(),
            *_winner_merit_aggs(),
            *_rate_with_se(
                "fan_vs_uniform_contrast",
                col("unlike_uniform"),
                col("compared_with_uniform"),
            ),
            *(
                agg
                for wins, name in fail_rates.items()
                for agg in _rate_with_se(name, col(wins) * is_upset, col(wins))
            ),
        )
        .withColumn("robust_fail_rate_worst", array_max(array(*fail_rates.values())))
    )


def _resampled_means(
    stream: int, values: np.ndarray, wins: np.ndarray, resamples: int
) -> np.ndarray:
    if len(values) < 2:
        return np.full(resamples, values.sum())
    sample_size = wins.sum()
    counts = np.random.default_rng(stream).multinomial(
        sample_size, wins / sample_size, resamples
    )
    return (counts @ values / sample_size).clip(values[0], values[-1])


def _bootstrap_intervals(
    streams: pa.Array, values: pa.Array, wins: pa.Array, resamples: int
) -> pa.Array:
    """Return each scenario's interval bounds. Consecutive rows with the same stream and merits are resampled once."""
    scenarios = zip(
        streams.to_pylist(),
        *(column.to_numpy(zero_copy_only=False) for column in (values, wins)),
    )
    groups = [
        list(group)
        for _, group in groupby(
            scenarios, lambda row: (row[0], row[1].tobytes(), row[2].tobytes())
        )
    ]
    means = np.sort([_resampled_means(*group[0], resamples) for group in groups])
    bounds = np.quantile(means, [0.025, 0.975], axis=1).T.repeat(
        [*map(len, groups)], axis=0
    )
    return pa.ListArray.from_arrays(np.arange(0, bounds.size + 1, 2), bounds.ravel())


def with_merit_interval(
    scores: DataFrame, resamples: int = 200, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Replace `merits` with a 95% percentile bootstrap confidence interval for their mean (Efron, 1979).

    Each resample is drawn as multinomial counts of the distinct merits, so its cost does not grow with the trial count.
    """
    require_positive("resamples", resamples)

    @arrow_udf("array<double>")
    def bootstrap_udf(streams: pa.Array, values: pa.Array, wins: pa.Array) -> pa.Array:
        return _bootstrap_intervals(streams, values, wins, resamples)

    # Scenarios that differ only in shock size share their baseline winners, so co-locate them to resample only once.
    stream = random_stream(
        seed, "bootstrap", "season", "rule_name", "alpha", "sigma_scale"
    )
    bounds = when(col("tpi_n") > 1, col("ends"))
    return (
        repartition_by_keys(scores.withColumn("stream", stream), "stream")
        .sortWithinPartitions("stream")
        .withColumn("ends", bootstrap_udf("stream", "merits.tpi", "merits.wins"))
        .withColumns({"tpi_boot_p025": bounds[0], "tpi_boot_p975": bounds[1]})
        .drop("stream", "ends", "merits")
    )


def merit_se() -> Column:
    return try_divide("tpi_std", sqrt("tpi_n"))


def bootstrap_merit_se() -> Column:
    """Return the standard error implied by the `with_merit_interval` bounds, or null if either bound is missing."""
    return interval_sd(col("tpi_boot_p025"), col("tpi_boot_p975"), 0.95)


def pool_over_seasons(scores: DataFrame) -> DataFrame:
    """Pool four metrics per rule and setting. The standard error combines between- and within-season variance."""
    metrics = {
        "tpi": ("tpi_season_avg", merit_se()),
        "fan": ("fan_vs_uniform_contrast", col("fan_vs_uniform_contrast_se")),
        "robust_fail": ("robust_fail_rate", col("robust_fail_rate_se")),
        "robust_fail_worst": ("robust_fail_rate_worst", lit(0.0)),
    }
    cases = [
        {"metric": name, "value": col(value), "error": error}
        for name, (value, error) in metrics.items()
    ]
    group_cols = [*SETTING, "metric"]
    pooled = summarize(
        expand_scenarios(scores, cases).select(*group_cols, "value", "error"),
        group_cols,
        "value",
        levels={"metric_q05": 0.05, "metric_q95": 0.95},
        aggregates={
            "n_seasons": F.count("*"),
            "metric_mean": avg("value"),
            "metric_se": sqrt(
                (var_samp("value") + avg(col("error") ** 2)) / F.count("*")
            ),
        },
    )
    mean = col("metric_mean")
    margin = Z_95 * col("metric_se")
    return pooled.select(
        *group_cols,
        "n_seasons",
        mean,
        "metric_q05",
        "metric_q95",
        "metric_se",
        clip(mean - margin).alias("ci95_low"),
        clip(mean + margin).alias("ci95_high"),
    )


def sweep_designs(
    trial_log: DataFrame, panel: DataFrame, grid: DesignGrid
) -> DataFrame:
    """Average the scorecard metrics of logged trials per judge weight, replicate count, shock size set and rule."""
    replicate = col("replicate")
    trial_log = trial_log.filter(
        (col("sigma_scale") == grid.sigma_scale) & (replicate <= max(grid.n_sims))
    )
    for column, allowed_values in (("alpha", grid.alphas), ("rule_name", grid.rules)):
        if allowed_values is not None:
            trial_log = trial_log.filter(col(column).isin(*allowed_values))
    # Count each trial once, under the smallest budget that includes it, and reuse the counts for larger budgets.
    min_budget = coalesce(
        *(when(replicate <= budget, budget) for budget in sorted(grid.n_sims))
    )
    trials = count_logged_trials(
        trial_log.withColumn("needs", min_budget), by=[*SCENARIO, "needs"]
    )
    within_budget = expand_scenarios(trials, parameter_grid(budget=grid.n_sims)).filter(
        col("needs") <= col("budget")
    )
    shock_sets = [
        {
            "outlier_mults": "+".join(str(float(size)) for size in sizes),
            "included": col("outlier_mult").isin(*sizes),
        }
        for sizes in grid.shock_sets
    ]
    return (
        expand_scenarios(
            scorecard(within_budget, panel, [*SCENARIO, "budget"]), shock_sets
        )
        .filter("included")
        .groupBy(
            "alpha",
            col("budget").cast("bigint").alias("n_sims"),
            "outlier_mults",
            "rule_name",
        )
        .agg(
            F.count("*").alias("n_rows"),
            *(avg(metric).alias(f"{metric}_mean") for metric in HEADLINE_METRICS),
        )
    )
