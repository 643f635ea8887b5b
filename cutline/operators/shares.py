"""Build normalized fan share vectors for each round and apply compression, imputation and shock scenarios."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    exp,
    floor,
    get,
    greatest,
    inline_outer,
    least,
    lit,
    log,
    percentile,
    posexplode_outer,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from cutline.execution import repartition_by_keys, stack
from cutline.functions.numeric import SHARE_EPSILON, WIDTH_90, clip, null_as_zero
from cutline.functions.randomness import normal, random_stream, uniform
from cutline.functions.windows import average_rank, share_of_total, whole
from cutline.keys import APPEARANCE, MECHANISMS, NAME, ROUND, VOTE
from cutline.operators.estimates import ESTIMATE_KEY
from cutline.operators.panel import is_exit
from cutline.operators.scenarios import expand_scenarios, parameter_grid
from cutline.settings import (
    DEFAULT_SEED,
    Shock,
    require_at_least,
    require_known,
    require_positive,
)

LOG_OFFSET = 1e-12
CAP_PERCENTILE = 0.9
MAX_SIGMA = 5.0


def attach_estimates(
    panel: DataFrame, estimates: DataFrame, mechanisms: Sequence[str] = MECHANISMS
) -> DataFrame:
    """Return active panel rows per mechanism, with their estimates and the `fill_and_normalize_shares` columns.

    Uses a union and a window because a join would shuffle both sides on the full key. The union preserves the season
    partitioning of a newly built panel, which downstream windows over a round or season reuse.
    """
    require_known("mechanism", mechanisms, MECHANISMS)
    active_panel = expand_scenarios(
        repartition_by_keys(panel.filter("active_flag"), "season"),
        parameter_grid(mechanism=mechanisms),
    )
    selected_estimates = repartition_by_keys(
        estimates.filter(
            col("mechanism").isin(*mechanisms) & col("season").isNotNull()
        ),
        "season",
    )
    key_window = Window.partitionBy(*ESTIMATE_KEY)
    estimate_cols = {
        name: F.max(name).over(key_window)
        for name in estimates.columns
        if name not in ESTIMATE_KEY
    }
    # Put the side with nullable keys first in the union; otherwise Spark loses track of them in a later checkpoint.
    return fill_and_normalize_shares(
        stack([selected_estimates, active_panel])
        .withColumns(estimate_cols)
        .filter("active_flag")
        .select(*active_panel.columns, *estimate_cols)
    )


def fill_and_normalize_shares(df: DataFrame) -> DataFrame:
    """Add `fan_share` (normalized to sum to one per round and mechanism), its rank, an exit flag and an exit count.

    Contestants without a usable estimate default to 1/n_active before normalization and are flagged `was_missing`.
    """
    rank_window = Window.partitionBy(*VOTE).orderBy(desc("raw_share"))
    return df.withColumn(
        "raw_share", coalesce("share_mean", 1 / col("n_active"))
    ).withColumns(
        {
            "is_exit": is_exit(),
            "n_exit": count_if(is_exit()).over(whole(rank_window)),
            "was_missing": col("share_mean").isNull(),
            "fan_share": share_of_total(col("raw_share"), whole(rank_window)),
            "fan_rank": average_rank(rank_window),
        }
    )


def compress(shares: DataFrame) -> DataFrame:
    """Add `share_sqrt`, `share_log` and `share_cap`: transforms that dampen large shares, each summing to one."""
    round_window = whole(Window.partitionBy(*VOTE).orderBy(desc("raw_share")))
    share = col("fan_share")
    transforms = {
        "share_sqrt": sqrt(share),
        "share_log": log(share + LOG_OFFSET)
        - log(F.min(share).over(round_window) + LOG_OFFSET),
        "share_cap": least(share, percentile(share, CAP_PERCENTILE).over(round_window)),
    }
    return shares.withColumns(transforms).withColumns(
        {name: share_of_total(col(name), round_window) for name in transforms}
    )


def log_sigma() -> Column:
    """Return the log-normal sigma implied by an estimate's 90% interval, or 0 if there is no usable interval."""
    log_low, log_high = (
        log(clip(col(bound), SHARE_EPSILON)) for bound in ("share_p05", "share_p95")
    )
    return null_as_zero(clip((log_high - log_low) / WIDTH_90, 0.0, MAX_SIGMA))


def with_noisy_votes(shares: DataFrame, replicate_ids: Column, seed: int) -> DataFrame:
    """Add `votes`: one unnormalized log-normal sample per replicate, centered on the share with spread `sigma`."""
    prepared = shares.withColumns(
        {
            "stream": random_stream(seed, "votes", *APPEARANCE),
            "center": greatest("fan_share", lit(SHARE_EPSILON)),
        }
    )
    votes = transform(
        replicate_ids, lambda i: col("center") * exp(col("sigma") * normal("stream", i))
    )
    return prepared.withColumn("votes", votes)


def impute(
    shares: DataFrame,
    replicates: int = 50,
    sigma_scale: float = 1.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample one share vector per round and replicate for multiple imputation.

    Samples stay in arrays until their totals are computed, so the much larger exploded output is never sorted or
    shuffled.
    """
    require_positive("replicates", replicates)
    require_at_least("sigma_scale", 0, sigma_scale)
    shares_with_sigma = repartition_by_keys(
        shares.withColumn("sigma", log_sigma() * sigma_scale), *ROUND
    )
    totals = aggregate(
        "field.votes",
        array_repeat(lit(0.0), replicates),
        lambda acc, votes: zip_with(acc, votes, lambda total, vote: total + vote),
    )
    position = col("position")
    return (
        with_noisy_votes(shares_with_sigma, sequence(lit(1), lit(replicates)), seed)
        .groupBy(*VOTE)
        .agg(sort_array(collect_list(struct(NAME, "sigma", "votes"))).alias("field"))
        .withColumn("totals", totals)
        .select(*VOTE, "totals", inline_outer("field"))
        .select("*", posexplode_outer("votes").alias("position", "vote"))
        .select(
            *VOTE,
            NAME,
            (position + 1).alias("replicate"),
            "sigma",
            (col("vote") / get("totals", position)).alias("imputed_share"),
        )
    )


def _is_target(spec: Shock, seed: int) -> Column:
    if spec.target == "named":
        return col(NAME) == spec.name
    if spec.target == "bottom_k":
        n_candidates = least("n_active", lit(spec.bottom_k))
        return col("from_bottom") == floor(
            uniform(random_stream(seed, "shock target", *ROUND)) * n_candidates
        )
    return col("from_bottom") == 0


def shock(
    shares: DataFrame, shocks: Sequence[Shock], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Apply each shock separately to each round's shares. Single-contestant rounds have no target and are unchanged."""
    score_window = Window.partitionBy(*VOTE).orderBy("judge_score_total", NAME)
    share = col("fan_share")
    target_flags = [_is_target(spec, seed) & (col("n_active") > 1) for spec in shocks]
    shocked_votes = [
        when(
            is_target, share * spec.factor + spec.bonus + (1 - share) * spec.moved
        ).otherwise(share * (1 - spec.moved))
        for spec, is_target in zip(shocks, target_flags, strict=True)
    ]
    # Compute all totals in a single window pass before expanding to one row per shock.
    shares_with_totals = shares.withColumn(
        "from_bottom", row_number().over(score_window) - 1
    ).withColumn(
        "totals",
        array(*(F.sum(vote).over(whole(score_window)) for vote in shocked_votes)),
    )
    scenarios = [
        {
            "shock_mode": spec.mode,
            "outlier_mult": float(spec.size),
            "is_target": target_flags[index],
            "shocked_share": shocked_votes[index] / col("totals")[index],
        }
        for index, spec in enumerate(shocks)
    ]
    return expand_scenarios(shares_with_totals, scenarios).select(
        *VOTE, NAME, *scenarios[0]
    )
