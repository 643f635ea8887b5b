"""Random forests trained on rule study results to explain match, disagreement and failure rates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    format_string,
    lit,
    row_number,
    stddev_pop,
    when,
)

from cutline.estimators.forests import ForestSpec, ForestResults, train_forests
from cutline.execution import materialize, run_concurrently, stack
from cutline.keys import SCENARIO
from cutline.operators import comparison, features, metrics, tradeoffs
from cutline.plans.comparison import sweep_seasons
from cutline.plans.inputs import Inputs
from cutline.settings import DEFAULT_SEED
from cutline.sources.results import ResultFolder

N_FOLDS = 5
SWEEP_KEY = ["season", *comparison.POLICY]


def _comparison_forest(
    target: str, *leaky_features: str, is_classifier: bool = False
) -> ForestSpec:
    """Build a spec that excludes the target and the `leaky_features` it is derived from, to avoid target leakage."""
    numeric_cols = [
        name
        for name in features.COMPARISON_MEASURES
        if name not in (target, *leaky_features)
    ]
    return ForestSpec(
        target,
        numeric_cols,
        [*comparison.POLICY, "season_era"],
        max_depth=10,
        min_leaf=2,
        is_classifier=is_classifier,
    )


def _design_forest(target: str, *measures: str) -> ForestSpec:
    return ForestSpec(
        target,
        ["alpha", "n_sims", "outlier_mult", *measures],
        ["rule_name", "season_era"],
        max_depth=15,
        min_leaf=1,
    )


COMPARISON_FORESTS = [
    _comparison_forest("match_rate_percent"),
    _comparison_forest("controversy_rate", "diff_weeks_percent_vs_rank"),
]
BEST_SETTING_FOREST = _comparison_forest("is_best", is_classifier=True)
DESIGN_FORESTS = [
    *map(_design_forest, tradeoffs.OBJECTIVES),
    _design_forest(
        "robust_fail_rate",
        "champion_mode_prob",
        "champion_entropy",
        "tpi_season_avg",
        "fan_vs_uniform_contrast",
        "champion_predictability",
        "system_balance",
        "alpha_outlier_interaction",
    ),
]


def comparison_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features from the rule comparison sweep, labelling the best row per withdrawal policy and per era."""
    inputs = Inputs(spark, data_dir)
    return features.comparison_features(
        sweep_seasons(inputs), inputs.table("season_pages")
    )


def design_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features from the rule scorecard: predictability, balance, robustness, an interaction term and era."""
    inputs = Inputs(spark, data_dir)
    return features.design_features(inputs.scorecard(), inputs.table("season_pages"))


def _train_on_sweep(
    inputs: Inputs,
    seasons: DataFrame,
    specs: Sequence[ForestSpec],
    seed: int,
    cross_validate: bool = True,
) -> ForestResults:
    pages = inputs.table("season_pages")
    training_df = features.with_fold(
        features.comparison_features(seasons, pages), pages, N_FOLDS
    )
    return train_forests(training_df, SWEEP_KEY, specs, seed, cross_validate)


def _train_on_scorecard(
    inputs: Inputs, scores: DataFrame, seed: int, cross_validate: bool = True
) -> ForestResults:
    pages = inputs.table("season_pages")
    training_df = features.with_fold(
        features.design_features(scores, pages).fillna(0.0), pages, N_FOLDS
    )
    return train_forests(training_df, SCENARIO, DESIGN_FORESTS, seed, cross_validate)


def _regression_scores(results: ForestResults) -> DataFrame:
    fold_metrics = metrics.regression_metrics(results.held_out, ["target_name", "fold"])
    train_metrics = metrics.regression_metrics(results.in_sample, ["target_name"])
    return (
        fold_metrics.groupBy("target_name")
        .agg(avg("r2").alias("cv_r2_mean"), stddev_pop("r2").alias("cv_r2_std"))
        .join(
            train_metrics.select(
                "target_name",
                col("r2").alias("train_r2"),
                col("rmse").alias("train_rmse"),
            ),
            "target_name",
        )
    )


def rule_comparison_forests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write out-of-fold forest predictions of each season's match rate and rule disagreement rate.

    Also writes `rule_comparison_forests_scores`, `rule_comparison_forests_importances` and
    `estimate_source_performance`.
    """
    name = "rule_comparison_forests"
    inputs = Inputs(spark, data_dir)
    seasons = materialize(sweep_seasons(inputs))
    results = _train_on_sweep(inputs, seasons, COMPARISON_FORESTS, seed)
    tables = {
        name: results.held_out,
        f"{name}_scores": _regression_scores(results),
        f"{name}_importances": results.importances,
        "estimate_source_performance": comparison.source_performance(seasons),
    }
    return ResultFolder(spark, output_dir).write_all(tables)[name]


def best_setting_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write each sweep row's out-of-fold probability of being labelled best.

    Also writes `best_setting_classifier_importances`, and `best_setting_classifier_scores` with one row per fold and
    one for the fit on the full dataset. The classes are imbalanced (few positives), so accuracy alone is misleading.
    """
    name = "best_setting_classifier"
    inputs = Inputs(spark, data_dir)
    results = _train_on_sweep(
        inputs, sweep_seasons(inputs), [BEST_SETTING_FOREST], seed
    )
    fold_predictions = results.held_out.withColumn(
        "scope", format_string("fold %d", "fold")
    )
    predictions = stack(
        [fold_predictions, results.in_sample.withColumn("scope", lit("training"))]
    )
    tables = {
        name: results.held_out.select(
            *SWEEP_KEY,
            "fold",
            (col("actual") == 1).alias("is_best"),
            col("predicted").alias("probability"),
        ),
        f"{name}_scores": metrics.classification_metrics(predictions, ["scope"]),
        f"{name}_importances": results.importances,
    }
    return ResultFolder(spark, output_dir).write_all(tables)[name]


def rule_design_forests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write out-of-fold forest predictions of each scenario's predictability, robustness, merit and failure rate.

    Also writes `rule_design_forests_scores`, `rule_design_forests_importances` (averaged over the three objectives,
    with the failure rate reported separately), `pareto_frontier` and `frontier_summary`.
    """
    name = "rule_design_forests"
    inputs = Inputs(spark, data_dir)
    scores = materialize(
        inputs.scorecard().select(*SCENARIO, "n_sims", *features.HEADLINE_METRICS)
    )
    results, flagged_scenarios = run_concurrently(
        spark,
        [
            lambda: _train_on_scorecard(inputs, scores, seed),
            lambda: tradeoffs.with_frontier(scores),
        ],
    )
    target = col("target_name")
    pooled_target = (
        when(target.isin(tradeoffs.OBJECTIVES), "objectives")
        .otherwise(target)
        .alias("target_name")
    )
    tables = {
        name: results.held_out,
        f"{name}_scores": _regression_scores(results),
        f"{name}_importances": results.importances.groupBy(
            pooled_target, "feature"
        ).agg(avg("importance").alias("importance")),
        "pareto_frontier": tradeoffs.select_frontier(flagged_scenarios),
        "frontier_summary": tradeoffs.frontier_summary(flagged_scenarios),
    }
    return ResultFolder(spark, output_dir).write_all(tables)[name]


def forest_feature_importances(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Rank features by importance for every comparison and design forest, fitted on the full dataset."""
    inputs = Inputs(spark, data_dir)
    training_tasks = {
        "rule_comparison": lambda: _train_on_sweep(
            inputs,
            sweep_seasons(inputs),
            COMPARISON_FORESTS,
            seed,
            cross_validate=False,
        ),
        "rule_design": lambda: _train_on_scorecard(
            inputs, inputs.scorecard(), seed, cross_validate=False
        ),
    }
    importances = stack(
        results.importances.select(lit(study).alias("study"), "*")
        for study, results in zip(
            training_tasks,
            run_concurrently(spark, training_tasks.values()),
            strict=True,
        )
    )
    importance_window = Window.partitionBy("study", "target_name").orderBy(
        desc("importance"), "feature"
    )
    return importances.withColumn(
        "importance_rank", row_number().over(importance_window)
    )
