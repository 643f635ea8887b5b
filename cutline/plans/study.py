"""Entry points for the end-to-end study pipeline and its export, reports and appendix.

Each stage overwrites its own tables, so an interrupted run can safely be restarted.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from cutline.execution import materialize, stack
from cutline.operators import estimates
from cutline.plans.comparison import write_comparison, write_comparison_sweep
from cutline.plans.design import write_evaluation
from cutline.plans.effects import write_effects, write_refit_sweep
from cutline.plans.inference import write_inference, write_inference_sweep
from cutline.plans.inputs import Inputs, StoredInputs
from cutline.plans.landing import write_file_audit
from cutline.plans.models import (
    write_exit_logistic,
    write_exit_perceptron,
    write_fan_index_ridge,
)
from cutline.plans.panel import write_attributes, write_panel
from cutline.plans.publishing import export_stages, verify_stages
from cutline.plans.reports import REPORTS, write_reports
from cutline.plans.trials import write_design_sweep
from cutline.settings import APPENDIX_STAGES, STUDY_STAGES, load_settings
from cutline.sources.results import ResultFolder


def _build_manifest(
    results: ResultFolder, stages: Iterable[tuple[int, str]]
) -> DataFrame:
    """Return one row per output table with its stage number, row count and path."""
    return stack(
        results.spark.read.parquet(results.path_of(name)).agg(
            lit(name).alias("output_name"),
            lit(stage_no).alias("stage_no"),
            count("*").alias("n_rows"),
            lit(results.path_of(name)).alias("output_path"),
        )
        for stage_no, name in stages
    )


def _run_stages(
    stages: Mapping[str, Callable[[], object]],
    order: Sequence[str],
    enabled: Sequence[str],
    results: ResultFolder,
) -> DataFrame:
    """Run the enabled stages in order. A step that produces multiple outputs runs only once."""
    selected_stages = [
        (stage_no, name) for stage_no, name in enumerate(order, 1) if name in enabled
    ]
    for step in dict.fromkeys(stages[name] for _, name in selected_stages):
        step()
    return _build_manifest(results, selected_stages)


def full_study_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config_file: str | None = None,
    **overrides: Mapping[str, Any],
) -> DataFrame:
    """Run the audit, panel, share inference, rule comparison, effects and rule evaluation, and return a manifest.

    Each stage reads the stored upstream outputs, and inferred shares are used instead of published estimates. Settings
    are loaded from the TOML file and overridden by keyword arguments such as `inference={"tau": 0.05}`.
    """
    settings = load_settings(config_file, **overrides)
    raw_inputs = Inputs(spark, data_dir)
    results = ResultFolder(spark, output_dir)
    stored_inputs = StoredInputs(data_dir, results, shares="inferred")
    run_inference = partial(write_inference, stored_inputs, results, settings.inference)
    stages = {
        "raw_file_audit": partial(write_file_audit, raw_inputs, results),
        "season_features": partial(write_attributes, raw_inputs, results),
        "weekly_panel": partial(write_panel, raw_inputs, results),
        "fan_share_inference": run_inference,
        "fan_share_uncertainty": run_inference,
        "rule_comparison_by_season": partial(
            write_comparison, stored_inputs, results, settings.comparison
        ),
        "attribute_effects": partial(
            write_effects, stored_inputs, results, settings.effects
        ),
        "rule_design_evaluation": partial(
            write_evaluation, stored_inputs, results, settings.design
        ),
    }
    manifest_df = _run_stages(stages, STUDY_STAGES, settings.study.stages, results)
    if settings.study.export_csv:
        export_stages(results, results, settings.study.stages)
    return manifest_df


def study_results_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study_dir: str | None = None,
    config_file: str | None = None,
    **overrides: Mapping[str, Any],
) -> DataFrame:
    """Export a study's tables as sorted CSV and report whether the eight main tables round-trip unchanged.

    The tables in `study_dir` are not modified. If it is omitted, the study is first run with the given settings and
    written to the export directory. An export matches its source when `n_differing` is 0.
    """
    exports = ResultFolder(spark, output_dir)
    if study_dir is None:
        full_study_run(spark, data_dir, exports.path, config_file, **overrides)
    study = ResultFolder(spark, study_dir or exports.path)
    export_stages(study, exports)
    return materialize(verify_stages(study, exports))


def study_report_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study_dir: str | None = None,
    config_file: str | None = None,
    **overrides: Mapping[str, Any],
) -> DataFrame:
    """Write the ten report tables for a study's figures from its stored results, and return a manifest.

    The reports use the study's inferred shares, effects and rule evaluation, whose bootstrap intervals define the
    merit bands. `example_rounds` and `divergent_contestants` are also written. The tables in `study_dir` are not
    modified. If it is omitted, the study is first run with the given settings and written to the `study` subdirectory.
    """
    reports = ResultFolder(spark, output_dir)
    study = ResultFolder(spark, study_dir or reports.path_of("study"))
    if study_dir is None:
        full_study_run(spark, data_dir, study.path, config_file, **overrides)
    write_reports(study, reports)
    return _build_manifest(reports, enumerate(REPORTS, 1))


def appendix_tables(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write the three input tables for the appendix and return a manifest."""
    study = ResultFolder(spark, output_dir)
    return _build_manifest(
        study, enumerate(_write_appendix_tables(Inputs(spark, data_dir), study), 1)
    )


def _write_appendix_tables(inputs: Inputs, study: ResultFolder) -> dict[str, DataFrame]:
    latest_estimates_df = estimates.get_latest_estimates(
        inputs.table("share_estimates")
    )
    return study.write_all(
        {
            "weekly_panel": inputs.panel,
            "season_features": inputs.attributes,
            "current_estimates": latest_estimates_df,
        }
    )


def appendix_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study_dir: str | None = None,
    config_file: str | None = None,
    **overrides: Mapping[str, Any],
) -> DataFrame:
    """Run the baseline models and the four parameter sweeps with a shared seed, and return a manifest.

    `weekly_panel`, `season_features` and `current_estimates` are read from `study_dir` and not modified. If it is
    omitted, they are first written to a new directory. The settings select the parameter grids and stages, and can
    substitute the main study's inferred shares for the published estimates.
    """
    settings = load_settings(config_file, **overrides)
    study = ResultFolder(spark, study_dir)
    results = ResultFolder(spark, output_dir)
    if study_dir is None:
        _write_appendix_tables(Inputs(spark, data_dir), study)
    inputs = StoredInputs(data_dir, study, settings.appendix.shares)
    inputs.require_all()

    seed = settings.appendix.seed
    mechanism = settings.effects.mechanism
    alpha = settings.comparison.alpha
    stages = {
        "exit_logistic_cv": partial(
            write_exit_logistic, inputs, results, settings.models
        ),
        "exit_perceptron_cv": partial(
            write_exit_perceptron, inputs, results, seed, settings.models
        ),
        "inference_sweep": partial(
            write_inference_sweep, inputs, results, settings.inference_grid, seed
        ),
        "rule_comparison_sweep": partial(
            write_comparison_sweep, inputs, results, settings.comparison_grid, alpha
        ),
        "fan_index_ridge_cv": partial(
            write_fan_index_ridge, inputs, results, mechanism
        ),
        "refit_count_sweep": partial(
            write_refit_sweep, inputs, results, settings.refit_grid, seed, mechanism
        ),
        "rule_design_sweep": partial(
            write_design_sweep, inputs, results, settings.design_grid
        ),
    }
    return _run_stages(stages, APPENDIX_STAGES, settings.appendix.stages, results)
