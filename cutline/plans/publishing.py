"""Export a stored study as sorted CSV tables for consumers outside Spark."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cutline.execution import run_concurrently, stack
from cutline.keys import APPEARANCE, CONTESTANT, ROUND, SCENARIO, SETTING, VOTE
from cutline.operators.comparison import POLICY
from cutline.plans.design import EVALUATION_FIGURES
from cutline.settings import STUDY_STAGES
from cutline.sources.exports import verify_copy
from cutline.sources.results import ResultFolder

# Each stage's output tables (main table first), mapped to their export sort keys.
STAGE_TABLES = {
    "raw_file_audit": {
        "raw_file_audit": ["file_id"],
        "raw_column_audit": ["file_id", "column_no"],
        "raw_file_errors": ["file_id"],
    },
    "season_features": {"season_features": CONTESTANT},
    "weekly_panel": {"weekly_panel": APPEARANCE},
    "fan_share_inference": {
        "fan_share_inference": [*APPEARANCE, "mechanism"],
        "share_fit_diagnostics": VOTE,
        "estimate_source_distance": ROUND,
    },
    "fan_share_uncertainty": {"fan_share_uncertainty": VOTE},
    "rule_comparison_by_season": {
        "rule_comparison_by_season": ["season"],
        "rule_comparison_by_round": VOTE,
        "estimate_source_deltas": ["season"],
    },
    "attribute_effects": {
        "attribute_effects": ["outcome", "term"],
        "contestant_dataset": CONTESTANT,
        "refit_coefficients": ["refit", "term"],
        "refit_stability": ["term"],
        "effects_by_source": ["mechanism", "term"],
    },
    "rule_design_evaluation": {
        "rule_design_evaluation": SCENARIO,
        "pooled_rule_metrics": [*SETTING, "metric"],
    },
}
_SWEEP_PARAMS = ("alpha", "sigma_scale")


def _prepare_for_export(
    study: ResultFolder, name: str, sort_key: Sequence[str]
) -> tuple[DataFrame, Sequence[str]]:
    """Return a stored table and its sort key, dropping intermediate metrics and constant parameter columns."""
    df = study.read(name)
    if name == "rule_comparison_by_season":
        return df.drop("alpha", *POLICY), sort_key
    if name == "rule_design_evaluation":
        param_varies = df.agg(
            *((F.min(param) < F.max(param)).alias(param) for param in _SWEEP_PARAMS)
        ).first()
        sort_key = [
            column
            for column in sort_key
            if column not in _SWEEP_PARAMS or param_varies[column]
        ]
        return df.select(*sort_key, *EVALUATION_FIGURES), sort_key
    return df, sort_key


def export_stages(
    study: ResultFolder,
    export_folder: ResultFolder,
    stages: Sequence[str] = STUDY_STAGES,
) -> None:
    """Export every table of the given stages as `NAME.csv`. If any table is missing, nothing is written."""
    exports = {
        name: _prepare_for_export(study, name, key)
        for stage in stages
        for name, key in STAGE_TABLES[stage].items()
    }
    run_concurrently(
        study.spark,
        [partial(export_folder.export, name, *args) for name, args in exports.items()],
    )


def verify_stages(study: ResultFolder, export_folder: ResultFolder) -> DataFrame:
    """Return the `verify_copy` report for each stage's main table, with `output_name` first and `output_path` last."""

    def verify_stage(name: str) -> DataFrame:
        df, sort_key = _prepare_for_export(study, name, STAGE_TABLES[name][name])
        path = export_folder.path_of(f"{name}.csv")
        report = verify_copy(df, path, sort_key)
        return report.select(
            lit(name).alias("output_name"), "*", lit(path).alias("output_path")
        )

    return stack(
        run_concurrently(
            study.spark, [partial(verify_stage, name) for name in STUDY_STAGES]
        )
    )
