"""Streaming jobs that incrementally update results as files arrive in an input table.

Each job processes the available files and returns the stored result. Rerunning with the same `output_dir` resumes
from the checkpoint. If `every` is set to a trigger interval such as "1 minute", it keeps polling instead of returning.
"""

from pyspark.sql import DataFrame, SparkSession

from cutline.plans.inputs import Inputs
from cutline.plans.signals import article_windows
from cutline.settings import ComparisonSettings, InferenceSettings, SignalSettings
from cutline.sources.results import ResultFolder
from cutline.sources.tables import stream_table
from cutline.streaming.jobs import (
    ComparisonJob,
    ConcentrationJob,
    InferenceJob,
    PageViewJob,
    PanelJob,
)


def _folder(spark: SparkSession, output_dir: str | None, job_name: str) -> ResultFolder:
    return ResultFolder(spark, ResultFolder(spark, output_dir).path_of(job_name))


def stream_weekly_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the weekly panel as score sheets, drafts and corrections arrive."""
    sheets_stream = stream_table(spark, data_dir, "score_sheets", files_per_batch)
    return PanelJob(
        sheets_stream, _folder(spark, output_dir, "stream_weekly_panel")
    ).run(every)


def stream_fan_share_inference(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    settings: InferenceSettings = InferenceSettings(),
) -> DataFrame:
    """Update the inferred shares and their diagnostics, recomputing only seasons whose score sheets changed."""
    sheets_stream = stream_table(spark, data_dir, "score_sheets", files_per_batch)
    return InferenceJob(
        sheets_stream,
        _folder(spark, output_dir, "stream_fan_share_inference"),
        settings,
    ).run(every)


def stream_round_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    settings: ComparisonSettings = ComparisonSettings(),
) -> DataFrame:
    """Update the per-round rule backtest as new and revised share estimates arrive."""
    estimates_stream = stream_table(spark, data_dir, "share_estimates", files_per_batch)
    results = _folder(spark, output_dir, "stream_round_comparison")
    return ComparisonJob(
        estimates_stream, results, Inputs(spark, data_dir).panel, settings
    ).run(every)


def stream_page_view_signals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    settings: SignalSettings = SignalSettings(),
) -> DataFrame:
    """Update each contestant's page-view totals, handling late, duplicate and revised fetches.

    Only fetches that match a request are stored. Each call also picks up changes to contestants, articles and windows.
    """
    inputs = Inputs(spark, data_dir)
    views_stream = stream_table(spark, data_dir, "page_views", files_per_batch)
    requests_df = article_windows(inputs, settings)
    results = _folder(spark, output_dir, "stream_page_view_signals")
    return PageViewJob(
        views_stream, inputs.table("page_views"), results, requests_df, settings
    ).run(every)


def stream_winner_concentration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the winner concentration for each scenario as trials are logged."""
    trials_stream = stream_table(spark, data_dir, "trial_log", files_per_batch)
    return ConcentrationJob(
        trials_stream, _folder(spark, output_dir, "stream_winner_concentration")
    ).run(every)
