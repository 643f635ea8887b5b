"""External popularity signals from stored encyclopedia pages, search results, page views and search trends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from cutline.execution import materialize, run_concurrently
from cutline.keys import CONTESTANT, NAME
from cutline.operators import panel, signals
from cutline.plans.inputs import Inputs
from cutline.settings import SignalSettings
from cutline.sources.results import ResultFolder
from cutline.sources.tables import read_table, table_path
from cutline.sources.upserts import UpsertTable


def infobox_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract infobox name-value pairs from each season page, stripping markup from the values."""
    return signals.infobox_fields(read_table(spark, data_dir, "season_pages"))


def season_windows(
    spark: SparkSession, data_dir: str, settings: SignalSettings = SignalSettings()
) -> DataFrame:
    """Return each season's air dates and the surrounding date window used to measure signals."""
    return signals.season_windows(read_table(spark, data_dir, "season_pages"), settings)


def article_titles(
    spark: SparkSession, data_dir: str, settings: SignalSettings = SignalSettings()
) -> DataFrame:
    """Resolve contestant names to encyclopedia articles using stored searches, excluding pages about the show."""
    names_df = (
        read_table(spark, data_dir, "score_sheets")
        .dropna(subset=CONTESTANT)
        .select(NAME)
        .distinct()
    )
    return names_df.join(
        signals.resolve_articles(
            read_table(spark, data_dir, "api_responses"), settings.show_name
        ),
        NAME,
        "left",
    )


def _contestant_windows(inputs: Inputs, settings: SignalSettings) -> DataFrame:
    return signals.with_windows(
        panel.distinct_contestants(inputs.table("score_sheets")),
        inputs.table("season_pages"),
        settings,
    )


def article_windows(inputs: Inputs, settings: SignalSettings) -> DataFrame:
    """Return each contestant's article and date window, materialized because parsing pages and searches is costly."""
    articles_df = signals.resolve_articles(
        inputs.table("api_responses"), settings.show_name
    )
    return materialize(
        _contestant_windows(inputs, settings).join(articles_df, NAME, "left")
    )


def _page_view_signals(
    inputs: Inputs, requests_df: DataFrame, settings: SignalSettings
) -> DataFrame:
    return signals.page_view_signals(requests_df, inputs.table("page_views"), settings)


def _publish(
    results: ResultFolder,
    name: str,
    rows: DataFrame,
    source: str,
    settings: SignalSettings,
) -> DataFrame:
    write_tasks = [
        lambda: results.publish(name, rows, CONTESTANT),
        lambda: results.describe(name, source=source, **vars(settings)),
    ]
    return run_concurrently(results.spark, write_tasks)[0]


def page_view_signals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: SignalSettings = SignalSettings(),
    overwrite: bool = False,
) -> DataFrame:
    """Write in-season page views for each contestant's article. Replacing existing output requires `overwrite`."""
    name = "page_view_signals"
    inputs = Inputs(spark, data_dir)
    results = ResultFolder(spark, output_dir)
    if not overwrite:
        results.refuse_to_replace(name)
    summary_df = _page_view_signals(inputs, article_windows(inputs, settings), settings)
    return _publish(
        results, name, summary_df, table_path(data_dir, "page_views"), settings
    )


def search_trend_signals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: SignalSettings = SignalSettings(),
    overwrite: bool = False,
) -> DataFrame:
    """Write in-season search interest for each contestant. Replacing existing output requires `overwrite`."""
    name = "search_trend_signals"
    inputs = Inputs(spark, data_dir)
    results = ResultFolder(spark, output_dir)
    if not overwrite:
        results.refuse_to_replace(name)
    requests_df = materialize(_contestant_windows(inputs, settings))
    summary_df = signals.search_trend_signals(
        requests_df, inputs.table("trend_points"), settings.geo
    )
    return _publish(
        results, name, summary_df, table_path(data_dir, "trend_points"), settings
    )


def page_view_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert stored page views, then new API responses, into `daily_views`, with one clean count per article and day.

    A count is only overwritten by a later fetch, so the merge is idempotent.
    """
    stored_df = signals.latest_stored_counts(read_table(spark, data_dir, "page_views"))
    daily_table = UpsertTable(
        spark,
        ResultFolder(spark, output_dir).path_of("daily_views"),
        stored_df.schema,
        signals.ARTICLE_DAY,
    )
    for counts_df in (
        stored_df,
        signals.latest_response_counts(read_table(spark, data_dir, "api_responses")),
    ):
        daily_table.upsert_newer(
            daily_table.next_version(), counts_df, signals.COUNT_ORDER
        )
    origin = when(col("is_response"), "response").otherwise("stored")
    return daily_table.read().select(
        *signals.ARTICLE_DAY, "view_count", origin.alias("origin")
    )


def popularity_against_shares(
    spark: SparkSession, data_dir: str, settings: SignalSettings = SignalSettings()
) -> DataFrame:
    """Compute per-season rank correlations of page views and search interest with vote shares."""
    inputs = Inputs(spark, data_dir)
    requests_df = article_windows(inputs, settings)
    trends_df = signals.search_trend_signals(
        requests_df, inputs.table("trend_points"), settings.geo
    )
    return signals.correlate_with_shares(
        inputs.shares(["percent"]),
        _page_view_signals(inputs, requests_df, settings),
        trends_df,
    )


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw, heavy-tailed daily view counts by month using mergeable sketches."""
    return signals.monthly_profile(read_table(spark, data_dir, "page_views"))
