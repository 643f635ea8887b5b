"""Streaming jobs. Each defines the records it stores and the results to recompute when a record changes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cutline.execution import cached, materialize, run_concurrently
from cutline.keys import CONTESTANT, ROUND, SCENARIO
from cutline.operators import (
    comparison,
    estimates,
    inference,
    outcomes,
    panel,
    shares,
    signals,
)
from cutline.settings import ComparisonSettings, InferenceSettings, SignalSettings
from cutline.sources.results import ResultFolder
from cutline.sources.tables import with_all_scores
from cutline.streaming.incremental import IncrementalJob


class PanelJob(IncrementalJob):
    """Maintains the weekly panel from streamed score sheets. Each sheet affects its whole season's shares and ranks."""

    record_key, revision = CONTESTANT, ["sheet_id"]

    def __init__(self, sheet_stream: DataFrame, folder: ResultFolder):
        super().__init__(sheet_stream, folder)
        self.results = self.table(
            "weekly_panel", panel.panel_from_totals(self.no_records), ["season"]
        )

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return panel.sheet_totals(with_all_scores(batch_df))

    def refresh(self, version: int, changes_df: DataFrame) -> None:
        seasons = changes_df.select("season").distinct()
        self.results.replace(
            version, panel.panel_from_totals(self.records_of(seasons)), seasons
        )


class InferenceJob(IncrementalJob):
    """Maintains inferred shares and their `diagnostics` from streamed score sheets, recomputing changed seasons."""

    record_key, revision = CONTESTANT, ["sheet_id"]

    def __init__(
        self, sheet_stream: DataFrame, folder: ResultFolder, settings: InferenceSettings
    ):
        super().__init__(sheet_stream, folder)
        self.settings = settings
        empty_rounds = self._infer(self.no_records)
        self.results = self.table(
            "fan_share_inference", inference.posterior_shares(empty_rounds), ["season"]
        )
        self.diagnostics = self.table(
            "fan_share_uncertainty",
            inference.round_uncertainty(empty_rounds),
            ["season"],
        )

    def _infer(self, totals: DataFrame) -> DataFrame:
        return inference.infer_rounds(panel.panel_from_totals(totals), self.settings)

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return panel.sheet_totals(with_all_scores(batch_df))

    def refresh(self, version: int, changes_df: DataFrame) -> None:
        seasons = changes_df.select("season").distinct()
        with cached(self._infer(self.records_of(seasons))) as rounds:
            run_concurrently(
                self.folder.spark,
                [
                    lambda: self.results.replace(
                        version, inference.posterior_shares(rounds), seasons
                    ),
                    lambda: self.diagnostics.replace(
                        version, inference.round_uncertainty(rounds), seasons
                    ),
                ],
            )


class ComparisonJob(IncrementalJob):
    """Backtests rules on a static panel using streamed share estimates. Each estimate affects only its own round."""

    record_key, revision = estimates.ESTIMATE_KEY, ["estimate_id"]

    def __init__(
        self,
        estimate_stream: DataFrame,
        folder: ResultFolder,
        weekly_panel: DataFrame,
        settings: ComparisonSettings,
    ):
        self.settings = settings
        self.panel = materialize(weekly_panel.filter("active_flag"))
        super().__init__(estimate_stream, folder)
        baseline_df = self._compare(self.panel, self.no_records)
        self.results = self.table("rule_comparison_by_round", baseline_df, ROUND)
        self.start_from(baseline_df)

    def _compare(self, panel_df: DataFrame, estimates_df: DataFrame) -> DataFrame:
        joined_df = shares.attach_estimates(
            panel_df, estimates_df, [self.settings.mechanism]
        )
        result_df = comparison.compare_rounds(
            joined_df, self.settings.alpha, [self.settings.count_withdraw_as_exit]
        )
        return result_df.drop(*comparison.POLICY)

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return estimates.get_latest_estimates(
            batch_df.filter(col("mechanism") == self.settings.mechanism)
        )

    def refresh(self, version: int, changes_df: DataFrame) -> None:
        rounds = changes_df.select(*ROUND).distinct()
        self.results.replace(
            version,
            self._compare(
                self.panel.join(rounds, ROUND, "left_semi"), self.records_of(rounds)
            ),
        )


class PageViewJob(IncrementalJob):
    """Maintains page-view totals from streamed fetches. A daily count affects contestants whose window includes it.

    Unrequested fetches are filtered out at the scan, so they are neither shuffled nor stored. Requests may change
    between runs. Rows for removed contestants are deleted, and contestants who are new or whose article or window
    changed are backfilled from `archive`, a batch read of the streamed table.

    Backfills run between micro-batches, so versions are tracked per table instead of by batch ID. Each step is still
    idempotent: only newer fetches are upserted, and totals are recomputed from the stored records.
    """

    record_key, revision = signals.ARTICLE_DAY, signals.FETCH_ORDER

    def __init__(
        self,
        page_views: DataFrame,
        archive: DataFrame,
        folder: ResultFolder,
        requests: DataFrame,
        settings: SignalSettings,
    ):
        self.settings = settings
        self.requests = requests
        self.archive = archive
        super().__init__(page_views, folder)
        baseline_df = signals.page_view_signals(requests, self.no_records, settings)
        self.results = self.table("page_view_signals", baseline_df, CONTESTANT)
        self.is_resumed = self.results.next_version() > 0
        self.start_from(baseline_df)

    @staticmethod
    def _daily(requests: DataFrame, fetches: DataFrame) -> DataFrame:
        return signals.daily_views(
            signals.prefilter_by_windows(requests, fetches, *signals.ARTICLE_DAY).drop(
                "bucket"
            )
        )

    def _store(self, daily_views: DataFrame) -> None:
        self.records.upsert_newer(
            self.records.next_version(), daily_views, self.revision
        )

    def _totals(self, requests: DataFrame) -> DataFrame:
        daily_views = self.records_of(requests.select("article").dropna().distinct())
        return signals.page_view_signals(requests, daily_views, self.settings)

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return self._daily(self.requests, batch_df)

    def refresh(self, version: int, changes_df: DataFrame) -> None:
        keys = ["article", *signals.WINDOW_COLUMNS]
        affected = (
            signals.join_points_to_windows(
                self.requests, changes_df, *signals.ARTICLE_DAY
            )
            .select(*keys)
            .distinct()
        )
        self.results.replace(
            version, self._totals(materialize(self.requests.join(affected, keys)))
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Treat already stored days as changed too, since a crash may have prevented their totals from being written.
        daily_views = materialize(self.reduce(batch_df))
        self._store(daily_views)
        self.refresh(self.results.next_version(), daily_views)

    def catch_up(self) -> None:
        if not self.is_resumed:
            return
        previous_requests = self.results.read().select(
            *CONTESTANT, "article", *signals.WINDOW_COLUMNS
        )
        new_requests = materialize(
            self.requests.select(*previous_requests.columns).subtract(previous_requests)
        )
        removed_keys = materialize(
            previous_requests.join(self.requests, CONTESTANT, "left_anti").select(
                *CONTESTANT
            )
        )
        if has_new_requests := not new_requests.isEmpty():
            self._store(self._daily(new_requests, self.archive))
        if has_new_requests or not removed_keys.isEmpty():
            self.results.replace(
                self.results.next_version(), self._totals(new_requests), removed_keys
            )


class ConcentrationJob(IncrementalJob):
    """Maintains winner concentration from streamed trials.

    Spark tracks trial IDs in its state store and emits the counts updated by each batch. Counts never decrease, so
    they also serve as revision numbers.
    """

    record_key, revision = [*SCENARIO, "winner", "id_block"], ["n_trials"]
    output_mode = "update"

    def __init__(self, trial_stream: DataFrame, folder: ResultFolder):
        super().__init__(
            outcomes.count_distinct_trials(trial_stream, [*SCENARIO, "winner"]), folder
        )
        self.results = self.table(
            "winner_concentration",
            outcomes.winner_concentration(self.no_records),
            SCENARIO,
        )

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return batch_df

    def refresh(self, version: int, changes_df: DataFrame) -> None:
        scenarios = changes_df.select(*SCENARIO).distinct()
        self.results.replace(
            version, outcomes.winner_concentration(self.records_of(scenarios))
        )
