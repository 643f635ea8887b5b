"""Input tables shared by most queries."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cutline.keys import MECHANISMS
from cutline.operators import estimates, features, outcomes, panel, shares
from cutline.sources.results import ResultFolder
from cutline.sources.tables import read_table


class Inputs:
    """Lazy views over an input directory. All other views derive from `panel`, `attributes` and `estimates`."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._tables = {}

    def table(self, name: str) -> DataFrame:
        """Read and memoize a table, so file listing and footer reads happen once and all views use the same files."""
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.data_dir, name)
        return self._tables[name]

    @cached_property
    def panel(self) -> DataFrame:
        return panel.build_panel(self.table("score_sheets"))

    @cached_property
    def attributes(self) -> DataFrame:
        return panel.contestant_attributes(
            self.table("score_sheets"), self.table("state_population")
        )

    @cached_property
    def estimates(self) -> DataFrame:
        return estimates.with_vote_index(
            estimates.get_latest_estimates(self.table("share_estimates"))
        )

    def shares(self, mechanisms: Sequence[str] = MECHANISMS) -> DataFrame:
        return shares.attach_estimates(self.panel, self.estimates, mechanisms)

    def season_shares(self, mechanism: str = "percent") -> DataFrame:
        """Return one mechanism's shares with each week's position in its season, for rules that need season context."""
        return shares.attach_estimates(
            panel.with_week_positions(self.panel), self.estimates, [mechanism]
        )

    def contestant_dataset(self, mechanism: str = "percent") -> DataFrame:
        return features.contestant_dataset(
            self.panel, self.attributes, self.estimates, mechanism
        )

    def scorecard(self, attacks: Sequence[str] = ()) -> DataFrame:
        return outcomes.scorecard(
            outcomes.count_logged_trials(self.table("trial_log"), attacks), self.panel
        )


class StoredInputs(Inputs):
    """Input views backed by a study's stored tables. `shares` is either `published` or `inferred`."""

    def __init__(self, data_dir: str, study: ResultFolder, shares: str):
        super().__init__(study.spark, data_dir)
        self.study = study
        self.is_inferred = shares == "inferred"
        self.share_table = (
            "fan_share_inference" if self.is_inferred else "current_estimates"
        )

    def require_all(self) -> None:
        """Fail fast if a required table is missing, naming the table in the error."""
        for name in ("weekly_panel", "season_features", self.share_table):
            self.study.read(name)

    @cached_property
    def panel(self) -> DataFrame:
        return self.study.read("weekly_panel")

    @cached_property
    def attributes(self) -> DataFrame:
        return self.study.read("season_features")

    @cached_property
    def estimates(self) -> DataFrame:
        stored = self.study.read(self.share_table)
        return (
            estimates.from_posterior(stored)
            if self.is_inferred
            else estimates.with_vote_index(stored)
        )
