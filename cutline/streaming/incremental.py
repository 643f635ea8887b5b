"""Micro-batch processing shared by all streaming jobs.

Each job maintains two upsert tables: the latest revision of every input record, and the results. Each batch is reduced
to records that are newer than the stored ones, and only the affected groups are recomputed, using the same operators
as the batch queries. There is no watermark, so late data is never dropped.

Batch N writes version N + 1 of each table based on earlier versions. If the stream stops mid-batch, Spark replays
that batch, which overwrites its own partial output.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cutline.execution import create_small_df
from cutline.settings import fingerprint
from cutline.sources.results import ResultFolder
from cutline.sources.tables import find_paths
from cutline.sources.upserts import UpsertTable


class IncrementalJob(ABC):
    """Base class for jobs that keep `results` equal to a batch computation over all input received so far."""

    # Columns that identify an input record, and columns that order its revisions.
    record_key: Sequence[str]
    revision: Sequence[str]
    output_mode = "append"
    settings: object | None = None
    results: UpsertTable

    def __init__(self, stream: DataFrame, folder: ResultFolder):
        self.stream, self.folder = stream, folder
        self.no_records = self.reduce(
            create_small_df(stream.sparkSession, [], stream.schema.simpleString())
        )
        self.records = self.table("records", self.no_records, self.record_key)

    def table(
        self, name: str, template_df: DataFrame, key: Sequence[str]
    ) -> UpsertTable:
        return UpsertTable(
            self.folder.spark, self.folder.path_of(name), template_df.schema, key
        )

    def start_from(self, baseline_df: DataFrame) -> None:
        """Initialize the results with the empty-input baseline, unless a previous run already did."""
        if self.results.next_version() == 0:
            self.results.replace(0, baseline_df)

    def records_of(self, group_keys_df: DataFrame) -> DataFrame:
        return self.records.matching(group_keys_df)

    @abstractmethod
    def reduce(self, batch_df: DataFrame) -> DataFrame:
        """Return the latest revision of each record in the batch."""

    @abstractmethod
    def refresh(self, version: int, changes_df: DataFrame) -> None:
        """Recompute and replace the results that depend on the changed records."""

    def catch_up(self) -> None:
        """Reconcile the stored tables with changes made outside the stream since the last run."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        self.refresh(
            version,
            self.records.upsert_newer(version, self.reduce(batch_df), self.revision),
        )

    def _progress_folder(self) -> str:
        """Return the checkpoint location, fingerprinted so that results from different settings cannot mix."""
        name = (
            "progress"
            if self.settings is None
            else f"progress-{fingerprint(self.settings)}"
        )
        if not all(
            path.endswith(name)
            for path in find_paths(self.folder.spark, self.folder.path, "progress*")
        ):
            raise ValueError(
                f"the stream in {self.folder.path} was started with other settings"
            )
        return self.folder.path_of(name)

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start or resume the stream with trigger interval `every`. If unset, process the available data and stop."""
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        checkpoint_path = self._progress_folder()
        self.catch_up()
        return (
            self.stream.writeStream.outputMode(self.output_mode)
            .foreachBatch(self.process)
            .option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )

    def run(self, every: str | None = None) -> DataFrame:
        """Run the stream until it terminates and return the stored results."""
        self.start(every).awaitTermination()
        return self.results.read()
