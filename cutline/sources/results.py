"""Read and write tables in a job's output directory."""

import json
import logging
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cutline.execution import new_run_dir, run_concurrently, create_small_df
from cutline.sources.schemas import STAGE_SCHEMAS
from cutline.sources.tables import find_paths, has_non_spark_files

# Readers rely on the `_SUCCESS` marker to detect complete tables, so enable it regardless of the cluster default.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# Escape quotes by doubling them, as spreadsheets expect, and preserve whitespace and line breaks within fields.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_log = logging.getLogger(__name__)


class ResultFolder:
    """A directory of named tables. Each write overwrites only its own table, so reruns never duplicate rows.

    If no path is given, tables are written to a new directory under the session's shared checkpoint directory.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = new_run_dir(spark) if path is None else str(path).rstrip("/")

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def holds(self, name: str) -> bool:
        """Check whether the table was fully written, based on its `_SUCCESS` marker."""
        return bool(find_paths(self.spark, self.path_of(name), "_SUCCESS"))

    def refuse_to_replace(self, name: str) -> None:
        """Raise FileExistsError if the table, its CSV export or its metadata already exists."""
        if existing_paths := find_paths(
            self.spark, self.path, f"{{{name},{name}.csv,{name}.meta}}"
        ):
            raise FileExistsError(
                f"{existing_paths[0]} already exists; pass overwrite=True to replace it"
            )

    def _target(self, name: str) -> str:
        """Return the output path, raising if it contains non-Spark files so unrelated data is never overwritten."""
        if has_non_spark_files(self.spark, self.path_of(name)):
            raise FileExistsError(
                f"{self.path_of(name)} is not a result table, so it is left alone"
            )
        _log.info("writing %s", self.path_of(name))
        return self.path_of(name)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write the DataFrame as Parquet and return the stored table."""
        df.write.mode("overwrite").options(**SUCCESS_MARKER_OPTIONS).parquet(
            self._target(name)
        )
        return self.spark.read.schema(STAGE_SCHEMAS.get(name, df.schema)).parquet(
            self.path_of(name)
        )

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently."""
        stored_dfs = run_concurrently(
            self.spark, [partial(self.write, name, df) for name, df in tables.items()]
        )
        return dict(zip(tables, stored_dfs, strict=True))

    def read(self, name: str) -> DataFrame:
        """Read a table written by an upstream stage, using its declared schema if it has one."""
        if not self.holds(name):
            raise FileNotFoundError(
                f"table {name} is missing or incomplete in {self.path}"
            )
        reader = (
            self.spark.read.schema(STAGE_SCHEMAS[name])
            if name in STAGE_SCHEMAS
            else self.spark.read
        )
        return reader.parquet(self.path_of(name))

    def export(self, name: str, df: DataFrame, sort_columns: Sequence[str]) -> None:
        """Export to `NAME.csv` as spreadsheet-friendly part files with headers, globally sorted across files."""
        df.orderBy(*sort_columns).write.mode("overwrite").options(**CSV_DIALECT).csv(
            self._target(f"{name}.csv")
        )

    def publish(
        self, name: str, df: DataFrame, sort_columns: Sequence[str]
    ) -> DataFrame:
        """Write the DataFrame as Parquet for downstream stages, then export the stored table as CSV."""
        stored_df = self.write(name, df)
        self.export(name, stored_df, sort_columns)
        return stored_df

    def describe(self, name: str, **metadata: Any) -> None:
        """Write the table's provenance metadata and run timestamp to `NAME.meta` as a single JSON line."""
        metadata_json = json.dumps(
            {"table": name, **metadata, "run_time": datetime.now(UTC).isoformat()},
            default=str,
        )
        metadata_df = create_small_df(self.spark, [(metadata_json,)], "note string")
        metadata_df.coalesce(1).write.mode("overwrite").text(
            self._target(f"{name}.meta")
        )
