"""Streaming results must match the batch queries, regardless of micro-batch boundaries or interrupted runs."""

import os
import time
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from cutline.plans import streams
from cutline.settings import InferenceSettings
from cutline.sources.results import ResultFolder
from cutline.sources.schemas import INPUT_SCHEMAS
from cutline.sources.tables import stream_table
from cutline.sources.upserts import UpsertTable
from cutline.streaming.jobs import PanelJob
from tests.support import make_arrow_table, assert_same_rows, records, make_score_sheet


def prepare_landing_dir(folder: Path, data_dir: str, streaming_table: str) -> Path:
    """Symlink the static tables into `folder` and return an empty landing directory for the streaming table."""
    folder.mkdir()
    for name in INPUT_SCHEMAS.keys() - {streaming_table}:
        (folder / f"{name}.parquet").symlink_to(Path(data_dir, f"{name}.parquet"))
    (folder / f"{streaming_table}.parquet").mkdir()
    return folder / f"{streaming_table}.parquet"


def test_upsert_reads_and_rewrites_only_affected_buckets(spark, tmp_path):
    initial_df = spark.range(2000).selectExpr("id AS key", "0 AS value")
    UpsertTable(spark, str(tmp_path), initial_df.schema, ["key"], n_buckets=8).replace(
        0, initial_df
    )
    table = UpsertTable(
        spark, str(tmp_path), initial_df.schema, ["key"], changes_per_snapshot=1
    )
    updates_df = initial_df.filter("pmod(xxhash64(key), 8) < 2").selectExpr(
        "key", "1 AS value"
    )
    unaffected_files = {
        path: path.read_bytes() for path in tmp_path.glob("*/key_bucket=[2-7]/part-*")
    }
    for path in unaffected_files:
        path.write_text("unreadable, made up for the test")
    assert (
        table.upsert_newer(1, updates_df, ["value"]).count() == updates_df.count() > 200
        and len(unaffected_files) == 6
    )
    for kind in ("changes", "snapshot"):
        assert {path.name for path in tmp_path.glob(f"*1-{kind}-8/key_*")} == {
            "key_bucket=0",
            "key_bucket=1",
        }
    for path, content in unaffected_files.items():
        path.write_bytes(content)
    assert dict(table.read().collect()) == dict(initial_df.collect()) | dict(
        updates_df.collect()
    )


def test_stream_cannot_resume_with_different_settings(spark, small_data, tmp_path):
    landing_dir = prepare_landing_dir(tmp_path / "data", small_data, "score_sheets")
    streams.stream_fan_share_inference(spark, landing_dir.parent, tmp_path)
    with pytest.raises(ValueError, match="other settings"):
        streams.stream_fan_share_inference(
            spark, landing_dir.parent, tmp_path, settings=InferenceSettings(seed=1)
        )


def test_running_stream_keeps_output_readable_and_accepts_new_score_columns(
    spark, small_data, tmp_path
):
    landing_dir = prepare_landing_dir(tmp_path / "the data", small_data, "score_sheets")
    job = PanelJob(
        stream_table(spark, landing_dir.parent, "score_sheets"),
        ResultFolder(spark, tmp_path / "output"),
    )
    query = job.start(every="200 milliseconds")
    try:
        for season in (1, 2):
            sheets = make_arrow_table(
                "score_sheets", [make_score_sheet(season, "Ann", None, 5)]
            )
            if season == 2:
                sheets = sheets.append_column("week1_judge5_score", [["4"]])
                sheets = sheets.append_column("week12_judge1_score", [["7"]])
            pq.write_table(sheets, tmp_path / "incoming")
            (tmp_path / "incoming").rename(landing_dir / f"{season}.parquet")
            time.sleep(0.5)
            query.processAllAvailable()
            totals = sorted(
                job.results.read()
                .select("season", "week", "judge_score_total")
                .collect()
            )
            assert totals == [
                row for row in [(1, 1, 5), (2, 1, 9), (2, 12, 7)] if row[0] <= season
            ]
    finally:
        query.stop()


def test_upserts_match_reference_dict_across_snapshots_and_retries(spark, tmp_path):
    schema = StructType.fromDDL("key int, value int")
    table, expected = (
        UpsertTable(spark, str(tmp_path), schema, ["key"], changes_per_snapshot=3),
        {},
    )
    rng = np.random.default_rng(0)
    for version in range(8):
        changes = {
            int(key): [version] * rng.integers(3)
            for key in rng.choice(6, 3, replace=False)
        }
        updates_df = spark.createDataFrame(
            [(key, value) for key, values in changes.items() for value in values],
            schema,
        )
        for _ in range(1 + (version == 3)):
            table.replace(
                version,
                updates_df,
                spark.createDataFrame([(key,) for key in changes], "key int"),
            )
        expected |= changes
        assert_same_rows(
            table.read(),
            [
                {"key": key, "value": value}
                for key, values in expected.items()
                for value in values
            ],
        )
    assert (
        max(
            Counter(
                path.rsplit("/", 2)[1] for path in table.read().inputFiles()
            ).values()
        )
        <= 3
    )

    committed_rows = records(table.read())
    uncommitted_dir = tmp_path / f"{8:012d}-changes-3"
    uncommitted_dir.mkdir()
    (uncommitted_dir / "part-0.parquet").write_text(
        "half of a file, made up for the test"
    )
    assert table.next_version() == 8
    assert_same_rows(table.read(), committed_rows)
