"""Test a persisted study's report tables against reference SQL over the study's tables."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from cutline.execution import create_small_df
from cutline.functions.numeric import interval_sd
from cutline.plans import sql, study
from cutline.plans.reports import REPORTS
from tests.support import records


@pytest.fixture(scope="module")
def reported(spark, small_data, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("reports")
    manifest_df = study.study_report_run(
        spark, small_data, output_dir, design={"n_sims": 8}, effects={"n_refits": 2}
    )
    return output_dir, records(manifest_df.orderBy("stage_no"))


def test_interval_sd_depends_on_confidence_level(spark):
    bounds_df = create_small_df(
        spark,
        [(1.0, 4.92), (2.0, 1.0), (None, 1.0), (1.0, None)],
        "low double, high double",
    )
    sd_df = bounds_df.select(
        *(
            interval_sd(col("low"), col("high"), level)
            for level in (0.95, 0.9, 0.6826894921)
        )
    )
    valid, inverted, *incomplete = sd_df.collect()
    assert valid == pytest.approx((1, 3.92 / 3.2897072539, 1.96))
    assert inverted == (0, 0, 0) and incomplete == [(None, None, None)] * 2
    with pytest.raises(ValueError, match="between 0 and 1"):
        interval_sd(col("low"), col("high"), 95)


def test_manifest_has_row_counts_for_all_report_tables(reported):
    output_dir, manifest = reported
    assert [(row["stage_no"], row["output_name"]) for row in manifest] == list(
        enumerate(REPORTS, 1)
    )
    assert all(
        0 < row["n_rows"] == len(pq.read_table(output_dir / row["output_name"]))
        for row in manifest
    )


def test_rerun_overwrites_reports_without_modifying_study(spark, small_data, reported):
    def get_study_mtimes() -> dict:
        return {
            path: path.stat().st_mtime_ns for path in (output_dir / "study").rglob("*")
        }

    output_dir, manifest = reported
    mtimes_before = get_study_mtimes()
    assert (
        records(
            study.study_report_run(
                spark, small_data, output_dir, output_dir / "study"
            ).orderBy("stage_no")
        )
        == manifest
    )
    assert get_study_mtimes() == mtimes_before
