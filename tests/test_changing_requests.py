"""The page-view stream persists only requested data and must stay correct when the requests change."""

from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cutline.execution import materialize, create_small_df
from cutline.settings import SignalSettings
from cutline.sources.results import ResultFolder
from cutline.sources.tables import read_table, stream_table
from cutline.streaming.jobs import PageViewJob
from tests.support import DEFAULT_TIMESTAMP, make_arrow_table
from tests.test_requested_signals import REQUESTS_SCHEMA


def date_from_offset(offset: int) -> date:
    return date(2020, 1, 1) + timedelta(days=offset)


def write_page_view_fetch(folder: Path, fetch_id: int, **daily_views: int) -> None:
    """Write one fetch containing 100 days of page views for each article."""
    rows = [
        {
            "fetch_id": fetch_id,
            "article": article,
            "view_date": date_from_offset(offset),
            "view_count": views,
            "fetched_at": DEFAULT_TIMESTAMP,
        }
        for article, views in daily_views.items()
        for offset in range(100)
    ]
    (folder / "page_views.parquet").mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table("page_views", rows),
        folder / "page_views.parquet" / f"{fetch_id}.parquet",
    )


def make_page_view_job(
    spark, folder: Path, **requests: tuple[str | None, int, int]
) -> PageViewJob:
    rows = [
        (1, name, article, date_from_offset(start), date_from_offset(end))
        for name, (article, start, end) in requests.items()
    ]
    sources = (
        reader(spark, folder, "page_views") for reader in (stream_table, read_table)
    )
    requests_df = materialize(create_small_df(spark, rows, REQUESTS_SCHEMA))
    return PageViewJob(
        *sources, ResultFolder(spark, folder / "output"), requests_df, SignalSettings()
    )


def totals(job: PageViewJob) -> dict[str, int | None]:
    return dict(job.run().select("celebrity_name", "pageviews_sum").collect())


def test_skips_unrequested_fetches_and_writes_nothing_without_new_data(spark, tmp_path):
    write_page_view_fetch(tmp_path, 1, A=1, B=10)
    for _ in range(2):
        job = make_page_view_job(spark, tmp_path, Ann=("A", 0, 9), Nobody=(None, 0, 9))
        assert totals(job) == {"Ann": 10, "Nobody": None}
        assert job.results.next_version() == 2
    stored_rows = job.records.read().collect()
    assert {row.article for row in stored_rows} == {"A"} and len(stored_rows) <= 24


def test_changed_requests_are_backfilled_even_after_crash(spark, tmp_path, monkeypatch):
    def crash(*args):
        raise OSError("a failure made up for the test")

    write_page_view_fetch(tmp_path, 1, A=1, B=10, C=100)
    initial_job = make_page_view_job(
        spark, tmp_path, Ann=("A", 0, 9), Ben=("B", 0, 9), Di=("A", 0, 4)
    )
    assert totals(initial_job) == {"Ann": 10, "Ben": 100, "Di": 5}

    # The backfill for Di persists Ann's new counts before they arrive on the stream.
    write_page_view_fetch(tmp_path, 2, A=2, B=20)
    new_requests = {
        "Ann": ("A", 0, 9),
        "Cy": ("C", 50, 52),
        "Di": ("A", 0, 59),
        "Nobody": (None, 0, 9),
    }
    failing_job = make_page_view_job(spark, tmp_path, **new_requests)
    monkeypatch.setattr(failing_job.results, "replace", crash)
    with pytest.raises(OSError, match="made up"):
        failing_job.run()
    assert totals(make_page_view_job(spark, tmp_path, **new_requests)) == {
        "Ann": 20,
        "Cy": 300,
        "Di": 120,
        "Nobody": None,
    }

    assert totals(make_page_view_job(spark, tmp_path, Ben=("B", 0, 9))) == {"Ben": 200}
