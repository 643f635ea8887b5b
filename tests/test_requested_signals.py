"""Unrequested fetches must be filtered out before the shuffle, and requested ones must never be dropped."""

from datetime import date, timedelta

import pytest

from cutline.execution import materialize, create_small_df
from cutline.operators import membership, signals
from cutline.operators.membership import prefilter_by_keys
from cutline.plans import signals as plans
from cutline.settings import SignalSettings
from cutline.sources.tables import read_table
from tests.support import (
    DEFAULT_TIMESTAMP,
    assert_same_rows,
    run_reference_sql,
    index_by_key,
    measure_shuffle_records,
    write_tables,
)

REQUESTS_SCHEMA = "season bigint, celebrity_name string, article string, window_start date, window_end date"


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins so Spark only broadcasts DataFrames the library has checked."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize(
    ("exact_keys", "max_blocks", "most_unwanted"),
    [(10**6, 1, 0), (0, 10**6, 30), (0, 160, 4500), (0, 10, 90_000)],
)
def test_prefilter_keeps_all_matches_and_bounds_false_positives(
    spark, monkeypatch, exact_keys, max_blocks, most_unwanted
):
    monkeypatch.setattr(membership, "EXACT_KEYS", exact_keys)
    monkeypatch.setattr(membership, "MAX_BLOCKS", max_blocks)
    df = spark.range(100_000).selectExpr(
        "id", "string(id % 1000) AS hash", "id DIV 1000 AS block"
    )
    keys_df = df.filter("id % 10 = 3").selectExpr("hash", "int(block) AS block")
    filtered = prefilter_by_keys(
        df, keys_df.union(keys_df.limit(5)).union(spark.sql("SELECT NULL, 1"))
    ).toArrow()
    matched_ids = [row_id for row_id in filtered["id"].to_pylist() if row_id % 10 == 3]
    assert filtered.column_names == df.columns and sorted(matched_ids) == list(
        range(3, 100_000, 10)
    )
    assert len(filtered) - len(matched_ids) <= most_unwanted


def test_prefilter_with_empty_keys_returns_no_rows(spark):
    assert prefilter_by_keys(spark.range(10), spark.range(0)).count() == 0


@pytest.mark.parametrize("exact_keys", [1000, 0])
def test_unrequested_views_are_filtered_before_shuffle(
    spark, tmp_path, monkeypatch, capsys, as_if_large, exact_keys
):
    def make_fetches(article: str, n_days: int, n_fetches: int) -> list[dict]:
        days = (date(2020, 1, 1) + timedelta(days=day) for day in range(n_days))
        rows = (
            (fetch_id, article, day, fetch_id, DEFAULT_TIMESTAMP)
            for day in days
            for fetch_id in range(1, n_fetches + 1)
        )
        return [
            dict(
                zip(
                    ["fetch_id", "article", "view_date", "view_count", "fetched_at"],
                    row,
                )
            )
            for row in rows
        ]

    monkeypatch.setattr(membership, "EXACT_KEYS", exact_keys)
    view_rows = [
        *make_fetches("Ann", 1000, 20),
        *(row for i in range(300) for row in make_fetches(f"Other {i}", 30, 1)),
    ]
    page_views_df = read_table(
        spark, write_tables(tmp_path, page_views=view_rows), "page_views"
    )
    requests_df = materialize(
        create_small_df(
            spark,
            [(1, "Ann", "Ann", date(2020, 1, 3), date(2020, 1, 12))],
            REQUESTS_SCHEMA,
        )
    )
    summary_df = signals.page_view_signals(requests_df, page_views_df, SignalSettings())

    summary_df.explain()
    plan_above_scan = capsys.readouterr().out.partition("FileScan")[0]
    pre_shuffle_plan = plan_above_scan.rpartition("Exchange hashpartitioning")[2]
    assert "partial_max" in pre_shuffle_plan and "LeftSemi" in pre_shuffle_plan
    assert plan_above_scan.rpartition("Generate posexplode")[2].count("Exchange") == 1
    assert max(measure_shuffle_records(summary_df)) <= 3
    actual = index_by_key(summary_df, "article")["Ann"]
    assert (actual["pageviews_days"], actual["pageviews_sum"]) == (10, 200)


@pytest.mark.parametrize("name", ["page_view_signals", "search_trend_signals"])
def test_signals_match_reference_with_undersized_bloom_filter(
    spark, medium_data, monkeypatch, as_if_large, name
):
    monkeypatch.setattr(membership, "EXACT_KEYS", 0)
    monkeypatch.setattr(membership, "MAX_BLOCKS", 128)
    assert_same_rows(
        getattr(plans, name)(spark, medium_data), run_reference_sql(name, medium_data)
    )
