"""Tests for the physical plan properties that scalability depends on."""

import re

import pytest

from cutline.catalog import catalog
from cutline.execution import materialize
from cutline.operators import panel, signals
from cutline.plans.inputs import Inputs
from cutline.settings import SignalSettings
from tests.support import (
    make_estimate,
    make_score_sheet,
    measure_shuffle_records,
    write_tables,
)


@pytest.fixture
def plan_at_scale(spark, capsys):
    """Yield a function that returns a DataFrame's plan, with auto-broadcast disabled to simulate large tables."""

    def explain_plan(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield explain_plan
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_scans_push_down_filters_and_prune_columns(spark, small_data, plan_at_scale):
    plan = plan_at_scale(
        Inputs(spark, small_data)
        .shares(["rank"])
        .filter("season = 3")
        .select("fan_share"),
        "formatted",
    )
    pushed_filters, schemas = (
        re.findall(f"{label}: (.*)", plan) for label in ("PushedFilters", "ReadSchema")
    )
    assert len(pushed_filters) == 2 and all(
        "EqualTo(season,3)" in filters for filters in pushed_filters
    )
    assert "EqualTo(mechanism,rank)" in pushed_filters[0]
    assert not re.search(
        "celebrity_industry|sent_at|share_p05|published_at", " ".join(schemas)
    )


def test_contestants_with_null_window_bypass_join(spark, small_data, plan_at_scale):
    inputs = Inputs(spark, small_data)
    contestants_df = panel.distinct_contestants(inputs.table("score_sheets"))
    requests_df = materialize(
        signals.with_windows(
            contestants_df, inputs.table("season_pages"), SignalSettings()
        )
    )
    plan = plan_at_scale(
        signals.search_trend_signals(requests_df, inputs.table("trend_points"), "US")
    )
    assert re.search(r"Filter .*isnull\(window_end[^\n]*\n[ +-]*Scan ExistingRDD", plan)


def test_deduplication_uses_partial_aggregation_before_shuffle(
    spark, small_data, plan_at_scale
):
    inputs = Inputs(spark, small_data)
    for df in (inputs.panel, inputs.estimates):
        assert "partial_max_by" in plan_at_scale(df).rpartition("Exchange")[2]


def test_skewed_estimate_revisions_are_deduplicated_before_first_shuffle(
    spark, tmp_path
):
    revisions = [make_estimate(1, 1, "Ann", i / 40_000) for i in range(1, 30_001)]
    sheets = [make_score_sheet(1, name, None, 5) for name in ("Ann", "Ben")]
    estimates = [*revisions, *revisions[:10_000], make_estimate(1, 1, "Ben", 0.25)]
    shares_df = catalog()["round_shares"](
        spark, write_tables(tmp_path, score_sheets=sheets, share_estimates=estimates)
    )
    assert max(measure_shuffle_records(shares_df)) <= 4
    actual_df = shares_df.filter("mechanism = 'percent'").select(
        "celebrity_name", "fan_share"
    )
    assert dict(actual_df.collect()) == {"Ann": 0.75, "Ben": 0.25}


def test_size_estimates_do_not_compound_across_materialized_joins(spark):
    df = materialize(spark.range(10))
    for _ in range(12):
        df = materialize(df.join(df.groupBy("id").count(), "id").select("id"))
    assert (
        df.count() == 10
        and df._jdf.queryExecution().analyzed().stats().sizeInBytes() < 10**60
    )
