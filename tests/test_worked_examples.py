"""Hand-computed results on synthetic rows, covering every issue code, null handling and tie-breaking."""

import math

import pytest

from cutline.execution import create_small_df
from cutline.operators.comparison import score_controversy
from cutline.plans import shares
from tests.support import (
    make_estimate,
    index_by_key,
    make_score_sheet,
    make_trial,
    write_tables,
)


def get_field_values(row: dict, field_names: str) -> list:
    return [row[name] for name in field_names.split()]


@pytest.fixture(scope="module")
def logged(tmp_path_factory) -> str:
    """Write a trial log and score sheets, and return their directory.

    Ann leads seasons 1 and 2 with merit 1, and Ben has merit 1/2. Season 3 has trials but no score sheets.
    """
    duplicate_trial = make_trial(
        1, "Ann", uniform_winner="Ann", shocked_winner="Ann", add_winner="Ben"
    )
    trials = [
        duplicate_trial,
        duplicate_trial,
        make_trial(
            1,
            "Ben",
            uniform_winner="Ann",
            shocked_winner="Ben",
            fixed_winner="Ann",
            replicate=15,
        ),
        make_trial(1, None, shocked_winner="Ben"),
        make_trial(1, "Ben", size=5.0, uniform_winner="Ben", shocked_winner="ann"),
        make_trial(2, "Ann", uniform_winner="Ann", shocked_winner="Ann"),
        make_trial(2, "Zed"),
        make_trial(2, "Ann", "percent_log", 5.0, shocked_winner="Ben"),
        make_trial(3, "Ann", "dynamic_weight", shocked_winner="Ann"),
    ]
    sheets = [
        make_score_sheet(season, name, None, score)
        for season in (1, 2)
        for name, score in (("Ann", 9), ("Ben", 6))
    ]
    return write_tables(
        tmp_path_factory.mktemp("logged"), trial_log=trials, score_sheets=sheets
    )


def test_controversy_assigns_zero_z_score_to_nulls_and_constants(spark):
    schema = """season long, diff_weeks_percent_vs_rank long, match_rate_percent double, match_rate_rank double,
        match_rate_percent_judge_save double, mean_fan_share_observed double, mean_judge_pct_observed double"""
    rows = [
        (1, 0, 0.5, None, None, 0.2, 0.2),
        (2, 1, 0.5, 1.0, None, 0.2, 0.2),
        (3, 2, 0.5, None, None, None, 0.2),
    ]
    assert sorted(
        score_controversy(
            create_small_df(spark, rows, schema), n_controversial=1, n_divergent=2
        ).collect()
    ) == [
        (1, -1, 0, 0, 0, 0, 0.2, True, False),
        (2, 0, 0, 0, 0, 0, 0, False, True),
        (3, 1, 0, 0, 0, 0, 0.2, False, True),
    ]


def test_histogram_bins_include_lower_bound(spark, tmp_path):
    estimate_rows = [
        make_estimate(1, week, "Ann", share)
        for week, share in enumerate([0.0, 0.07, 0.29, 0.3, None, -1.0])
    ]
    estimate_rows.append(make_estimate(1, 1, "Ann", 0.4, mechanism="rank"))
    data_dir = write_tables(tmp_path, share_estimates=estimate_rows)
    bins = index_by_key(shares.share_histogram(spark, data_dir), "mechanism", "bin_no")
    nonzero_counts = {
        key: row["n_values"] for key, row in bins.items() if row["n_values"]
    }
    assert len(bins) == 60 and nonzero_counts == {
        ("percent", 1): 1,
        ("percent", 8): 1,
        ("percent", 30): 2,
        ("rank", 16): 1,
    }
    assert bins["rank", 1]["bin_low"] == pytest.approx(-0.1)
