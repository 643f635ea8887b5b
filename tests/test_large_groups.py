"""Test operators that partition large groups against reference results computed on each whole group."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from cutline.estimators.sums import accumulate
from cutline.operators import outcomes
from cutline.operators.pareto import mark_frontier
from cutline.operators.quantiles import exact_quantiles
from cutline.plans import signals
from tests.support import index_by_key, records

QUANTILE_LEVELS = {
    "lowest": 0.0,
    "low": 0.1,
    "median": 0.5,
    "high": 0.975,
    "highest": 1.0,
}


@pytest.mark.parametrize("sortable_rows", [10**6, 0])
@pytest.mark.parametrize("frequency", [None, "times"])
def test_quantiles_are_exact(spark, sortable_rows, frequency):
    rng = np.random.default_rng(0)
    groups = {
        "signed": rng.normal(size=3000) * 10.0 ** rng.integers(-200, 200, 3000),
        "narrow": 1 + rng.random(3000) * 1e-9,
        "hot": np.where(rng.random(3000) < 0.7, 0.25, rng.random(3000)),
        "zeros": np.array([-0.0, 0.0, 5e-324, -1.0]),
        "single": np.array([7.0, np.nan, np.inf]),
        "nothing": np.array([np.nan]),
    }
    pdf = pd.concat(
        pd.DataFrame({"group": name, "x": values}) for name, values in groups.items()
    )
    pdf["times"] = rng.integers(1, 5, len(pdf)) if frequency else 1
    df = spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))
    actual = index_by_key(
        exact_quantiles(df, ["group"], "x", QUANTILE_LEVELS, frequency, sortable_rows),
        "group",
    )
    assert actual.keys() == groups.keys() - {"nothing"}
    for name, group in pdf[np.isfinite(pdf.x)].groupby("group"):
        expected = np.quantile(
            np.repeat(group.x, group.times), list(QUANTILE_LEVELS.values())
        )
        np.testing.assert_allclose(
            [actual[name][level] for level in QUANTILE_LEVELS],
            expected,
            rtol=1e-12 if name == "signed" else 1e-15,
        )


@pytest.mark.parametrize("points_per_step", [10_000, 40])
def test_large_pareto_frontier_matches_brute_force(spark, points_per_step):
    points = (20 * np.random.default_rng(0).dirichlet(np.ones(3), 800)).round()
    df = spark.createDataFrame(
        pd.DataFrame(points, columns=list("abc")).reset_index()
    ).repartition(3)
    actual = (
        mark_frontier(df, list("abc"), points_per_step)
        .orderBy("index")
        .toArrow()["on_frontier"]
        .to_pylist()
    )
    expected = [
        not ((points >= point).all(axis=1) & (points > point).any(axis=1)).any()
        for point in points
    ]
    assert len(np.unique(points[expected], axis=0)) > 80
    assert actual == expected


def test_tree_aggregation_merges_partial_sums(spark):
    def add_batch(batch, total, count):
        total += batch["id"].to_numpy().sum()
        count += len(batch)

    total, count = accumulate(
        spark.range(10_000, numPartitions=7), [(2, 2), (1,)], add_batch, merge_bytes=1
    )
    assert (total.tolist(), count.tolist()) == ([[49_995_000] * 2] * 2, [10_000])


def test_bootstrap_intervals_match_exact_distribution(spark):
    merits = expr(
        "array(struct(0.25D as tpi, 700L as wins), struct(0.75D as tpi, 300L as wins))"
    )
    scenario = {
        "rule_name": lit("rank"),
        **dict.fromkeys(["alpha", "sigma_scale", "outlier_mult"], lit(1.0)),
    }
    scores_df = (
        spark.range(300)
        .toDF("season")
        .withColumns({**scenario, "tpi_n": lit(1000), "merits": merits})
    )
    intervals = outcomes.with_merit_interval(scores_df).toArrow().to_pandas()
    z_scores = (intervals[["tpi_boot_p025", "tpi_boot_p975"]] - 0.4) / (
        0.5 * np.sqrt(0.21 / 1000)
    )
    np.testing.assert_allclose(z_scores.mean(), [-1.93, 1.93], atol=0.06)
    assert z_scores.abs().stack().between(1.4, 3.1).mean() >= 0.99


def test_approximate_quantiles_stay_within_rank_error(spark, medium_data):
    views = pd.read_parquet(f"{medium_data}/page_views.parquet")
    views_by_month = views.view_count.groupby(
        views.view_date.map(lambda day: day.replace(day=1))
    )
    profile = records(signals.approx_view_quantiles(spark, medium_data))
    assert len(profile) == views_by_month.ngroups
    for row in profile:
        raw_counts = views_by_month.get_group(row["month_start"])
        counts = raw_counts.dropna()
        assert [
            row[name] for name in ("n_rows", "n_missing", "views_min", "views_max")
        ] == [
            len(raw_counts),
            raw_counts.isna().sum(),
            counts.min(),
            counts.max(),
        ]
        for percentile in (5, 25, 50, 75, 95):
            value = row[f"q{percentile:02}"]
            assert value in counts.values
            assert (
                (counts < value).mean() - 0.01
                <= percentile / 100
                <= (counts <= value).mean() + 0.01
            )
