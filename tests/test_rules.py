"""Single-round tests with hand-computed expected results."""

from itertools import combinations

import numpy as np
import pytest

from cutline.operators import comparison, estimates, panel, risk, rules, shares
from cutline.plans import shares as plans
from cutline.plans.inputs import Inputs
from cutline.settings import Shock
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    make_estimate,
    group_by_key,
    index_by_key,
    records,
    make_score_sheet,
    table,
)

FAN_SHARES = (0.11, 0.37, 0.32, 0.20)


def make_elimination_rounds(
    spark, totals, fan_shares, *exit_sets: str, mechanisms=("percent",)
):
    """Build one single-week season per exit set, each with contestants A, B, C and so on."""
    contestants = [
        (season, *entry)
        for season in range(len(exit_sets))
        for entry in zip("ABCDEFGH", totals, fan_shares)
    ]
    sheets = [
        make_score_sheet(
            season, name, "Eliminated" * (name in exit_sets[season]), total
        )
        for season, name, total, _ in contestants
    ]
    estimate_rows = [
        make_estimate(season, 1, name, share, mechanism=mechanism)
        for season, name, _, share in contestants
        for mechanism in mechanisms
    ]
    panel_df = panel.with_week_positions(
        panel.build_panel(table(spark, "score_sheets", sheets))
    )
    return shares.attach_estimates(
        panel_df,
        estimates.get_latest_estimates(table(spark, "share_estimates", estimate_rows)),
        mechanisms,
    )


def test_judge_save_overrides_rank_rule(spark):
    result = comparison.compare_rounds(
        make_elimination_rounds(spark, (25, 20, 21, 26), FAN_SHARES, "A")
    ).first()
    assert (result.pred_exit_rank, result.match_rank) == ("A", 1)
    # B and C tie for second worst; the tie-break on name selects B.
    assert (result.pred_exit_rank_judge_save, result.match_rank_judge_save) == ("B", 0)


def test_percent_rule_exit_probabilities_and_compressed_shares(spark):
    rounds_df = make_elimination_rounds(spark, (29, 28, 30, 30), FAN_SHARES, "A")
    actual = (
        shares.compress(risk.first_exit_probabilities(rounds_df))
        .orderBy("celebrity_name")
        .toArrow()
        .to_pydict()
    )
    expected = {
        "judge_rank": [3, 4, 1.5, 1.5],
        "blend": [0.178932, 0.304658, 0.288205, 0.228205],
        "exit_probability": [0.809830, 0.012255, 0.021208, 0.156707],
        "share_sqrt": [0.169836, 0.311483, 0.289674, 0.229007],
        "share_log": [0, 0.421379, 0.370945, 0.207676],
        "share_cap": [0.111675, 0.360406, 0.324873, 0.203046],
    }
    for name, values in expected.items():
        assert actual[name] == pytest.approx(values, abs=1e-6)
    assert [
        row["celebrity_name"] for row in records(rules.predict_exits(rounds_df))
    ] == ["A"] * 7


def test_higher_judge_weight_changes_predicted_exit(spark):
    rounds_df = make_elimination_rounds(spark, (25, 20, 21, 26), FAN_SHARES, "A")
    assert [
        comparison.compare_rounds(rounds_df, alpha).first().pred_exit_percent
        for alpha in (0.5, 0.95)
    ] == ["A", "B"]


def test_exit_set_probabilities_are_numerically_stable_with_extreme_weights(spark):
    rounds_df = make_elimination_rounds(
        spark, (1, 2, 3, 4), (0.1, 0.2, 0.3, 0.4), "AB", "AC", mechanisms=("rank",)
    )
    probabilities = index_by_key(risk.exit_set_probabilities(rounds_df), "season")
    assert probabilities[0]["set_probability"] == pytest.approx(1, abs=1e-12)
    assert probabilities[1]["set_probability"] == pytest.approx(
        np.exp(-1 / 0.03), rel=1e-9, abs=0
    )


def test_exit_set_probabilities_sum_to_one_per_set_size(spark):
    exit_sets = [
        "".join(names) for size in range(8) for names in combinations("ABCDEFG", size)
    ]
    rounds_df = make_elimination_rounds(
        spark,
        (5, 6, 6, 7, 8, 9, 9),
        (0.2, 0.1, 0.15, 0.1, 0.2, 0.15, 0.1),
        *exit_sets,
        mechanisms=("percent", "rank")
    )
    for (_, n_exit), rows in group_by_key(
        risk.exit_set_probabilities(rounds_df), "mechanism", "n_exit"
    ).items():
        probabilities = [row["set_probability"] for row in rows]
        assert (
            probabilities == [None]
            if n_exit == 7
            else sum(probabilities) == pytest.approx(1, abs=1e-12)
        )


def test_shocks_select_expected_targets(spark):
    rounds_df = make_elimination_rounds(spark, (25, 20, 21, 26), FAN_SHARES, *[""] * 90)

    def get_targets(shock: Shock, seed: int = 1) -> list[str]:
        return [
            row["celebrity_name"]
            for row in records(
                shares.shock(rounds_df, [shock], seed)
                .where("is_target")
                .orderBy("season")
            )
        ]

    assert get_targets(Shock("add", 2)) == ["B"] * 90
    assert get_targets(Shock("add", 2, "named", "D")) == ["D"] * 90
    sampled_targets = get_targets(Shock("add", 2, "bottom_k"))
    assert (
        len(sampled_targets) == 90
        and set(sampled_targets) == set("ABC")
        and sampled_targets != get_targets(Shock("add", 2, "bottom_k"), seed=2)
    )
    noop_shocks = [
        Shock("multiply", 1),
        Shock("add", 1),
        Shock("redistribute", 5, "named", "Nobody"),
    ]
    for row in records(shares.shock(rounds_df.where("season = 0"), noop_shocks)):
        assert row["shocked_share"] == pytest.approx(
            FAN_SHARES["ABCD".index(row["celebrity_name"])]
        )


def test_imputed_share_distribution_matches_estimate_intervals(spark, small_data):
    imputed_pdf = plans.imputed_shares(spark, small_data).toArrow().to_pandas()
    join_keys = ["season", "week", "celebrity_name"]
    reference_pdf = (
        run_reference_sql("round_shares", small_data)
        .to_pandas()
        .merge(run_reference_sql("current_estimates", small_data).to_pandas(), "left")
    )
    joined_pdf = imputed_pdf.merge(
        reference_pdf[reference_pdf.mechanism == "percent"], on=join_keys
    )
    assert len(joined_pdf) == len(imputed_pdf) == 25 * len(reference_pdf)
    raw_sigma = (
        np.log(joined_pdf.share_p95.clip(1e-9) / joined_pdf.share_p05.clip(1e-9))
        / 3.2897072539
    )
    np.testing.assert_allclose(
        joined_pdf.sigma, raw_sigma.clip(0, 5).fillna(0), atol=1e-12
    )
    replicate_keys = ["season", "week", "replicate"]
    np.testing.assert_allclose(
        joined_pdf.groupby(replicate_keys).imputed_share.sum(), 1
    )

    noisy_pdf = joined_pdf[joined_pdf.sigma > 0].assign(
        shift=lambda pdf: np.log(pdf.imputed_share / pdf.fan_share.clip(1e-9))
    )
    sorted_groups = noisy_pdf.sort_values("celebrity_name").groupby(replicate_keys)
    pairs_pdf = sorted_groups.nth(0).merge(sorted_groups.nth(1), on=replicate_keys)
    z = (pairs_pdf.shift_x - pairs_pdf.shift_y) / np.hypot(
        pairs_pdf.sigma_x, pairs_pdf.sigma_y
    )
    assert (
        abs(z.mean()) < 0.05
        and abs(z.std() - 1) < 0.05
        and abs((z.abs() > 1.96).mean() - 0.05) < 0.015
    )


def test_imputation_does_not_depend_on_row_order(spark, awkward_data):
    shares_df = Inputs(spark, awkward_data).shares(["percent"])
    reordered_df = shares_df.repartition(5).sortWithinPartitions("judge_score_total")
    assert_same_rows(
        shares.impute(shares_df, 3), shares.impute(reordered_df, 3), tolerance=0
    )
