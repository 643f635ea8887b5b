WITH rated AS (
    SELECT
        season, mechanism, count_withdraw_as_exit, n_weeks, n_exit_weeks, match_rate_percent, match_rate_rank,
        diff_weeks_percent_vs_rank, mean_fan_share_observed, mean_judge_pct_observed,
        n_exit_weeks / greatest(n_weeks, 1) AS exit_rate,
        diff_weeks_percent_vs_rank / greatest(n_exit_weeks, 1) AS controversy_rate,
        coalesce(era, 'other') AS season_era,
        row_number() OVER (
            ORDER BY match_rate_percent DESC NULLS LAST, mechanism, count_withdraw_as_exit DESC, season
        ) AS place
    FROM rule_comparison_sweep LEFT JOIN season_eras USING (season)
)
SELECT * EXCLUDE (place), match_rate_percent IS NOT NULL AND (
    place = min(place) OVER same_policy AND count(*) OVER same_policy > 1
    OR place = min(place) OVER same_era AND count(*) OVER same_era > 1
) AS is_best
FROM rated
WINDOW same_policy AS (PARTITION BY count_withdraw_as_exit), same_era AS (PARTITION BY season_era)
