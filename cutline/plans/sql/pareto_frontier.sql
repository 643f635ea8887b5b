WITH points AS (
    SELECT
        season, rule_name, alpha, sigma_scale, outlier_mult,
        round(champion_mode_prob, 9) AS champion_mode_prob,
        round(coalesce(1 - robust_fail_rate, 0), 9) AS robustness_score,
        round(coalesce(tpi_season_avg, 0), 9) AS tpi_season_avg
    FROM rule_scorecard
)
SELECT * FROM points AS me
WHERE NOT EXISTS (
    SELECT 1 FROM points AS rival
    WHERE rival.champion_mode_prob >= me.champion_mode_prob
        AND rival.robustness_score >= me.robustness_score
        AND rival.tpi_season_avg >= me.tpi_season_avg
        AND (
            rival.champion_mode_prob > me.champion_mode_prob
            OR rival.robustness_score > me.robustness_score
            OR rival.tpi_season_avg > me.tpi_season_avg
        )
)
