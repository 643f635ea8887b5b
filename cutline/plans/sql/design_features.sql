SELECT
    season, rule_name, alpha, sigma_scale, outlier_mult, n_sims,
    champion_mode_prob, champion_entropy, tpi_season_avg, fan_vs_uniform_contrast, robust_fail_rate,
    champion_mode_prob * (1 - champion_entropy) AS champion_predictability,
    tpi_season_avg * fan_vs_uniform_contrast AS system_balance,
    1 - robust_fail_rate AS robustness_score,
    alpha * outlier_mult AS alpha_outlier_interaction,
    coalesce(era, 'other') AS season_era
FROM rule_scorecard LEFT JOIN season_eras USING (season)
