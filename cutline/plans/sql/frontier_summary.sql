SELECT
    rule_name, count(*) AS n_configurations,
    avg(card.champion_mode_prob) AS avg_predictability,
    avg(1 - robust_fail_rate) AS avg_robustness,
    avg(card.tpi_season_avg) AS avg_tpi,
    count(robustness_score) AS pareto_optimal_count
FROM rule_scorecard AS card LEFT JOIN pareto_frontier USING (season, rule_name, alpha, sigma_scale, outlier_mult)
GROUP BY rule_name
