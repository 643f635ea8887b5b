SELECT
    season, rule_name,
    round(coalesce(stddev_samp(tpi_season_avg) / avg(tpi_season_avg), 0), 9) AS tpi_cv,
    1 / (stddev_samp(avg(tpi_season_avg)) OVER (PARTITION BY rule_name) + 0.01) AS tpi_consistency,
    1 / (stddev_samp(avg(fan_vs_uniform_contrast)) OVER (PARTITION BY rule_name) + 0.01) AS fan_consistency,
    1 / (stddev_samp(avg(robust_fail_rate)) OVER (PARTITION BY rule_name) + 0.01) AS robust_consistency
FROM rule_scorecard
GROUP BY season, rule_name
