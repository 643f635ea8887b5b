SELECT
    rule_name, outlier_mult,
    avg(tpi_season_avg) AS tpi_mean,
    1.96 * coalesce(avg(tpi_std / sqrt(tpi_n)), 0) AS tpi_band,
    avg(fan_vs_uniform_contrast) AS fan_mean,
    1.96 * sqrt(coalesce(avg(fan_vs_uniform_contrast_se ** 2), 0)) AS fan_band,
    avg(robust_fail_rate) AS fail_mean,
    1.96 * sqrt(
        coalesce(var_samp(robust_fail_rate) / count(robust_fail_rate), 0) + coalesce(avg(robust_fail_rate_se ** 2), 0)
    ) AS fail_band,
    row_number() OVER (
        PARTITION BY outlier_mult ORDER BY round(avg(robust_fail_rate), 9) NULLS LAST, rule_name
    )::INT AS robustness_rank
FROM rule_scorecard
GROUP BY rule_name, outlier_mult
