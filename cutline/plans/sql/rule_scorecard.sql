WITH figures AS (
    SELECT
        season, rule_name, alpha, sigma_scale, outlier_mult, n_finalists, top_judge_final,
        count(tpi) AS tpi_n,
        avg(tpi) AS tpi_season_avg,
        CASE WHEN stddev_samp(tpi) < 1e-12 THEN 0 ELSE stddev_samp(tpi) END AS tpi_std,
        quantile_cont(tpi, 0.05) AS tpi_p05,
        quantile_cont(tpi, 0.95) AS tpi_p95,
        avg(differs) AS fan_vs_uniform_contrast,
        sqrt(var_pop(differs) / count(differs)) AS fan_vs_uniform_contrast_se,
        avg(fails) AS robust_fail_rate,
        sqrt(var_pop(fails) / count(fails)) AS robust_fail_rate_se
    FROM (
        SELECT *, (winner <> uniform_winner)::INT AS differs, (shocked_winner <> top_judge_final)::INT AS fails
        FROM judged_trials
    )
    GROUP BY season, rule_name, alpha, sigma_scale, outlier_mult, n_finalists, top_judge_final
)
SELECT * EXCLUDE (n_winners)
FROM stream_winner_concentration JOIN figures USING (season, rule_name, alpha, sigma_scale, outlier_mult)
