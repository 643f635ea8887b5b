SELECT
    mechanism, count(*) AS n_rows,
    avg(match_rate_percent) AS match_rate_percent_mean, stddev_samp(match_rate_percent) AS match_rate_percent_std,
    avg(match_rate_rank) AS match_rate_rank_mean, stddev_samp(match_rate_rank) AS match_rate_rank_std,
    avg(diff_weeks_percent_vs_rank / greatest(n_exit_weeks, 1)) AS controversy_rate_mean,
    stddev_samp(diff_weeks_percent_vs_rank / greatest(n_exit_weeks, 1)) AS controversy_rate_std
FROM rule_comparison_sweep
GROUP BY mechanism
