SELECT
    count(*) AS n_seasons,
    avg(diff_weeks_percent_vs_rank) AS diff_weeks_mean,
    stddev_samp(diff_weeks_percent_vs_rank) AS diff_weeks_std,
    avg(diff_weeks_percent_vs_rank / greatest(n_exit_weeks, 1)) AS disagreement_rate_mean,
    avg(match_rate_percent_judge_save - match_rate_percent) AS judge_save_delta_percent,
    avg(match_rate_rank_judge_save - match_rate_rank) AS judge_save_delta_rank
FROM rule_comparison_by_season
