SELECT
    season, week, celebrity_name, eliminated_this_week::INT AS label, pro_name,
    judge_score_total, judge_score_pct, judge_rank, n_active, season_week_judge_total,
    count(*) OVER past AS weeks_seen_prev,
    coalesce(avg(judge_score_pct) OVER past, judge_score_pct) AS judge_pct_cummean_prev,
    coalesce(stddev_samp(judge_score_pct) OVER past, 0) AS judge_pct_cumstd_prev,
    judge_score_pct - judge_pct_cummean_prev AS judge_pct_delta_prevmean,
    CASE WHEN stddev_samp(judge_score_pct) OVER peers >= 1e-12
        THEN (judge_score_pct - avg(judge_score_pct) OVER peers) / stddev_samp(judge_score_pct) OVER peers ELSE 0
    END AS judge_pct_z,
    judge_rank / n_active AS judge_rank_norm
FROM weekly_panel
WHERE active_flag AND NOT withdrew_this_week
WINDOW
    past AS (PARTITION BY season, celebrity_name ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    peers AS (PARTITION BY season, week)
