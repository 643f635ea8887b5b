SELECT
    season, week AS final_week, n_active AS n_finalists,
    celebrity_name AS top_judge_final, judge_score_pct AS top_judge_pct
FROM weekly_panel
QUALIFY row_number() OVER (PARTITION BY season ORDER BY week DESC, judge_score_total DESC, celebrity_name) = 1
