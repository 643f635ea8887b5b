SELECT
    season, week, celebrity_name,
    CASE
        WHEN round(judge_score_pct, 12) > 0.7 AND round(share_mean, 12) < 0.3 THEN 'judges'
        WHEN round(judge_score_pct, 12) < 0.3 AND round(share_mean, 12) > 0.7 THEN 'fans'
    END AS favoured_by,
    judge_score_pct, share_mean, eliminated_this_week
FROM weekly_panel JOIN current_estimates USING (season, week, celebrity_name)
WHERE active_flag AND mechanism = 'percent' AND favoured_by IS NOT NULL
