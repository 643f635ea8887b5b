WITH standings AS (
    SELECT
        season, week, me.celebrity_name, me.judge_score_pct,
        avg((peer.judge_score_total <= me.judge_score_total)::INT) AS standing
    FROM weekly_panel AS me JOIN weekly_panel AS peer USING (season, week)
    WHERE me.active_flag AND peer.active_flag
    GROUP BY ALL
)
SELECT
    season, celebrity_name,
    count(*) AS n_weeks_active, avg(judge_score_pct) AS judge_score_pct_mean, avg(standing) AS tpi
FROM standings
GROUP BY ALL
