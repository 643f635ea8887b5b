WITH votes AS (
    SELECT *, unnest(['percent', 'rank']) AS mechanism FROM weekly_panel WHERE active_flag
), filled AS (
    SELECT *, coalesce(share_mean, 1 / n_active) AS raw
    FROM votes LEFT JOIN current_estimates USING (season, week, celebrity_name, mechanism)
)
SELECT
    season, week, celebrity_name, mechanism, judge_score_total, judge_score_pct, judge_rank, n_active,
    eliminated_this_week OR withdrew_this_week AS is_exit,
    share_mean IS NULL AS was_missing,
    CASE WHEN sum(raw) OVER vote > 0 THEN raw / sum(raw) OVER vote ELSE 1 / n_active END AS fan_share,
    rank() OVER (vote ORDER BY raw DESC)
        + (count(*) OVER (PARTITION BY season, week, mechanism, raw) - 1) / 2 AS fan_rank
FROM filled
WINDOW vote AS (PARTITION BY season, week, mechanism)
