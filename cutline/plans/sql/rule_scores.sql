WITH weeks AS (
    SELECT
        season, week, week = max(week) OVER whole_season AS is_final,
        CASE WHEN count(*) OVER whole_season = 1 THEN 0.5
            ELSE 0.35 + 0.3 * percent_rank() OVER (whole_season ORDER BY week)
        END AS w
    FROM (SELECT DISTINCT season, week FROM weekly_panel)
    WINDOW whole_season AS (PARTITION BY season)
), wide AS (
    SELECT
        season, week, celebrity_name, judge_score_total, is_final,
        count(*) FILTER (is_exit) OVER (PARTITION BY season, week) AS k,
        (judge_score_pct + shares.fan_share) / 2 AS "percent",
        (judge_rank + fan_rank) / 2 AS "rank",
        (judge_score_pct + shares.fan_share) / 2 AS percent_judge_save,
        (judge_score_pct + share_sqrt) / 2 AS percent_sqrt,
        (judge_score_pct + share_log) / 2 AS percent_log,
        (judge_score_pct + share_cap) / 2 AS percent_cap,
        w * judge_score_pct + (1 - w) * shares.fan_share AS dynamic_weight
    FROM round_shares AS shares
    JOIN compressed_shares USING (season, week, celebrity_name)
    JOIN weeks USING (season, week)
    WHERE mechanism = 'percent'
)
SELECT *, round(CASE rule_name WHEN 'rank' THEN -score ELSE score END, 12) AS standing
FROM wide UNPIVOT (score FOR rule_name IN (
    "percent", "rank", percent_judge_save, percent_sqrt, percent_log, percent_cap, dynamic_weight
))
