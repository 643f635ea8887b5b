SELECT
    *,
    CASE mechanism WHEN 'percent' THEN (judge_score_pct + fan_share) / 2 ELSE (judge_rank + fan_rank) / 2 END AS blend,
    CASE mechanism WHEN 'percent' THEN -blend ELSE blend END AS danger,
    count(*) FILTER (is_exit) OVER (PARTITION BY season, week, mechanism) AS n_exit
FROM round_shares
