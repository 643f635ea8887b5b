WITH forms AS (
    SELECT
        *,
        sqrt(fan_share) AS root,
        ln(fan_share + 1e-12) - min(ln(fan_share + 1e-12)) OVER (PARTITION BY season, week) AS logged,
        least(fan_share, quantile_cont(fan_share, 0.9) OVER (PARTITION BY season, week)) AS capped
    FROM round_shares
    WHERE mechanism = 'percent'
)
SELECT
    season, week, celebrity_name, fan_share,
    coalesce(root / nullif(sum(root) OVER vote, 0), 1 / n_active) AS share_sqrt,
    coalesce(logged / nullif(sum(logged) OVER vote, 0), 1 / n_active) AS share_log,
    coalesce(capped / nullif(sum(capped) OVER vote, 0), 1 / n_active) AS share_cap
FROM forms
WINDOW vote AS (PARTITION BY season, week)
