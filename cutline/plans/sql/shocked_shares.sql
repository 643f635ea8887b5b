WITH marked AS (
    SELECT *, n_active > 1 AND row_number() OVER (
        PARTITION BY season, week ORDER BY judge_score_total, celebrity_name
    ) = 1 AS is_target
    FROM round_shares
    WHERE mechanism = 'percent'
), boosted AS (
    SELECT *, least(0.25 * (outlier_mult - 1), 0.95) AS moved, CASE
        WHEN shock_mode = 'multiply' AND is_target THEN fan_share * outlier_mult
        WHEN shock_mode = 'add' AND is_target THEN fan_share + 0.02 * (outlier_mult - 1)
        WHEN shock_mode = 'redistribute' AND is_target THEN fan_share + moved * (1 - fan_share)
        WHEN shock_mode = 'redistribute' THEN fan_share * (1 - moved)
        ELSE fan_share
    END AS votes
    FROM marked,
        unnest(['multiply', 'add', 'redistribute']) AS modes(shock_mode),
        unnest([2, 5, 10]::DOUBLE[]) AS sizes(outlier_mult)
)
SELECT
    season, week, celebrity_name, shock_mode, outlier_mult, is_target,
    votes / sum(votes) OVER (PARTITION BY season, week, shock_mode, outlier_mult) AS shocked_share
FROM boosted
