SELECT
    count(*) AS n_seasons,
    count(*) FILTER (y >= 3) AS n_extreme_seasons,
    CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
    CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation
FROM (
    SELECT abs(mean_fan_share_observed - mean_judge_pct_observed) AS x, diff_weeks_percent_vs_rank AS y
    FROM rule_comparison_by_season
)
WHERE x IS NOT NULL
