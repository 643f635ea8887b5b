WITH measures AS (
    SELECT season, diff_weeks_percent_vs_rank AS differing, unnest(range(5)) AS measure, unnest([
        diff_weeks_percent_vs_rank, match_rate_percent, match_rate_rank,
        match_rate_percent - match_rate_percent_judge_save, abs(mean_fan_share_observed - mean_judge_pct_observed)
    ]) AS x
    FROM rule_comparison_by_season
), scored AS (
    SELECT *, CASE WHEN x IS NOT NULL AND stddev_samp(x) OVER seasons > 1e-12
        THEN (x - avg(x) OVER seasons) / stddev_samp(x) OVER seasons ELSE 0
    END AS z
    FROM measures
    WINDOW seasons AS (PARTITION BY measure)
)
SELECT
    season,
    round(max(z) FILTER (measure = 0), 9) AS z_diff_weeks,
    round(max(z) FILTER (measure = 1), 9) AS z_match_percent,
    round(max(z) FILTER (measure = 2), 9) AS z_match_rank,
    round(max(z) FILTER (measure = 3), 9) AS z_judge_save,
    round(max(z) FILTER (measure = 4), 9) AS z_divergence,
    round(avg(abs(z)), 9) AS controversy_score,
    row_number() OVER (ORDER BY round(avg(abs(z)), 9) DESC, season) <= 3 AS is_top_controversial,
    row_number() OVER (ORDER BY differing DESC, season) <= 10 AS is_top_divergent
FROM scored
GROUP BY season, differing
