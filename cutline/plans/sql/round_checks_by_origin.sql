WITH stated AS (
    SELECT origin, season, week, n_active::INT AS n_active_reported
    FROM checked_panels
    WHERE n_active IS NOT NULL
    GROUP BY origin, season, week, n_active
    QUALIFY row_number() OVER (PARTITION BY origin, season, week ORDER BY count(*) DESC, n_active) = 1
), counted AS (
    SELECT
        origin, season, week,
        count(*) AS n_rows,
        count(*) FILTER (active_flag) AS n_active_sum,
        count(DISTINCT coalesce(n_active::VARCHAR, 'none')) AS n_active_nunique,
        coalesce(sum(judge_score_pct) FILTER (active_flag AND NOT isnan(judge_score_pct)), 0) AS pct_sum_active,
        CASE WHEN n_active_sum > 0 THEN round(abs(pct_sum_active - 1), 9) END AS pct_abs_err,
        count(*) FILTER (active_flag AND coalesce(isnan(judge_score_pct), true)) AS n_pct_nan_active,
        count(*) FILTER (eliminated_this_week) AS n_eliminated_flags,
        count(*) FILTER (withdrew_this_week) AS n_withdrew_flags
    FROM checked_panels
    GROUP BY origin, season, week
)
SELECT *, concat_ws(
    '|',
    CASE WHEN n_active_nunique > 1 THEN 'n_active_not_constant' END,
    CASE WHEN coalesce(n_active_reported <> n_active_sum, true) THEN 'n_active_mismatch' END,
    CASE WHEN pct_abs_err > 1e-6 THEN 'judge_score_pct_sum_not_1' END,
    CASE WHEN n_pct_nan_active > 0 THEN 'judge_score_pct_nan_on_active' END
) AS issues
FROM counted LEFT JOIN stated USING (origin, season, week)
