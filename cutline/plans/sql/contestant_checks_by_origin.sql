WITH counted AS (
    SELECT
        origin, season, celebrity_name,
        CASE WHEN count(DISTINCT exit_type) = 1 THEN min(exit_type) END AS exit_type,
        CASE WHEN count(DISTINCT elimination_week) = 1 THEN min(elimination_week) END AS elimination_week,
        CASE WHEN count(DISTINCT exit_week_inferred) = 1 THEN min(exit_week_inferred) END AS exit_week_inferred,
        CASE WHEN count(DISTINCT last_active_week) = 1 THEN min(last_active_week) END AS last_active_week,
        count(*) AS n_rows,
        count(*) FILTER (eliminated_this_week) AS n_eliminated_flags,
        count(*) FILTER (withdrew_this_week) AS n_withdrew_flags,
        coalesce(list(week) FILTER (eliminated_this_week), []) AS eliminated_weeks,
        coalesce(list(week) FILTER (withdrew_this_week), []) AS withdrew_weeks
    FROM checked_panels
    GROUP BY origin, season, celebrity_name
)
SELECT * EXCLUDE (eliminated_weeks, withdrew_weeks), concat_ws(
    '|',
    CASE WHEN exit_type = 'eliminated' AND n_eliminated_flags <> 1 THEN 'expected_eliminated_flag_once' END,
    CASE WHEN exit_type = 'withdrew' AND n_withdrew_flags <> 1 THEN 'expected_withdrew_flag_once' END,
    CASE WHEN n_eliminated_flags > 0 AND coalesce(exit_type, '') <> 'eliminated' THEN 'unexpected_eliminated_flag' END,
    CASE WHEN n_withdrew_flags > 0 AND coalesce(exit_type, '') <> 'withdrew' THEN 'unexpected_withdrew_flag' END,
    CASE
        WHEN exit_week_inferred IS NULL THEN NULL
        WHEN exit_type = 'eliminated' AND NOT list_contains(eliminated_weeks, exit_week_inferred)
            OR exit_type = 'withdrew' AND NOT list_contains(withdrew_weeks, exit_week_inferred)
        THEN exit_type || '_flag_not_on_exit_week_inferred'
    END,
    CASE WHEN elimination_week <= last_active_week AND elimination_week <> exit_week_inferred
        THEN 'exit_week_inferred_mismatch_results_week'
    END
) AS issues
FROM counted
