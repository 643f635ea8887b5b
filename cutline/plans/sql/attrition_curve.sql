SELECT
    season, week,
    count(*) AS n_active,
    count(*) FILTER (eliminated_this_week) AS n_eliminated,
    count(*) FILTER (withdrew_this_week) AS n_withdrew,
    count(*) / any_value(cast_size) AS remaining_share
FROM weekly_panel
JOIN (SELECT season, count(DISTINCT celebrity_name) AS cast_size FROM weekly_panel GROUP BY season) USING (season)
WHERE active_flag
GROUP BY season, week
