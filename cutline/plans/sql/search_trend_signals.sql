WITH points AS (
    SELECT keyword, point_date, interest::DOUBLE AS interest
    FROM trend_points
    WHERE geo = 'US'
    QUALIFY row_number() OVER (PARTITION BY keyword, point_date ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT
    season, celebrity_name, window_start, window_end,
    CASE
        WHEN window_start IS NULL THEN 'missing_window' WHEN count(point_date) = 0 THEN 'empty' ELSE 'ok'
    END AS trends_status,
    count(point_date) AS n_points,
    sum(interest) AS trends_sum, avg(interest) AS trends_mean, max(interest) AS trends_max
FROM current_sheets
LEFT JOIN season_windows USING (season)
LEFT JOIN points ON keyword = celebrity_name AND point_date BETWEEN window_start AND window_end
GROUP BY season, celebrity_name, window_start, window_end
