WITH daily AS (
    SELECT article AS viewed, view_date, coalesce(view_count, 0) AS n
    FROM page_views
    WHERE view_date >= DATE '2015-07-01'
    QUALIFY row_number() OVER (PARTITION BY article, view_date ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT
    season, celebrity_name, article, window_start, window_end,
    CASE
        WHEN article IS NULL OR window_start IS NULL THEN 'missing_title_or_window'
        WHEN window_end < DATE '2015-07-01' THEN 'out_of_coverage'
        WHEN count(n) = 0 THEN 'no_items'
        ELSE 'ok'
    END AS pageviews_status,
    sum(n)::BIGINT AS pageviews_sum, avg(n) AS pageviews_mean, max(n) AS pageviews_max, count(n) AS pageviews_days
FROM current_sheets
JOIN article_titles USING (celebrity_name)
LEFT JOIN season_windows USING (season)
LEFT JOIN daily ON viewed = article AND view_date BETWEEN window_start AND window_end
GROUP BY season, celebrity_name, article, window_start, window_end
