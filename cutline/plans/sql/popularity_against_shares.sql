WITH signals AS (
    SELECT
        season, round(support, 9) AS support,
        unnest(['page_views', 'search_trends']) AS signal_name,
        round(unnest([pageviews_mean, trends_mean]), 9) AS signal
    FROM (
        SELECT season, celebrity_name, avg(fan_share) AS support
        FROM round_shares
        WHERE mechanism = 'percent'
        GROUP BY ALL
    )
    JOIN page_view_signals USING (season, celebrity_name)
    JOIN search_trend_signals USING (season, celebrity_name)
), ranked AS (
    SELECT
        season, signal_name, signal,
        rank() OVER (pairs ORDER BY support) - rank() OVER (pairs ORDER BY support DESC) AS x,
        rank() OVER (pairs ORDER BY signal) - rank() OVER (pairs ORDER BY signal DESC) AS y
    FROM signals
    WINDOW pairs AS (PARTITION BY season, signal_name, signal IS NULL)
)
SELECT
    season, signal_name, count(signal) AS n_pairs,
    round(sum(x * y) / nullif(sqrt(sum(x * x) FILTER (signal IS NOT NULL) * sum(y * y)), 0), 9) AS rank_corr
FROM ranked
GROUP BY season, signal_name
