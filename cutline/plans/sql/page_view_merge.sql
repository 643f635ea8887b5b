WITH responses AS (
    SELECT *, json_extract(payload, '$.items[*]') AS items
    FROM api_responses
    WHERE kind = 'views' AND http_status = 200 AND subject IS NOT NULL AND json_valid(payload)
), candidates AS (
    SELECT article, view_date, view_count, 'stored' AS origin, fetched_at, fetch_id, 0 AS entry_no FROM page_views
    UNION ALL
    SELECT
        subject, try_strptime(left(item ->> 'timestamp', 8), '%Y%m%d')::DATE, TRY_CAST(item ->> 'views' AS BIGINT),
        'response', fetched_at, response_id, entry_no
    FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS entry_no FROM responses)
    WHERE regexp_full_match(item ->> 'timestamp', '\d{8}00')
)
SELECT article, view_date, coalesce(view_count, 0) AS view_count, origin
FROM candidates
WHERE view_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY article, view_date ORDER BY fetched_at DESC, origin = 'stored', fetch_id DESC, entry_no DESC
) = 1
