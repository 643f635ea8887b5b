WITH searches AS (
    SELECT subject, kind, json_extract(payload, '$.query.search[*]') AS hits
    FROM api_responses
    WHERE kind IN ('search_show', 'search_name') AND http_status = 200 AND json_valid(payload)
    QUALIFY row_number() OVER (PARTITION BY subject, kind ORDER BY response_id DESC) = 1
), allowed AS (
    SELECT subject AS celebrity_name, hit ->> 'title' AS article, kind AS search_kind, hit_no::INT AS hit_no
    FROM (SELECT *, unnest(hits) AS hit, generate_subscripts(hits, 1) AS hit_no FROM searches)
    WHERE article <> '' AND article NOT ILIKE '%Twirlhouse Cup%'
    QUALIFY row_number() OVER (PARTITION BY subject ORDER BY kind = 'search_name', hit_no) = 1
)
SELECT *
FROM (SELECT DISTINCT celebrity_name FROM current_sheets) LEFT JOIN allowed USING (celebrity_name)
