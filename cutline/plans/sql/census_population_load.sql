WITH responses AS (
    SELECT DISTINCT response_id, CASE WHEN http_status = 200 AND json_valid(payload)
        THEN from_json(payload, '[["VARCHAR"]]')
    END AS lines
    FROM api_responses
    WHERE kind = 'census'
), records AS (
    SELECT response_id, lines[1] AS header, unnest(lines[2:]) AS cells, generate_subscripts(lines[2:], 1) AS row_no
    FROM responses
    WHERE list_has_all(lines[1], ['NAME', 'P1_001N', 'state'])
), accepted AS (
    SELECT
        response_id, row_no,
        cells[list_position(header, 'NAME')] AS state_name,
        cells[list_position(header, 'state')] AS code,
        cells[list_position(header, 'P1_001N')] AS people
    FROM records
    QUALIFY bool_and(coalesce(len(cells) = len(header) AND regexp_full_match(people, '\d{1,18}'), false))
        OVER (PARTITION BY response_id)
)
SELECT
    response_id, coalesce(accepted.row_no, 0)::INT AS row_no, if(people IS NULL, 'rejected', 'ok') AS status,
    state_name, repeat('0', 2 - length(code)) || code AS state_code, TRY_CAST(people AS BIGINT) AS population
FROM responses LEFT JOIN accepted USING (response_id)
