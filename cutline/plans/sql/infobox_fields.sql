WITH slots AS (
    SELECT season, CASE WHEN json_valid(payload)
        THEN json_extract(payload, '$.query.pages.*.revisions[0]')[1] -> '$.slots.main'
    END AS slot
    FROM season_pages
), pages AS (
    SELECT season, string_split(coalesce(json_extract_string(slot, '/*'), slot ->> 'content'), chr(10)) AS lines
    FROM slots
), fields AS (
    SELECT
        season, line_no,
        lower(regexp_extract(line, '^\| *(\w+) *=', 1)) AS field_name,
        trim(regexp_extract(line, '=(.*)', 1), ' ' || chr(9) || chr(13)) AS raw_value
    FROM (SELECT season, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM pages)
), steps AS (
    SELECT
        *,
        regexp_replace(raw_value, '<!--.*?-->', '', 'g') AS uncommented,
        regexp_replace(uncommented, '<ref[^>]*/>', '', 'gi') AS untagged,
        regexp_replace(untagged, '<ref[^>]*>.*?</ref>', '', 'gi') AS uncited,
        replace(replace(replace(uncited, '<br>', ' '), '<br/>', ' '), '<br />', ' ') AS unbroken,
        regexp_replace(unbroken, '\[\[([^\]|]*\|)?([^\]]+)\]\]', '\2', 'g') AS unlinked,
        replace(regexp_replace(unlinked, '\{\{.*?\}\}', '', 'g'), '&nbsp;', ' ') AS plain
    FROM fields
    WHERE field_name <> ''
    QUALIFY row_number() OVER (PARTITION BY season, field_name ORDER BY line_no) = 1
)
SELECT season, field_name, raw_value, trim(regexp_replace(plain, '\s+', ' ', 'g')) AS clean_value FROM steps
