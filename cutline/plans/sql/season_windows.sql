WITH dated AS (
    SELECT
        season, field_name,
        regexp_extract(
            replace(lower(raw_value), ' ', ''), '\{\{(start|end)date(andage)?\|(\d{4}\|\d\d?\|\d\d?)(\D|$)', 3
        ) AS template,
        CASE WHEN template <> '' THEN try_strptime(template, '%Y|%m|%d')
            ELSE try_strptime(clean_value, ['%B %d, %Y', '%d %B %Y', '%Y-%m-%d'])
        END::DATE AS aired
    FROM infobox_fields
)
SELECT
    season, page_title,
    max(aired) FILTER (field_name = 'first_aired') AS first_aired,
    max(aired) FILTER (field_name = 'last_aired') AS last_aired,
    CASE WHEN last_aired IS NOT NULL THEN first_aired - 7 END AS window_start,
    CASE WHEN window_start IS NOT NULL THEN least(last_aired + 7, DATE '2025-12-31') END AS window_end
FROM season_pages LEFT JOIN dated USING (season)
GROUP BY season, page_title
