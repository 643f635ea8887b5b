SELECT
    season,
    regexp_extract(cell_name, 'week(\d+)', 1)::INT AS week,
    celebrity_name,
    regexp_extract(cell_name, 'judge(\d+)', 1)::INT AS judge,
    CASE WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+) *') THEN TRY_CAST(cell AS DOUBLE) END AS judge_score
FROM current_sheets
UNPIVOT INCLUDE NULLS (cell FOR cell_name IN (COLUMNS('^week\d+_judge\d+_score$')))
