SELECT
    regexp_extract(cell_name, 'week(\d+)', 1)::INT AS week,
    regexp_extract(cell_name, 'judge(\d+)', 1)::INT AS judge,
    count(*) AS n_sheets,
    count(*) FILTER (mark <> 0) AS n_marks,
    count(*) FILTER (mark = 0) AS n_zeros,
    count(*) FILTER (is_blank) AS n_blank,
    count(*) FILTER (mark IS NULL AND NOT is_blank) AS n_unreadable,
    min(cell) FILTER (mark IS NULL AND NOT is_blank) AS unreadable_example,
    min(mark) FILTER (mark <> 0) AS lowest_mark,
    max(mark) FILTER (mark <> 0) AS highest_mark
FROM (
    SELECT
        cell_name, cell, coalesce(trim(cell, ' '), '') IN ('', 'N/A') AS is_blank,
        CASE WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+) *') THEN TRY_CAST(cell AS DOUBLE) END AS mark
    FROM current_sheets
    UNPIVOT INCLUDE NULLS (cell FOR cell_name IN (COLUMNS('^week\d+_judge\d+_score$')))
)
GROUP BY week, judge
