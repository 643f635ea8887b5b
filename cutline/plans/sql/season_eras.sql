SELECT season, ['early', 'mid', 'late', 'recent'][(season_no + 9) // 10] AS era
FROM season_pages
WHERE season_no BETWEEN 1 AND 40
