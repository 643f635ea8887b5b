SELECT 'submitted' AS origin, * FROM submitted_panels
UNION ALL BY NAME
SELECT 'built' AS origin, * FROM weekly_panel
