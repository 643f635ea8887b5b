SELECT * FROM score_sheets
WHERE season IS NOT NULL AND celebrity_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY season, celebrity_name ORDER BY sheet_id DESC) = 1
