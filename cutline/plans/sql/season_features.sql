SELECT
    season, celebrity_name, ballroom_partner AS pro_name,
    nullif(sheet.celebrity_industry, '') AS celebrity_industry,
    nullif(sheet.celebrity_homestate, '') AS celebrity_homestate,
    nullif(sheet.celebrity_homecountry_region, '') AS celebrity_homecountry_region,
    celebrity_age_during_season, nullif(sheet.results, '') AS results, placement,
    coalesce(sheet.celebrity_homecountry_region = 'United States', false) AS is_us,
    CASE WHEN is_us THEN population END AS state_population_2020
FROM current_sheets AS sheet
LEFT JOIN state_population ON state_name = CASE
    WHEN sheet.celebrity_homestate IN ('Washington D.C.', 'Washington, D.C.') THEN 'District of Columbia'
    WHEN sheet.celebrity_homestate = 'New Hamshire' THEN 'New Hampshire'
    ELSE sheet.celebrity_homestate
END
