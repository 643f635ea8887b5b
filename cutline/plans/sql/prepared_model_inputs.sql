WITH weeks AS (
    SELECT season, celebrity_name, count(*) AS n_weeks_active, count(share_mean) AS n_weeks_estimated
    FROM weekly_panel
    LEFT JOIN (SELECT * FROM current_estimates WHERE mechanism = 'percent') USING (season, week, celebrity_name)
    WHERE active_flag
    GROUP BY season, celebrity_name
),
people AS (
    SELECT
        season, celebrity_name, coalesce(season_no, 0) AS fold, celebrity_age_during_season::DOUBLE AS age,
        [age, age * age, is_us::INT, ln(1 + coalesce(state_population_2020, 0)),
         coalesce(n_weeks_active, 0), coalesce(n_weeks_estimated, 0)] AS numbers,
        [celebrity_industry, pro_name] AS categories
    FROM season_features LEFT JOIN weeks USING (season, celebrity_name) LEFT JOIN season_pages USING (season)
),
training AS (
    SELECT folds.fold, numbers, categories
    FROM (SELECT DISTINCT fold FROM people) folds JOIN people ON people.fold <> folds.fold
),
scales AS (
    SELECT
        fold, input_no, min(middle) AS middle, avg(filled) AS center,
        CASE WHEN min(filled) = max(filled) THEN 1 ELSE stddev_pop(filled) END AS scale
    FROM (
        SELECT *, median(number) OVER (PARTITION BY fold, input_no) AS middle, coalesce(number, middle) AS filled
        FROM (SELECT fold, unnest(numbers) AS number, generate_subscripts(numbers, 1) AS input_no FROM training)
    )
    GROUP BY fold, input_no
),
scores AS (
    SELECT season, celebrity_name, list(CASE WHEN abs(z) < 1e-9 THEN 0 ELSE z END ORDER BY input_no) AS z
    FROM (
        SELECT *, (coalesce(numbers[input_no], middle) - center) / scale AS z
        FROM (SELECT *, generate_subscripts(numbers, 1) AS input_no FROM people) LEFT JOIN scales USING (fold, input_no)
    )
    GROUP BY season, celebrity_name
),
levels AS (
    SELECT
        fold, input_no, level,
        (row_number() OVER (PARTITION BY fold, input_no ORDER BY level) - 1)::INT AS place,
        row_number() OVER (PARTITION BY fold, input_no ORDER BY count(*) DESC, level) = 1 AS is_commonest
    FROM (SELECT fold, unnest(categories) AS level, generate_subscripts(categories, 1) AS input_no FROM training)
    WHERE level IS NOT NULL
    GROUP BY fold, input_no, level
),
codes AS (
    SELECT season, celebrity_name, list(level ORDER BY input_no) AS filled, list(place ORDER BY input_no) AS places
    FROM (
        SELECT season, celebrity_name, fold, input_no, coalesce(categories[input_no], level) AS level
        FROM (SELECT *, generate_subscripts(categories, 1) AS input_no FROM people)
        LEFT JOIN (SELECT * FROM levels WHERE is_commonest) USING (fold, input_no)
    )
    LEFT JOIN levels USING (fold, input_no, level)
    GROUP BY season, celebrity_name
)
SELECT
    season, celebrity_name, fold, z[1] AS age_z, z[2] AS age_sq_z, z[3] AS is_us_z, z[4] AS log_state_pop_z,
    z[5] AS n_weeks_active_z, z[6] AS n_weeks_estimated_z,
    filled[1] AS industry, places[1] AS industry_index, filled[2] AS pro_name, places[2] AS pro_name_index
FROM people JOIN scores USING (season, celebrity_name) JOIN codes USING (season, celebrity_name)
