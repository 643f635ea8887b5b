WITH known AS (SELECT * FROM contestant_dataset WHERE age IS NOT NULL),
industries AS (
    SELECT industry, (row_number() OVER (ORDER BY industry) + 3)::INT AS term_no FROM known GROUP BY industry
),
cells AS (
    SELECT
        season, celebrity_name,
        unnest([0, 1, 2, 3, 4]) AS term_no,
        unnest(['Intercept', 'age', 'age_sq', 'is_us', 'log_state_pop']) AS term,
        unnest([1, age, age_sq, is_us, log_state_pop]) AS value
    FROM known
    UNION ALL
    SELECT season, celebrity_name, term_no, 'C(industry)[T.' || industry || ']', 1
    FROM known JOIN industries USING (industry)
    WHERE term_no > 4
)
SELECT * FROM cells WHERE value <> 0
