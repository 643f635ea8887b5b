WITH clipped AS (
    SELECT *, [
        CASE WHEN share < 1e-9 THEN 1e-9 WHEN share > 1 - 1e-9 THEN 1 - 1e-9 ELSE share END
        FOR share IN [share_mean, share_p05, share_p95]
    ] AS p
    FROM current_estimates
)
SELECT
    * EXCLUDE (p),
    ln(p[1] / (1 - p[1])) AS index_mean,
    ln(p[3] / (1 - p[3])) - ln(p[2] / (1 - p[2])) AS index_width
FROM clipped
