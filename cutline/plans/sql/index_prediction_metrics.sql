WITH examples AS (
    SELECT
        model_name, season, example_no, avg(predicted) AS guess, stddev_pop(predicted) AS spread, avg(actual) AS truth
    FROM (SELECT DISTINCT * FROM prediction_log WHERE task = 'index' AND isfinite(predicted) AND isfinite(actual))
    GROUP BY ALL
)
SELECT
    model_name, season, count(*) AS n_test, sqrt(avg((guess - truth) ** 2)) AS rmse, avg(abs(guess - truth)) AS mae,
    CASE WHEN count(DISTINCT round(truth, 9)) > 1 THEN 1 - avg((guess - truth) ** 2) / var_pop(truth) END AS r2,
    avg(spread) AS uncertainty_mean, stddev_pop(spread) AS uncertainty_std
FROM examples
GROUP BY model_name, season
