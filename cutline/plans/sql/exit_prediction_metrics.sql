WITH scored AS (
    SELECT DISTINCT * FROM prediction_log
    WHERE task = 'exit' AND isfinite(predicted) AND predicted BETWEEN 0 AND 1 AND actual IN (0, 1)
), positives AS (
    SELECT
        me.prediction_id,
        avg((sign(me.predicted - other.predicted) + 1) / 2) FILTER (other.actual = 0) AS beaten,
        avg(other.actual) FILTER (other.predicted >= me.predicted) AS hit_rate
    FROM scored AS me JOIN scored AS other USING (model_name, season)
    WHERE me.actual = 1
    GROUP BY ALL
)
SELECT
    model_name, season, count(*) AS n_test, avg(actual) AS prevalence,
    avg(((predicted >= 0.5) = (actual = 1))::INT) AS accuracy,
    avg((predicted - actual) ** 2) AS brier,
    avg(-ln(least(greatest(if(actual = 1, predicted, 1 - predicted), pow(2, -52)), 1 - pow(2, -52)))) AS log_loss,
    avg(beaten) AS roc_auc,
    CASE WHEN min(actual) = 0 THEN avg(hit_rate) END AS average_precision
FROM scored LEFT JOIN positives USING (prediction_id)
GROUP BY model_name, season
