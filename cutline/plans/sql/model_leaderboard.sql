WITH folds AS (
    SELECT 'exit' AS task, model_name, n_test, metric, x
    FROM exit_prediction_metrics
    UNPIVOT INCLUDE NULLS (x FOR metric IN (roc_auc, average_precision, accuracy, brier, log_loss))
    UNION ALL
    SELECT 'index', model_name, n_test, metric, x
    FROM index_prediction_metrics
    UNPIVOT INCLUDE NULLS (x FOR metric IN (rmse, mae, r2))
)
SELECT
    task, model_name, metric, count(*) AS n_folds, sum(n_test)::BIGINT AS n_test_total,
    avg(x) AS metric_mean, stddev_samp(x) AS metric_std,
    row_number() OVER (
        PARTITION BY task, metric
        ORDER BY round(avg(x), 9) * if(metric IN ('brier', 'log_loss', 'rmse', 'mae'), 1, -1) NULLS LAST, model_name
    )::INT AS model_rank
FROM folds
GROUP BY task, model_name, metric
