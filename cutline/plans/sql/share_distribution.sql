SELECT
    mechanism, week, count(*) AS n_values,
    avg(share_mean) AS share_avg, stddev_samp(share_mean) AS share_std,
    min(share_mean) AS share_min, max(share_mean) AS share_max,
    quantile_cont(share_mean, 0.05) AS q05, quantile_cont(share_mean, 0.25) AS q25,
    quantile_cont(share_mean, 0.5) AS q50, quantile_cont(share_mean, 0.75) AS q75,
    quantile_cont(share_mean, 0.95) AS q95
FROM current_estimates
WHERE share_mean IS NOT NULL
GROUP BY mechanism, week
