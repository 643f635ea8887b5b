SELECT
    season, week, celebrity_name, mechanism, estimate_id,
    CASE WHEN isfinite(share_mean) AND share_mean BETWEEN 0 AND 1 THEN share_mean END AS share_mean,
    CASE WHEN isfinite(share_p05) AND share_p05 BETWEEN 0 AND 1 THEN share_p05 END AS share_p05,
    CASE WHEN isfinite(share_p95) AND share_p95 BETWEEN 0 AND 1 THEN share_p95 END AS share_p95
FROM share_estimates
WHERE mechanism IN ('percent', 'rank')
QUALIFY row_number() OVER (PARTITION BY season, week, celebrity_name, mechanism ORDER BY estimate_id DESC) = 1
