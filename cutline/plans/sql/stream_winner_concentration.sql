WITH wins AS (
    SELECT
        season, rule_name, alpha, sigma_scale, outlier_mult, winner, count(DISTINCT trial_id) AS n,
        n / sum(n) OVER (PARTITION BY season, rule_name, alpha, sigma_scale, outlier_mult) AS p
    FROM trial_log
    WHERE winner IS NOT NULL
    GROUP BY season, rule_name, alpha, sigma_scale, outlier_mult, winner
)
SELECT
    season, rule_name, alpha, sigma_scale, outlier_mult,
    sum(n)::BIGINT AS n_sims,
    count(*) AS n_winners,
    first(winner ORDER BY n DESC, winner) AS champion_mode,
    max(p) AS champion_mode_prob,
    sqrt(max(p) * (1 - max(p)) / sum(n)) AS champion_mode_prob_se,
    abs(sum(p * ln(p))) AS champion_entropy
FROM wins
GROUP BY season, rule_name, alpha, sigma_scale, outlier_mult
