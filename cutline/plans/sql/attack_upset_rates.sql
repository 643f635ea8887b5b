WITH upsets AS (
    SELECT
        season, rule_name, alpha, sigma_scale, outlier_mult,
        (shocked_winner <> top_judge_final)::INT AS upset,
        (fixed_winner <> top_judge_final)::INT AS upset_fixed,
        (bottom_k_winner <> top_judge_final)::INT AS upset_bottom_k,
        (add_winner <> top_judge_final)::INT AS upset_add,
        (redistribute_winner <> top_judge_final)::INT AS upset_redistribute
    FROM judged_trials
)
SELECT
    season, rule_name, alpha, sigma_scale, outlier_mult,
    avg(COLUMNS('^upset(.*)$')) AS "robust_fail_rate\1",
    sqrt(var_pop(COLUMNS('^upset(.*)$')) / count(COLUMNS('^upset(.*)$'))) AS "robust_fail_rate\1_se",
    greatest(
        avg(upset), avg(upset_fixed), avg(upset_bottom_k), avg(upset_add), avg(upset_redistribute)
    ) AS robust_fail_rate_worst
FROM upsets
GROUP BY season, rule_name, alpha, sigma_scale, outlier_mult
