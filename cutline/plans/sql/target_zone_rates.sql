SELECT
    rule_name, count(*) AS n_rows,
    count(*) FILTER (round(champion_entropy, 9) BETWEEN 0.5 AND 0.8 AND round(tpi_season_avg, 9) >= 0.7) AS n_in_zone,
    n_in_zone / n_rows AS zone_rate,
    quantile_cont(champion_entropy, 0.25) AS entropy_q1,
    quantile_cont(champion_entropy, 0.5) AS entropy_median,
    quantile_cont(champion_entropy, 0.75) AS entropy_q3
FROM rule_scorecard
GROUP BY rule_name
