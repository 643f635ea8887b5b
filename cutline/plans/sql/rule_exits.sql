WITH placed AS (
    SELECT
        *, rule_name = 'percent_judge_save' AND k = 1 AS judges_decide,
        row_number() OVER (PARTITION BY season, week, rule_name ORDER BY standing, celebrity_name)::INT AS place
    FROM rule_scores
)
SELECT season, week, rule_name, celebrity_name, place AS exit_order, score
FROM placed
WHERE place <= k AND NOT judges_decide
UNION ALL
SELECT season, week, rule_name, celebrity_name, 1, score
FROM placed
WHERE place <= 2 AND judges_decide
QUALIFY row_number() OVER (PARTITION BY season, week ORDER BY judge_score_total, celebrity_name) = 1
