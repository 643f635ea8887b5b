WITH winners AS (
    SELECT season, rule_name, celebrity_name AS winner, score
    FROM rule_scores
    WHERE is_final AND rule_name <> 'dynamic_weight'
    QUALIFY row_number() OVER (PARTITION BY season, rule_name ORDER BY standing DESC, celebrity_name) = 1
)
SELECT * FROM winners
UNION ALL
SELECT season, 'dynamic_weight', winner, score FROM winners WHERE rule_name = 'percent'
