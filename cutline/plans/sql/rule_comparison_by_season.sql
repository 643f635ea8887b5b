SELECT * EXCLUDE (mechanism, count_withdraw_as_exit)
FROM rule_comparison_sweep
WHERE mechanism = 'percent' AND count_withdraw_as_exit
