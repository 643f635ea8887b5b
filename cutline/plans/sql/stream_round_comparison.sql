SELECT * FROM rule_comparison_by_round
