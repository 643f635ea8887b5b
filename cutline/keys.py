"""Key columns and enumerated values shared by all tables."""

NAME = "celebrity_name"
CONTESTANT = ["season", NAME]
ROUND = ["season", "week"]
APPEARANCE = [*ROUND, NAME]
# A vote is identified by its round and the mechanism used to count audience ballots.
VOTE = [*ROUND, "mechanism"]
SETTING = ["rule_name", "alpha", "sigma_scale", "outlier_mult"]
SCENARIO = ["season", *SETTING]

MECHANISMS = ("percent", "rank")
RULES = (
    "percent",
    "rank",
    "percent_judge_save",
    "percent_sqrt",
    "percent_log",
    "percent_cap",
    "dynamic_weight",
)
SHOCK_MODES = ("multiply", "add", "redistribute")
SHOCK_TARGETS = ("lowest", "named", "bottom_k")
ATTACKS = ("fixed", "bottom_k", "add", "redistribute")
