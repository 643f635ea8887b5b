SELECT trial.*, n_finalists, top_judge_final, tpi
FROM (SELECT DISTINCT * FROM trial_log WHERE winner IS NOT NULL) AS trial
LEFT JOIN final_round_leaders AS leader ON leader.season = trial.season
LEFT JOIN contestant_merit AS merit ON merit.season = trial.season AND merit.celebrity_name = trial.winner
