"""Schemas for the input tables and the intermediate tables passed between stages."""

WEEKS = range(1, 12)
JUDGES = range(1, 5)
SCORE_COLUMNS = [f"week{week}_judge{judge}_score" for week in WEEKS for judge in JUDGES]
SCORE_COLUMN_PATTERN = r"week([0-9]+)_judge([0-9]+)_score"

INPUT_SCHEMAS = {
    "score_sheets": f"""
        sheet_id bigint, celebrity_name string, ballroom_partner string, celebrity_industry string,
        celebrity_homestate string, celebrity_homecountry_region string, celebrity_age_during_season int,
        season bigint, results string, placement int, {", ".join(f"{column} string" for column in SCORE_COLUMNS)},
        sent_at timestamp_ntz""",
    "season_pages": "season bigint, season_no int, page_title string, payload string",
    "state_population": "state_name string, state_code string, population bigint",
    "share_estimates": """
        estimate_id bigint, season bigint, week int, celebrity_name string, mechanism string,
        share_mean double, share_p05 double, share_p95 double, published_at timestamp_ntz""",
    "trial_log": """
        trial_id bigint, season bigint, rule_name string, alpha double, sigma_scale double, outlier_mult double,
        replicate int, winner string, uniform_winner string, shocked_winner string, fixed_winner string,
        bottom_k_winner string, add_winner string, redistribute_winner string, logged_at timestamp_ntz""",
    "prediction_log": """
        prediction_id bigint, model_name string, task string, season bigint, example_no int, pass_no int,
        predicted double, actual double""",
    "submitted_panels": """
        season bigint, week int, celebrity_name string, exit_type string, elimination_week int,
        exit_week_inferred int, last_active_week int, active_flag boolean, eliminated_this_week boolean,
        withdrew_this_week boolean, judge_score_pct double, n_active int""",
    "raw_files": "file_id bigint, file_name string, file_text string",
    "api_responses": """
        response_id bigint, kind string, subject string, http_status int, fetched_at timestamp_ntz, payload string""",
    "page_views": "fetch_id bigint, article string, view_date date, view_count bigint, fetched_at timestamp_ntz",
    "trend_points": """
        fetch_id bigint, keyword string, geo string, point_date date, interest int, fetched_at timestamp_ntz""",
}

STAGE_SCHEMAS = {
    "weekly_panel": """
        season bigint, week int, celebrity_name string, pro_name string, results string, placement int,
        judge_score_total double, last_active_week int, active_flag boolean, exit_type string, elimination_week int,
        exit_week_inferred int, eliminated_this_week boolean, withdrew_this_week boolean,
        season_week_judge_total double, judge_score_pct double, judge_rank double, n_active bigint""",
    "season_features": """
        season bigint, celebrity_name string, pro_name string, celebrity_industry string, celebrity_homestate string,
        celebrity_homecountry_region string, celebrity_age_during_season int, results string, placement int,
        is_us boolean, state_population_2020 bigint""",
    "current_estimates": """
        season bigint, week int, celebrity_name string, mechanism string, estimate_id bigint,
        share_mean double, share_p05 double, share_p95 double""",
    "fan_share_inference": """
        season bigint, week int, celebrity_name string, mechanism string, judge_score_pct double, judge_rank double,
        eliminated_this_week boolean, withdrew_this_week boolean,
        fan_share_mean double, fan_share_median double, fan_share_p05 double, fan_share_p95 double,
        fan_vote_index_mean double, fan_vote_index_median double, fan_vote_index_p05 double,
        fan_vote_index_p95 double""",
}
