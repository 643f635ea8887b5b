WITH placed AS (
    SELECT
        shares.*, count_withdraw_as_exit,
        eliminated_this_week OR withdrew_this_week AND count_withdraw_as_exit AS observed,
        count(*) FILTER (eliminated_this_week OR withdrew_this_week AND count_withdraw_as_exit) OVER vote AS k,
        row_number() OVER (vote ORDER BY round((shares.judge_score_pct + fan_share) / 2, 12), celebrity_name) AS by_pct,
        row_number() OVER (vote ORDER BY shares.judge_rank + fan_rank DESC, celebrity_name) AS by_rank
    FROM round_shares AS shares JOIN weekly_panel USING (season, week, celebrity_name),
        unnest([true, false]) AS policies(count_withdraw_as_exit)
    WINDOW vote AS (PARTITION BY season, week, mechanism, count_withdraw_as_exit)
), picked AS (
    SELECT
        season, week, mechanism, count_withdraw_as_exit, n_active, k AS n_exit,
        string_agg(celebrity_name, '|' ORDER BY celebrity_name) FILTER (observed) AS gone,
        string_agg(celebrity_name, '|' ORDER BY celebrity_name) FILTER (by_pct <= k) AS pct_pick,
        string_agg(celebrity_name, '|' ORDER BY celebrity_name) FILTER (by_rank <= k) AS rank_pick,
        first(celebrity_name ORDER BY judge_score_total, celebrity_name)
            FILTER (by_pct <= 2 AND k = 1 AND n_active > 1) AS pct_save,
        first(celebrity_name ORDER BY judge_score_total, celebrity_name)
            FILTER (by_rank <= 2 AND k = 1 AND n_active > 1) AS rank_save,
        avg(fan_share) FILTER (observed) AS mean_fan_share_observed,
        avg(fan_share) FILTER (by_pct <= k) AS mean_fan_share_pred_percent,
        avg(fan_share) FILTER (by_rank <= k) AS mean_fan_share_pred_rank,
        avg(judge_score_pct) FILTER (observed) AS mean_judge_pct_observed,
        avg(judge_score_pct) FILTER (by_pct <= k) AS mean_judge_pct_pred_percent,
        avg(judge_score_pct) FILTER (by_rank <= k) AS mean_judge_pct_pred_rank,
        count(*) FILTER (was_missing) AS missing_fan_share_n
    FROM placed
    GROUP BY season, week, mechanism, count_withdraw_as_exit, n_active, k
)
SELECT
    * EXCLUDE (gone, pct_pick, rank_pick, pct_save, rank_save),
    coalesce(gone, '') AS observed_exit,
    coalesce(pct_pick, '') AS pred_exit_percent,
    coalesce(rank_pick, '') AS pred_exit_rank,
    coalesce(pct_save, '') AS pred_exit_percent_judge_save,
    coalesce(rank_save, '') AS pred_exit_rank_judge_save,
    (pct_pick = gone)::INT AS match_percent,
    (rank_pick = gone)::INT AS match_rank,
    (pct_save = gone)::INT AS match_percent_judge_save,
    (rank_save = gone)::INT AS match_rank_judge_save,
    (pct_pick <> rank_pick)::INT AS diff_percent_rank
FROM picked
