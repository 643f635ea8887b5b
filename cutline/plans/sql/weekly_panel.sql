WITH totals AS (
    SELECT season, week, celebrity_name, sum(judge_score::DECIMAL(18, 9)) AS total
    FROM judge_scores_long
    WHERE judge_score IS NOT NULL
    GROUP BY ALL
), spans AS (
    SELECT *, max(week) FILTER (total > 0) OVER (PARTITION BY season, celebrity_name) AS last_active_week
    FROM totals
), labelled AS (
    SELECT
        spans.*, ballroom_partner, results, placement,
        CASE
            WHEN contains(results, 'Eliminated') THEN 'eliminated'
            WHEN contains(results, 'Withdrew') THEN 'withdrew'
            ELSE 'unknown'
        END AS exit_type,
        TRY_CAST(regexp_extract(results, 'Week\s+(\d+)', 1) AS INT) AS elimination_week,
        CASE WHEN exit_type <> 'unknown' THEN least(elimination_week, last_active_week) END AS exit_week_inferred
    FROM spans JOIN current_sheets USING (season, celebrity_name)
    WHERE week <= last_active_week
)
SELECT
    season, week, celebrity_name, ballroom_partner AS pro_name, results, placement,
    total::DOUBLE AS judge_score_total, last_active_week, total > 0 AS active_flag,
    exit_type, elimination_week, exit_week_inferred,
    exit_type = 'eliminated' AND week = exit_week_inferred AS eliminated_this_week,
    exit_type = 'withdrew' AND week = exit_week_inferred AS withdrew_this_week,
    (sum(total) FILTER (total > 0) OVER this_round)::DOUBLE AS season_week_judge_total,
    CASE WHEN total > 0 THEN judge_score_total / season_week_judge_total END AS judge_score_pct,
    CASE WHEN total > 0 THEN
        rank() OVER (this_round ORDER BY total DESC) + (count(*) OVER (PARTITION BY season, week, total) - 1) / 2
    END AS judge_rank,
    count(*) FILTER (total > 0) OVER this_round AS n_active
FROM labelled
WINDOW this_round AS (PARTITION BY season, week)
