WITH chances AS (
    SELECT
        season, week, me.celebrity_name, mechanism, me.blend,
        1 / sum(exp(least((peer.danger - me.danger) / 0.03, 600))) AS chance
    FROM exit_weights AS me JOIN exit_weights AS peer USING (season, week, mechanism)
    GROUP BY ALL
)
SELECT * EXCLUDE (chance), CASE WHEN chance < 1e-100 THEN 0 ELSE chance END AS exit_probability FROM chances
