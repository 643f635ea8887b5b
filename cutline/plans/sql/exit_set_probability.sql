WITH RECURSIVE votes AS (
    SELECT season, week, mechanism, n_active, n_exit, list({who: celebrity_name, danger: danger}) AS field
    FROM exit_weights
    GROUP BY ALL
), orders AS (
    SELECT season, week, mechanism, n_exit AS to_go, field, 1::DOUBLE AS chance FROM votes WHERE n_exit <= 6
    UNION ALL
    SELECT
        season, week, mechanism, to_go - 1,
        [peer FOR peer IN field IF peer.who <> pick.celebrity_name],
        chance / list_sum([exp(least((peer.danger - pick.danger) / 0.03, 600)) FOR peer IN field])
    FROM orders JOIN exit_weights AS pick USING (season, week, mechanism)
    WHERE is_exit AND list_contains([peer.who FOR peer IN field], pick.celebrity_name)
), totals AS (
    SELECT season, week, mechanism, sum(chance) AS chance FROM orders WHERE to_go = 0 GROUP BY ALL
)
SELECT
    season, week, mechanism, n_active, n_exit,
    CASE WHEN n_exit > 6 THEN 'too_many_exits' ELSE 'ok' END AS status,
    CASE WHEN chance < 1e-100 THEN 0 ELSE chance END AS set_probability
FROM votes LEFT JOIN totals USING (season, week, mechanism)
