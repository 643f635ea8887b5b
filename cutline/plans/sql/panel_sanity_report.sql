SELECT
    panel AS origin,
    (SELECT count(*) FROM round_checks_by_origin r WHERE r.origin = panel) AS n_rounds,
    (SELECT count(*) FROM round_checks_by_origin r WHERE r.origin = panel AND issues <> '') AS n_bad_rounds,
    (SELECT count(*) FROM contestant_checks_by_origin c WHERE c.origin = panel) AS n_contestants,
    (SELECT count(*) FROM contestant_checks_by_origin c WHERE c.origin = panel AND issues <> '') AS n_bad_contestants,
    (SELECT max(pct_abs_err) FROM round_checks_by_origin r WHERE r.origin = panel) AS max_pct_abs_err
FROM (VALUES ('built'), ('submitted')) AS panels(panel)
