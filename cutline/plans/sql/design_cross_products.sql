SELECT
    a.term_no AS left_no, b.term_no AS right_no, a.term AS left_term, b.term AS right_term,
    sum(a.value * b.value) AS cross_product
FROM design_matrix_entries a JOIN design_matrix_entries b USING (season, celebrity_name)
WHERE a.term_no <= b.term_no
GROUP BY ALL
