-- uses: labelled_estimates
WITH sides AS (
    SELECT std_cell AS cellname, NULL AS amount FROM cell_history
    UNION ALL
    SELECT cellname, amount FROM labelled_estimates
)
SELECT cellname, count(*) - count(amount) AS n_history_rows, count(amount) AS n_estimates,
       coalesce(sum(amount), 0) AS universe,
       CASE WHEN n_history_rows = 0 THEN 'estimates_only'
            WHEN n_estimates = 0 THEN 'history_only'
            WHEN n_history_rows > 1 THEN 'repeated'
            ELSE 'matched' END AS coverage
FROM sides
WHERE cellname IS NOT NULL
GROUP BY cellname
