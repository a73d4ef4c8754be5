-- uses: null_non_finite
WITH texts AS (
    SELECT column_name, count(value) AS n_filled, count(*) - count(value) AS n_missing
    FROM (SELECT COLUMNS(* EXCLUDE (row_no))::VARCHAR FROM null_non_finite)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
), numbers AS (
    SELECT column_name, count(*) FILTER (value > 0) AS n_positive,
           coalesce(sum(value), 0) AS grand_total
    FROM null_non_finite
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('_ue_all$|_w[0-9]+$|^cba_')))
    GROUP BY ALL
)
SELECT texts.*, n_filled = 0 AS is_empty, n_positive, grand_total
FROM texts
LEFT JOIN numbers USING (column_name)
