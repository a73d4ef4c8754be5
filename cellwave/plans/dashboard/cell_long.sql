-- uses: cell_summary, counted_values
WITH attributes AS (
    SELECT row_no, cellname, std_mbd, urbanity, oulet_type_name, is_chain,
           COLUMNS('_channel$|_reported$')
    FROM cell_summary
), filled AS (
    SELECT row_no,
           coalesce(COLUMNS(* EXCLUDE (row_no)),
                    CASE WHEN count(COLUMNS(* EXCLUDE (row_no))) OVER () > 0 THEN '0' END)
    FROM attributes
)
SELECT f.*, v.measure_name, v.universe, coalesce(v.measure_family, '0') AS measure_family
FROM filled f
JOIN counted_values v USING (row_no)
WHERE v.universe > 0
