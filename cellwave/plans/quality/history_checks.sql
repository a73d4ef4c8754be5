-- uses: null_non_finite
WITH judged AS (
    SELECT row_no, std_cell,
           std_cell IS NULL AS no_name,
           std_mbd IS NULL OR urbanity IS NULL AS no_group,
           count(std_cell) OVER (PARTITION BY std_cell) > 1 AS repeated_cell,
           std_cell <> std_mbd || ' ' || urbanity || ' ' || oulet_type_name AS name_mismatch,
           least(*COLUMNS('_ue_all$|_w[0-9]+$|^cba_')) < 0 AS negative_value,
           bev_w234 > w234_ue_all OR greatest(bev_w456, tob_w456) > w456_ue_all
               OR greatest(bev_w678, tob_w678, food_w678) > w678_ue_all AS handlers_exceed_total
    FROM null_non_finite
)
SELECT row_no, problem, std_cell
FROM (UNPIVOT judged ON COLUMNS(* EXCLUDE (row_no, std_cell)) INTO NAME problem VALUE applies)
WHERE applies
  AND row_no NOT IN (SELECT row_no FROM cell_history WHERE COLUMNS(* EXCLUDE (row_no)) IS NULL)
