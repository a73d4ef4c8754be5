-- Each history row's previous and current total, as the dashboard counts them.
-- uses: cell_summary
SELECT row_no, cellname, coalesce(COLUMNS(['std_mbd', 'oulet_type_name']), '0'),
       coalesce(COLUMNS(['w678_ue_all', 'w8910_ue_all']), 0)
FROM cell_summary
