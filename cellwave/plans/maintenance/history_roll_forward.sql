-- uses: cell_summary
SELECT row_no, cellname, measure_name, universe
FROM cell_summary
UNPIVOT EXCLUDE NULLS (universe FOR measure_name IN (COLUMNS('_ue_all$|_w[0-9]+$')))
