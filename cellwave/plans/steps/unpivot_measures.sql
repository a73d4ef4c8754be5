-- uses: null_non_finite
SELECT row_no, std_cell AS cellname, measure_name, universe
FROM null_non_finite
UNPIVOT INCLUDE NULLS (universe FOR measure_name IN (COLUMNS('_ue_all$|_w[0-9]+$')))
