-- uses: null_non_finite
SELECT row_no, std_cell, cba_prev_counts, cba_curr_yr,
       cba_curr_yr / nullif(cba_prev_counts, 0) - 1 AS cba_growth
FROM null_non_finite
