-- uses: null_non_finite
SELECT * FROM null_non_finite
EXCEPT
SELECT * FROM null_non_finite WHERE COLUMNS(* EXCLUDE (row_no)) IS NULL
