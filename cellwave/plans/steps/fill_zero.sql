-- uses: null_non_finite
SELECT coalesce(COLUMNS(*), '0') FROM null_non_finite
