-- uses: drop_columns
SELECT psu, wave, outlettype, universe, round_even(universe, 0) + 0 AS rounded FROM drop_columns
