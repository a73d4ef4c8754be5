-- Every estimate with its urbanity code and the whole outlets that it adds to a total.
SELECT *,
       coalesce(string_split(psu_stratum, '-')[1], 'nan') AS urbanity_code,
       CASE WHEN isfinite(universe) THEN round_even(universe, 0) + 0 ELSE 0 END AS amount
FROM outlet_estimates
