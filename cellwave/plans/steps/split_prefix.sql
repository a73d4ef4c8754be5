SELECT psu, wave, outlettype, psu_stratum, string_split(psu_stratum, '-')[1] AS urbanity_code
FROM outlet_estimates
