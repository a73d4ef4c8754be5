SELECT psu, psu_stratum, geo_code, governerate, outlettype, outtypenm,
       CASE WHEN isfinite(COLUMNS('universe|_hand$')) THEN COLUMNS('universe|_hand$') END,
       wave
FROM outlet_estimates
