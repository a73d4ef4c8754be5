SELECT psu, wave, outlettype, geo_code, received_at,
       concat_ws(',',
           CASE WHEN psu IS NULL THEN 'no_psu' END,
           CASE WHEN (trim(geo_code, ' ') <> '' AND trim(psu_stratum, ' ') <> ''
                      AND trim(outtypenm, ' ') <> '') IS NOT TRUE THEN 'no_code' END,
           CASE WHEN isfinite(universe) IS NOT TRUE THEN 'no_universe' END,
           CASE WHEN isfinite(universe) AND universe < 0 THEN 'negative_universe' END,
           CASE WHEN isfinite(bev_hand) AND bev_hand NOT IN (0, 1)
                  OR isfinite(cig_hand) AND cig_hand NOT IN (0, 1) THEN 'bad_flag' END,
           CASE WHEN wave IS NULL OR wave NOT IN (8, 9, 10) THEN 'foreign_wave' END) AS reasons
FROM outlet_estimates
WHERE reasons <> ''
