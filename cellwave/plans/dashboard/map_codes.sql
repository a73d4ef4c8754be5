-- uses: labelled_estimates
SELECT psu, wave, outlettype, governerate, geo_label, urbanity_label, outlet_label, cellname,
       CASE WHEN isfinite(universe) THEN amount END AS universe,
       CASE WHEN isfinite(bev_hand) THEN bev_hand END AS bev_hand,
       CASE WHEN isfinite(cig_hand) THEN cig_hand END AS cig_hand
FROM labelled_estimates
