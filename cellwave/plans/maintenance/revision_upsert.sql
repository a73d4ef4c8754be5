-- uses: winning_revisions
SELECT psu, wave, outlettype, geo_code, psu_stratum, outtypenm,
       CASE WHEN isfinite(universe) THEN universe END AS universe,
       CASE WHEN isfinite(bev_hand) THEN bev_hand END AS bev_hand,
       CASE WHEN isfinite(cig_hand) THEN cig_hand END AS cig_hand,
       revision_id
FROM (FROM outlet_estimates ANTI JOIN winning_revisions USING (psu, wave, outlettype)
      UNION ALL BY NAME
      FROM winning_revisions WHERE withdrawn IS NOT TRUE)
