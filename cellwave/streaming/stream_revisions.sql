-- uses: winning_revisions
SELECT psu, wave, outlettype, revision_id, revised_at, withdrawn IS TRUE AS withdrawn,
       CASE WHEN withdrawn IS NOT TRUE AND isfinite(universe) THEN universe END AS universe
FROM winning_revisions
