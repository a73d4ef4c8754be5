-- The newest revision of each estimate.
SELECT *
FROM estimate_revisions
WHERE psu IS NOT NULL AND wave IS NOT NULL AND outlettype IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY psu, wave, outlettype ORDER BY revised_at DESC, revision_id DESC) = 1
