-- uses: revision_upsert
WITH amounts AS (
    SELECT *, CASE WHEN isfinite(universe) THEN round_even(universe, 0) ELSE 0 END AS amount
    FROM (SELECT false AS revised, * FROM outlet_estimates
          UNION ALL BY NAME
          SELECT true AS revised, * FROM revision_upsert)
)
SELECT g.geo_label || ' ' || u.urbanity_label || ' ' || o.outlet_label AS cellname,
       sum(if(revised, 0, amount)) AS total_before, sum(if(revised, amount, 0)) AS total_after
FROM amounts e
JOIN geo_map g ON g.geo_code IS NOT DISTINCT FROM e.geo_code
JOIN map_sheet u ON u.urbanity_code = coalesce(string_split(e.psu_stratum, '-')[1], 'nan')
JOIN map_sheet o ON o.outlet_code IS NOT DISTINCT FROM e.outtypenm
WHERE cellname IS NOT NULL
GROUP BY cellname
HAVING total_before <> total_after
