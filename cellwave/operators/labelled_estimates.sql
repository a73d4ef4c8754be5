-- Every estimate once for each combination of list rows that its codes match.
-- uses: counted_estimates
SELECT e.*, g.geo_label, u.urbanity_label, o.outlet_label,
       g.geo_label || ' ' || u.urbanity_label || ' ' || o.outlet_label AS cellname
FROM counted_estimates e
LEFT JOIN (FROM geo_map WHERE geo_label IS NOT NULL) g
       ON g.geo_code IS NOT DISTINCT FROM e.geo_code
LEFT JOIN (FROM map_sheet WHERE urbanity_label IS NOT NULL) u
       ON u.urbanity_code = e.urbanity_code
LEFT JOIN (FROM map_sheet WHERE outlet_label IS NOT NULL) o
       ON o.outlet_code IS NOT DISTINCT FROM e.outtypenm
