-- The rows of the three code lists.
SELECT 'geo' AS list_name, geo_code AS entry_code, geo_label AS entry_label FROM geo_map
UNION ALL
SELECT 'urbanity', urbanity_code, urbanity_label FROM map_sheet
UNION ALL
SELECT 'outlet', outlet_code, outlet_label FROM map_sheet
