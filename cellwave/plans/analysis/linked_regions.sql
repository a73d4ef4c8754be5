-- uses: counted_estimates
WITH RECURSIVE listings AS (
    SELECT DISTINCT geo_code, geo_label
    FROM geo_map
    WHERE geo_code IS NOT NULL AND geo_label IS NOT NULL
), reached (origin, geo_label) AS (
    SELECT geo_label, geo_label FROM listings
    UNION
    SELECT r.origin, b.geo_label
    FROM reached r
    JOIN listings a ON a.geo_label = r.geo_label
    JOIN listings b ON b.geo_code = a.geo_code
), regions AS (
    SELECT geo_label, min(origin) AS area_name FROM reached GROUP BY ALL
), areas AS (
    SELECT area_name, count(DISTINCT geo_code) AS n_codes, coalesce(sum(amount), 0) AS area_universe
    FROM (SELECT DISTINCT area_name, geo_code FROM listings JOIN regions USING (geo_label))
    LEFT JOIN counted_estimates USING (geo_code)
    GROUP BY ALL
)
SELECT geo_label, area_name, count(*) OVER (PARTITION BY area_name) AS n_regions,
       n_codes, area_universe
FROM regions
JOIN areas USING (area_name)
