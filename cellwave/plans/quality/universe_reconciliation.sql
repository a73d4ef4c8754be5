-- uses: counted_estimates, labelled_estimates
WITH matches AS (
    SELECT governerate, amount,
           (SELECT count(geo_label) FROM geo_map WHERE geo_code IS NOT DISTINCT FROM e.geo_code)
           * (SELECT count(urbanity_label) FROM map_sheet WHERE urbanity_code = e.urbanity_code)
           * (SELECT count(outlet_label) FROM map_sheet
              WHERE outlet_code IS NOT DISTINCT FROM e.outtypenm) AS m
    FROM counted_estimates e
), listings AS (
    SELECT governerate, amount, (SELECT count(*) FROM cell_history WHERE std_cell = cellname) AS h
    FROM labelled_estimates
    WHERE cellname IS NOT NULL
)
SELECT governerate,
       sum(if(m >= 0, amount, 0)) AS delivered,
       sum(if(m = 0, amount, 0)) AS unmapped,
       sum(if(m > 1, amount * (m - 1), 0)) AS multiplied,
       sum(if(h = 0, amount, 0)) AS unlisted,
       sum(if(h > 1, amount * (h - 1), 0)) AS relisted,
       sum(if(h > 0, amount * h, 0)) AS published
FROM (FROM matches UNION ALL BY NAME FROM listings)
GROUP BY ALL
