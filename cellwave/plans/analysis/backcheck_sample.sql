-- uses: counted_estimates
WITH units AS (
    SELECT governerate, psu, sum(amount) AS unit_universe,
           sum(unit_universe) OVER (PARTITION BY governerate ORDER BY psu) AS reach
    FROM counted_estimates
    WHERE psu IS NOT NULL
    GROUP BY governerate, psu
    HAVING unit_universe > 0
)
SELECT governerate, psu, unit_universe,
       (reach + 2500)::BIGINT // 5000 - (reach - unit_universe + 2500)::BIGINT // 5000 AS n_hits
FROM units
WHERE n_hits > 0
