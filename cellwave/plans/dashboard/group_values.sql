-- Each catalog measure's sum by region and urbanity.
-- uses: counted_values
SELECT std_mbd, urbanity, measure_name, measure_family, ordinal, next_measure,
       sum(universe) AS universe
FROM counted_values
GROUP BY ALL
