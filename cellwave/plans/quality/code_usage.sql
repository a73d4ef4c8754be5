-- The estimates that use each code of each list.
-- uses: counted_estimates
SELECT list_name, entry_code, count(*) AS n_estimates, sum(amount) AS universe
FROM (SELECT amount, unnest(['geo', 'urbanity', 'outlet']) AS list_name,
             unnest([geo_code, urbanity_code, outtypenm]) AS entry_code
      FROM counted_estimates)
GROUP BY ALL
