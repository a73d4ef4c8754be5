-- uses: counted_estimates
SELECT psu, wave, count(*) AS n_estimates, sum(amount) AS universe
FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM counted_estimates)
GROUP BY ALL
