-- uses: counted_estimates
SELECT psu, wave, outlettype, count(*) AS n_rows, count(DISTINCT amount) AS n_amounts,
       min(received_at) AS first_received, max(received_at) AS last_received,
       sum(amount) - last(amount ORDER BY received_at, amount) AS surplus_universe
FROM counted_estimates
WHERE psu IS NOT NULL AND wave IS NOT NULL AND outlettype IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
