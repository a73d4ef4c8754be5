-- uses: counted_estimates
WITH visits AS (
    SELECT geo_code, psu, wave, sum(amount) AS total FROM counted_estimates GROUP BY ALL
)
SELECT a.geo_code, a.wave AS from_wave, count(*) AS n_kept, sum(a.total) AS kept_before,
       sum(b.total) - sum(a.total) AS change,
       stddev_samp(b.total - a.total) * sqrt(count(*)) AS std_error,
       n_kept >= 10 AND abs(change) > 2 * std_error + 1e-6 AS is_clear
FROM visits a
JOIN visits b
  ON b.geo_code IS NOT DISTINCT FROM a.geo_code AND b.psu = a.psu AND b.wave = a.wave + 1
WHERE a.wave IN (8, 9)
GROUP BY a.geo_code, a.wave
