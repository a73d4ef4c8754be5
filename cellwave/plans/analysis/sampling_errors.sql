-- uses: counted_estimates
WITH units AS (
    SELECT geo_code, psu_stratum, sum(amount) AS total,
           total - avg(total) OVER (PARTITION BY geo_code, psu_stratum) AS deviation
    FROM counted_estimates
    WHERE psu IS NOT NULL
    GROUP BY geo_code, psu_stratum, psu
), strata AS (
    SELECT geo_code, count(*) AS n, sum(total) AS total,
           if(n > 1, n / (n - 1) * sum(deviation * deviation), 0) AS variance
    FROM units
    GROUP BY geo_code, psu_stratum
)
SELECT geo_code, count(*) AS n_strata, count(*) FILTER (n = 1) AS n_single_strata,
       sum(n)::BIGINT AS n_units, sum(total) AS universe, sqrt(sum(variance)) AS std_error,
       CASE WHEN universe > 0 THEN std_error / universe * 100 END AS error_pct
FROM strata
GROUP BY geo_code
