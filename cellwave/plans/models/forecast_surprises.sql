-- uses: next_cycle_forecast, past_series, labelled_estimates
WITH units AS (
    SELECT cellname, sum(amount) AS total FROM labelled_estimates GROUP BY cellname, psu
),
samples AS (
    SELECT cellname, count(*) AS n_units, sum(total) AS universe,
           coalesce(sum(total * total) / nullif(pow(sum(abs(total)), 2), 0), 1) AS noise
    FROM units
    GROUP BY cellname
),
designs AS (
    SELECT row_no, 1 / count(*) + pow(6 - avg(t), 2) / regr_sxx(y, t) AS leverage
    FROM past_series
    WHERE y > 0
    GROUP BY row_no
),
judged AS (
    SELECT row_no, cellname, forecast, universe, n_units,
           greatest(fit_error * sqrt(n_points / (n_points - 2)), forecast * sqrt(noise)) AS spread,
           if(n_units > 0, greatest(3 * spread * sqrt(1 + leverage), 0.25 * forecast, 1), NULL)
               AS allowed_miss
    FROM next_cycle_forecast
    JOIN designs USING (row_no)
    LEFT JOIN samples USING (cellname)
)
SELECT row_no, cellname, forecast, coalesce(universe, 0) AS universe,
       coalesce(n_units, 0) AS n_units, allowed_miss,
       CASE WHEN judged.n_units IS NULL THEN 'no_estimates'
            WHEN universe > forecast THEN 'above_trend'
            ELSE 'below_trend' END AS finding
FROM judged
WHERE coalesce(abs(judged.universe - forecast) > allowed_miss + 1e-6, forecast > 1 + 1e-6)
