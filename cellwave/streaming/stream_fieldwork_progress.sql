-- uses: counted_estimates
SELECT governerate, date_trunc('week', surveyed_at)::DATE AS week_start,
       count(*) AS n_estimates, sum(amount) AS universe,
       count(*) FILTER (late) AS n_late, coalesce(sum(amount) FILTER (late), 0) AS late_universe
FROM (SELECT *, received_at > surveyed_at + INTERVAL 72 HOUR AS late FROM counted_estimates)
WHERE surveyed_at IS NOT NULL
GROUP BY ALL
