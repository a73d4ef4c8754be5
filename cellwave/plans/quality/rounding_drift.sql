-- uses: labelled_estimates
SELECT cellname, count(*) AS n_estimates, sum(universe) AS raw_total, sum(amount) AS rounded_total,
       count(*) FILTER (abs(universe) % 1 = 0.5) AS n_ties,
       count(*) FILTER (universe <> 0 AND amount = 0) AS n_zeroed
FROM labelled_estimates
WHERE cellname IS NOT NULL AND isfinite(universe)
GROUP BY ALL
