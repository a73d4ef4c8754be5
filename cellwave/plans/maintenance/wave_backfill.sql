-- uses: labelled_estimates
SELECT cellname, wave, sum(amount) AS ue_all,
       sum(amount) FILTER (bev_hand = 1) AS bev, sum(amount) FILTER (cig_hand = 1) AS tob
FROM labelled_estimates
WHERE cellname IS NOT NULL
GROUP BY ALL
