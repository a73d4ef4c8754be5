-- uses: labelled_estimates
SELECT cellname, sum(amount) AS w8910_ue_all,
       sum(amount) FILTER (bev_hand = 1) AS bev_w8910,
       sum(amount) FILTER (cig_hand = 1) AS tob_w8910
FROM labelled_estimates
WHERE cellname IS NOT NULL
GROUP BY ALL
