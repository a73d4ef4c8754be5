-- uses: labelled_estimates
SELECT cellname, measure_family, count(*) AS n_estimates, sum(amount) AS universe
FROM (SELECT cellname, amount,
             unnest(['FMCG', 'BEV', 'TOB', 'FOOD', 'DRUG']) AS measure_family,
             unnest([1, bev_hand, cig_hand, food_hand, drug_hand]) AS flag
      FROM labelled_estimates)
WHERE cellname IS NOT NULL AND flag = 1
GROUP BY ALL
