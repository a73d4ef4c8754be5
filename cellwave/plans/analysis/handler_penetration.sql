-- uses: counted_estimates
SELECT governerate, outlettype, sum(amount) AS universe,
       sum(if(bev AND NOT tob, amount, 0)) AS bev_only,
       sum(if(tob AND NOT bev, amount, 0)) AS tob_only,
       sum(if(bev AND tob, amount, 0)) AS bev_and_tob,
       sum(if(bev OR tob, 0, amount)) AS neither,
       sum(if(bev, amount, 0)) / nullif(sum(amount), 0) * 100 AS bev_pct,
       sum(if(tob, amount, 0)) / nullif(sum(amount), 0) * 100 AS tob_pct
FROM (SELECT *, (bev_hand = 1) IS TRUE AS bev, (cig_hand = 1) IS TRUE AS tob FROM counted_estimates)
GROUP BY ALL
