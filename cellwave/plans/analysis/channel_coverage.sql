-- uses: cell_summary
WITH families AS (
    SELECT std_mbd, is_chain,
           unnest(['FMCG', 'BEV', 'TOB']) AS measure_family,
           unnest([fmcg_channel, beverage_channel, tobacco_channel]) AS channel,
           unnest([fmcg_reported, bev_reported, tob_reported]) AS reported,
           coalesce(unnest([w8910_ue_all, bev_w8910, tob_w8910]), 0) AS amount
    FROM cell_summary
)
SELECT measure_family, coalesce(std_mbd, '0') AS std_mbd, coalesce(channel, '0') AS channel,
       sum(amount) AS universe,
       sum(if(upper(trim(is_chain, ' ')) = 'Y', amount, 0)) AS chain_universe,
       sum(if(upper(trim(reported, ' ')) = 'Y', amount, 0)) AS reported_universe,
       reported_universe / nullif(universe, 0) * 100 AS reported_pct
FROM families
GROUP BY 1, 2, 3
