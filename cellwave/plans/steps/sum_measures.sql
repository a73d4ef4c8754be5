-- uses: group_values, fill_zero
WITH measures AS (
    PIVOT (FROM group_values WHERE measure_family IN ('FMCG', 'BEV', 'TOB'))
    ON measure_name IN ('w91011_ue_all', 'w12_ue_all', 'w234_ue_all', 'w456_ue_all', 'w678_ue_all',
                        'w8910_ue_all', 'bev_w234', 'bev_w456', 'bev_w678', 'bev_w8910',
                        'tob_w456', 'tob_w678', 'tob_w8910')
    USING max(universe)
    GROUP BY std_mbd, urbanity
)
SELECT *
FROM measures
JOIN (SELECT std_mbd, urbanity, sum(COLUMNS('^cba_')) FROM fill_zero GROUP BY ALL)
USING (std_mbd, urbanity)
