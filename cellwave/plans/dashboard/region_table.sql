-- uses: sum_measures, adjacent_diff, adjacent_pct_diff, contributions
WITH shares AS (
    PIVOT (SELECT std_mbd_contri AS std_mbd, urbanity_contri AS urbanity,
                  lower(variable_contri) AS figure, value_contri
           FROM contributions)
    ON figure IN ('w91011_ue_all_unicontri', 'w12_ue_all_unicontri', 'w234_ue_all_unicontri',
                  'w456_ue_all_unicontri', 'w678_ue_all_unicontri', 'w8910_ue_all_unicontri')
    USING max(value_contri)
)
SELECT *
FROM (SELECT *, cba_curr_yr / nullif(cba_prev_counts, 0) - 1 AS cba_growth FROM sum_measures)
LEFT JOIN adjacent_diff USING (std_mbd, urbanity)
LEFT JOIN adjacent_pct_diff USING (std_mbd, urbanity)
LEFT JOIN shares USING (std_mbd, urbanity)
