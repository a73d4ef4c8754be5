-- uses: group_pairs
SELECT *
FROM (SELECT std_mbd, urbanity, relative_difference,
             'pct_' || measure_name || '_vs_' || next_measure AS figure
      FROM group_pairs)
PIVOT (max(relative_difference) FOR figure IN (
    'pct_w91011_ue_all_vs_w12_ue_all', 'pct_w12_ue_all_vs_w234_ue_all',
    'pct_w234_ue_all_vs_w456_ue_all', 'pct_w456_ue_all_vs_w678_ue_all',
    'pct_w678_ue_all_vs_w8910_ue_all', 'pct_bev_w234_vs_bev_w456', 'pct_bev_w456_vs_bev_w678',
    'pct_bev_w678_vs_bev_w8910', 'pct_tob_w456_vs_tob_w678', 'pct_tob_w678_vs_tob_w8910'))
