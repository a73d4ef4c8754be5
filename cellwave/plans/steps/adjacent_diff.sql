-- uses: group_pairs
SELECT *
FROM (SELECT std_mbd, urbanity, absolute_difference,
             measure_name || '_vs_' || next_measure AS figure
      FROM group_pairs)
PIVOT (max(absolute_difference) FOR figure IN (
    'w91011_ue_all_vs_w12_ue_all', 'w12_ue_all_vs_w234_ue_all', 'w234_ue_all_vs_w456_ue_all',
    'w456_ue_all_vs_w678_ue_all', 'w678_ue_all_vs_w8910_ue_all', 'bev_w234_vs_bev_w456',
    'bev_w456_vs_bev_w678', 'bev_w678_vs_bev_w8910', 'tob_w456_vs_tob_w678',
    'tob_w678_vs_tob_w8910'))
