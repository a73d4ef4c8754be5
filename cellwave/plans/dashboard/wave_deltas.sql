-- uses: group_pairs
SELECT std_mbd, urbanity,
       ad, measure_family AS ad_index,
       '% ' || ad AS rd, measure_family AS rd_index,
       absolute_difference AS absolute_difference_value,
       coalesce(relative_difference, 0) AS relative_difference_value
FROM group_pairs
