-- uses: cross_scaffold, group_pairs
SELECT c.*, absolute_difference, relative_difference
FROM cross_scaffold c
JOIN group_pairs USING (std_mbd, urbanity, ad)
