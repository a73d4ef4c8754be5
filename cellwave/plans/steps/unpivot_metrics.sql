-- uses: group_pairs
SELECT std_mbd, urbanity, ad, unnest(['absolute', 'relative']) AS kind,
       unnest([absolute_difference, relative_difference]) AS value
FROM group_pairs
