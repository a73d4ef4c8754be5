-- uses: wave_deltas
WITH frame AS (
    SELECT *, unnest((SELECT list(DISTINCT urbanity) FROM wave_deltas)) AS urbanity
    FROM (SELECT DISTINCT std_mbd, ad, ad_index, rd FROM wave_deltas)
)
SELECT f.std_mbd, f.urbanity, f.ad, f.ad_index, f.rd, d.rd IS NOT NULL AS in_history,
       d.absolute_difference_value, d.relative_difference_value
FROM frame f
LEFT JOIN wave_deltas d USING (std_mbd, urbanity, ad)
