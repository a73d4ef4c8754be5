-- uses: wave_deltas, extend_catalog
SELECT row_number() OVER (
           ORDER BY std_mbd, urbanity, list_position(['FMCG', 'BEV', 'TOB'], ad_index), ordinal
       ) AS position,
       d.*
FROM wave_deltas d
JOIN extend_catalog ON ad = measure_name || ' vs ' || next_measure
