-- uses: cell_long, wave_deltas, contributions, region_table
SELECT 'cell_long' AS table_name, count(*) AS n_rows, coalesce(sum(universe), 0) AS control_total
FROM cell_long
UNION ALL
SELECT 'wave_deltas', count(*), coalesce(sum(abs(absolute_difference_value)), 0) FROM wave_deltas
UNION ALL
SELECT 'contributions', count(*), coalesce(sum(value_contri), 0) FROM contributions
UNION ALL
SELECT 'region_table', count(*), coalesce(sum(w8910_ue_all), 0) FROM region_table
