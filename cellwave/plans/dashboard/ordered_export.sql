-- uses: cell_long, order_for_export, contributions, region_table, extend_catalog
WITH records (tab, position, std_mbd, urbanity, item, amount) AS (
    SELECT 'cell_long', row_number() OVER (ORDER BY ordinal, row_no),
           std_mbd, urbanity, measure_name, universe
    FROM cell_long JOIN extend_catalog USING (measure_name)
    UNION ALL
    SELECT 'wave_deltas', position, std_mbd, urbanity, ad, absolute_difference_value
    FROM order_for_export
    UNION ALL
    SELECT 'contributions', row_number() OVER (ORDER BY ordinal, std_mbd_contri, urbanity_contri),
           std_mbd_contri, urbanity_contri, variable_contri, value_contri
    FROM contributions JOIN extend_catalog ON variable_contri = measure_name || '_UniContri'
    UNION ALL
    SELECT 'region_table', row_number() OVER (ORDER BY std_mbd, urbanity),
           std_mbd, urbanity, NULL, cba_growth
    FROM region_table
)
SELECT tab, position + 1 AS line_no,
       nullif(std_mbd, '') AS std_mbd, nullif(urbanity, '') AS urbanity, item, amount
FROM records
