-- uses: promote_header
WITH mapped AS (
    SELECT g.geo_label || ' ' || u.urbanity_label || ' ' || o.outlet_label AS cellname,
           coalesce(round_even(e.universe, 0), 0) AS amount, e.bev_hand, e.cig_hand
    FROM promote_header e
    JOIN geo_map g ON g.geo_code IS NOT DISTINCT FROM e.geo_code
    JOIN map_sheet u ON u.urbanity_code = coalesce(string_split(e.psu_stratum, '-')[1], 'nan')
    JOIN map_sheet o ON o.outlet_code IS NOT DISTINCT FROM e.outtypenm
)
SELECT h.row_no, h.std_cell AS cellname, h.std_mbd, h.urbanity,
       sum(amount) AS w8910_ue_all,
       sum(amount) FILTER (bev_hand = 1) AS bev_w8910,
       sum(amount) FILTER (cig_hand = 1) AS tob_w8910
FROM cell_history h
LEFT JOIN mapped m ON m.cellname = h.std_cell
GROUP BY ALL
