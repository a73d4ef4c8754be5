WITH stripped AS (
    SELECT row_no, regexp_replace(measure_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS measure_name,
           measure_family
    FROM map_sheet
), entries (part, row_no, measure_name, measure_family) AS (
    SELECT 1, * FROM stripped
    WHERE measure_name IN ('w91011_ue_all', 'w12_ue_all', 'w234_ue_all', 'bev_w234', 'w456_ue_all',
                           'bev_w456', 'tob_w456', 'w678_ue_all', 'bev_w678', 'tob_w678',
                           'food_w678')
    QUALIFY row_number() OVER (PARTITION BY measure_name ORDER BY row_no) = 1
    UNION ALL
    VALUES (2, 1, 'bev_w8910', 'BEV'), (2, 2, 'tob_w8910', 'TOB'), (2, 3, 'w8910_ue_all', 'FMCG')
)
SELECT measure_name, measure_family, row_number() OVER (ORDER BY part, row_no)::INT AS ordinal,
       CASE WHEN measure_family IN ('FMCG', 'BEV', 'TOB')
            THEN lead(measure_name) OVER (PARTITION BY measure_family ORDER BY part, row_no)
       END AS next_measure
FROM entries
