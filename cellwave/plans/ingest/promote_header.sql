WITH headers AS (
    SELECT sheet_id,
           [regexp_replace(name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') FOR name IN cells] AS names,
           [list_position(names, wanted)
            FOR wanted IN ['PSU', 'PSU_STRATUM', 'GEO_CODE', 'Governerate', 'OUTLETTYPE',
                           'OUTTYPENM', 'UNIVERSE', 'BEV_HAND', 'CIG_HAND', 'WAVE']] AS places
    FROM sheet_rows
    WHERE row_no = 1
), fields AS (
    SELECT sheet_id, row_no,
           [nullif(cells[place], '') FOR place IN places] AS texts,
           [CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                      AND isfinite(TRY_CAST(text AS DOUBLE))
                 THEN TRY_CAST(text AS DOUBLE) END FOR text IN texts] AS numbers
    FROM sheet_rows
    JOIN headers USING (sheet_id)
    WHERE row_no > 1 AND list_count(places) = 10 AND array_to_string(cells, '') <> ''
)
SELECT sheet_id, row_no, texts[1] AS psu, texts[2] AS psu_stratum, texts[3] AS geo_code,
       texts[4] AS governerate, texts[5] AS outlettype, texts[6] AS outtypenm,
       numbers[7] AS universe, numbers[8] AS bev_hand, numbers[9] AS cig_hand, texts[10] AS wave
FROM fields
