-- uses: past_series
WITH known AS (FROM past_series WHERE y >= 0)
SELECT s.row_no, s.cellname, s.measure_name,
       CASE WHEN a.t < b.t THEN a.y + (b.y - a.y) * (s.t - a.t) / (b.t - a.t)
            ELSE a.y END AS universe,
       CASE WHEN s.y >= 0 THEN 'observed'
            WHEN a.t < b.t THEN 'interpolated'
            WHEN a.t IS NOT NULL THEN 'carried'
            ELSE 'not_yet' END AS fill_kind
FROM past_series s
ASOF LEFT JOIN known a ON a.row_no = s.row_no AND a.t <= s.t
ASOF LEFT JOIN known b ON b.row_no = s.row_no AND b.t >= s.t
WHERE coalesce(a.t, b.t) IS NOT NULL
