-- One row per history row and catalog measure; a missing label is '0' and a missing value 0.
-- uses: cell_summary, extend_catalog
SELECT row_no, cellname, coalesce(std_mbd, '0') AS std_mbd, coalesce(urbanity, '0') AS urbanity,
       c.*, coalesce(universe, 0) AS universe
FROM cell_summary
UNPIVOT INCLUDE NULLS (universe FOR measure_name IN (COLUMNS('_ue_all$|_w[0-9]+$'))) v
JOIN extend_catalog c ON c.measure_name = v.measure_name
