-- uses: cell_summary
SELECT row_no, cellname, w8910_ue_all, row_number() OVER by_size AS size_rank,
       sum(w8910_ue_all) OVER by_size AS running_universe,
       running_universe / sum(w8910_ue_all) OVER () * 100 AS running_pct
FROM cell_summary
WHERE w8910_ue_all > 0
WINDOW by_size AS (ORDER BY w8910_ue_all DESC, row_no)
