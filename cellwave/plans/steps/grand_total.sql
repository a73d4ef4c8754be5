-- uses: cell_summary
SELECT coalesce(sum(COLUMNS('_ue_all$|_w[0-9]+$')), 0) FROM cell_summary
