-- uses: cell_summary
SELECT row_no, cellname, w8910_ue_all, bev_w8910, tob_w8910 FROM cell_summary
