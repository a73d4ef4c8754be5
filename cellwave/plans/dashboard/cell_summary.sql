-- uses: null_non_finite, sum_by_flags
SELECT h.* RENAME (std_cell AS cellname), t.w8910_ue_all, t.bev_w8910, t.tob_w8910
FROM null_non_finite h
LEFT JOIN sum_by_flags t ON t.cellname = h.std_cell
