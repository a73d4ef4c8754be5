-- uses: sum_by_flags
SELECT cellname, w8910_ue_all FROM sum_by_flags
