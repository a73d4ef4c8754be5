-- uses: last_two_cycles
SELECT std_mbd,
       row_number() OVER (PARTITION BY std_mbd
                          ORDER BY abs(w678_ue_all - w8910_ue_all) DESC, row_no)::INT AS mover_rank,
       row_no, cellname, w678_ue_all, w8910_ue_all,
       w678_ue_all - w8910_ue_all AS absolute_difference
FROM last_two_cycles
WHERE w678_ue_all <> w8910_ue_all
QUALIFY mover_rank <= 5
