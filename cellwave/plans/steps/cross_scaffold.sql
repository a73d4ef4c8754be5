-- uses: wave_deltas
SELECT std_mbd, urbanity, ad, ad_index, rd, rd_index FROM wave_deltas
