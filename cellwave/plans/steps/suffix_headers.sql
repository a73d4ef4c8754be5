-- uses: fill_zero
SELECT std_mbd AS std_mbd_contri, urbanity AS urbanity_contri,
       sum(COLUMNS('(.*_ue_all)')) AS '\1_contri'
FROM fill_zero
GROUP BY ALL
