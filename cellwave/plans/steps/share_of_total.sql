-- uses: sum_measures
SELECT std_mbd, urbanity, COLUMNS('w8910'),
       COLUMNS('(.*w8910.*)') / nullif(sum(COLUMNS('(.*w8910.*)')) OVER (), 0) * 100
           AS '\1_unicontri'
FROM sum_measures
