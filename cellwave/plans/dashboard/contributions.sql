-- uses: group_values
SELECT std_mbd AS std_mbd_contri, urbanity AS urbanity_contri,
       measure_name || '_UniContri' AS variable_contri,
       universe / nullif(sum(universe) OVER (PARTITION BY measure_name), 0) * 100 AS value_contri
FROM group_values
WHERE measure_family = 'FMCG'
