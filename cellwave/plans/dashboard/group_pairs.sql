-- Both differences between each group's consecutive measures, null over a zero.
-- uses: group_values
SELECT a.* EXCLUDE (universe),
       a.measure_name || ' vs ' || b.measure_name AS ad,
       a.universe - b.universe AS absolute_difference,
       (a.universe / nullif(b.universe, 0) - 1) * 100 AS relative_difference
FROM group_values a
JOIN group_values b
  ON b.std_mbd = a.std_mbd AND b.urbanity = a.urbanity AND b.measure_name = a.next_measure
