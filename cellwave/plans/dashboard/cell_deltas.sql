-- uses: counted_values
SELECT a.row_no, a.cellname, a.measure_family, a.measure_name, a.next_measure,
       a.universe - b.universe AS absolute_difference,
       (a.universe / nullif(b.universe, 0) - 1) * 100 AS relative_difference
FROM counted_values a
JOIN counted_values b ON b.row_no = a.row_no AND b.measure_name = a.next_measure
