-- uses: unpivot_measures, extend_catalog
SELECT h.*, c.measure_family FROM unpivot_measures h LEFT JOIN extend_catalog c USING (measure_name)
