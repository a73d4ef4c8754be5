-- uses: unpivot_measures
SELECT * FROM unpivot_measures WHERE universe > 0
