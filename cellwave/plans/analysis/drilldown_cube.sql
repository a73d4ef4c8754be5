-- uses: cell_summary
SELECT std_mbd, urbanity, oulet_type_name, count(*) AS n_cells, sum(COLUMNS('w8910'))
FROM (SELECT coalesce(COLUMNS(['std_mbd', 'urbanity', 'oulet_type_name']), '0'),
             coalesce(COLUMNS('w8910'), 0)
      FROM cell_summary)
GROUP BY CUBE (std_mbd, urbanity, oulet_type_name)
HAVING count(*) > 0
