-- uses: code_usage, list_entries
SELECT u.list_name, u.entry_code, count(l.entry_code) > 0 AS is_listed,
       u.n_estimates, u.universe AS lost_universe
FROM code_usage u
LEFT JOIN list_entries l
       ON l.list_name = u.list_name AND l.entry_code IS NOT DISTINCT FROM u.entry_code
GROUP BY ALL
HAVING count(l.entry_label) = 0
