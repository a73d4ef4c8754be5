-- uses: code_usage, list_entries
WITH repeated AS (
    SELECT list_name, entry_code, count(*) AS n_entries,
           string_agg(DISTINCT entry_label, '|' ORDER BY entry_label) AS entry_labels
    FROM list_entries
    WHERE entry_label IS NOT NULL
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT r.*, coalesce(u.n_estimates, 0) AS n_estimates,
       coalesce(u.universe, 0) * (r.n_entries - 1) AS extra_universe
FROM repeated r
LEFT JOIN code_usage u
       ON u.list_name = r.list_name AND u.entry_code IS NOT DISTINCT FROM r.entry_code
