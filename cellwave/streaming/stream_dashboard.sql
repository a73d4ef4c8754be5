-- uses: cell_summary
WITH sums AS (
    SELECT coalesce(std_mbd, '0') AS std_mbd, coalesce(urbanity, '0') AS urbanity,
           coalesce(sum(w678_ue_all), 0) AS a, coalesce(sum(w8910_ue_all), 0) AS b
    FROM cell_summary
    GROUP BY ALL
)
SELECT std_mbd, urbanity, a AS w678_ue_all, b AS w8910_ue_all, a - b AS absolute_difference,
       if(b = 0, 0, (a / b - 1) * 100) AS relative_difference,
       b / nullif(sum(b) OVER (), 0) * 100 AS share_pct
FROM sums
