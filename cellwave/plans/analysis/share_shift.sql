-- uses: group_values
WITH regions AS (
    SELECT std_mbd, measure_name, ordinal, sum(universe) AS universe
    FROM group_values
    WHERE measure_family = 'FMCG'
    GROUP BY ALL
), ranked AS (
    SELECT *, universe / nullif(sum(universe) OVER (PARTITION BY ordinal), 0) * 100 AS share_pct,
           rank() OVER (PARTITION BY ordinal ORDER BY universe DESC) AS region_rank
    FROM regions
)
SELECT * EXCLUDE (ordinal), lag(region_rank) OVER in_time AS previous_rank,
       lag(share_pct) OVER in_time AS previous_share_pct
FROM ranked
WINDOW in_time AS (PARTITION BY std_mbd ORDER BY ordinal)
