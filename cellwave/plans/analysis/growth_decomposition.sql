-- uses: last_two_cycles
WITH grown AS (
    SELECT std_mbd, w678_ue_all AS earlier, w8910_ue_all AS later,
           coalesce(sum(later) OVER () / nullif(sum(earlier) OVER (), 0) - 1, 0) AS all_growth,
           coalesce(sum(later) OVER kind / nullif(sum(earlier) OVER kind, 0) - 1, 0) AS type_growth
    FROM last_two_cycles
    WINDOW kind AS (PARTITION BY oulet_type_name)
)
SELECT std_mbd, sum(earlier) AS w678_ue_all, sum(later) AS w8910_ue_all,
       sum(earlier) * max(all_growth) AS national_effect,
       sum(earlier * type_growth) - national_effect AS mix_effect,
       sum(later) - sum(earlier) - national_effect - mix_effect AS local_effect
FROM grown
GROUP BY std_mbd
