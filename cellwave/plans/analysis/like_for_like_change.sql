-- uses: counted_estimates
WITH units AS (
    SELECT geo_code, from_wave, psu,
           sum(amount) FILTER (wave = from_wave) AS earlier,
           sum(amount) FILTER (wave > from_wave) AS later,
           count(DISTINCT wave) = 2 AS kept
    FROM (SELECT *, unnest([wave - 1, wave]) AS from_wave FROM counted_estimates)
    WHERE psu IS NOT NULL AND from_wave IN (8, 9)
    GROUP BY ALL
)
SELECT geo_code, from_wave,
       count(*) FILTER (kept) AS n_kept,
       count(*) FILTER (later IS NULL) AS n_left,
       count(*) FILTER (earlier IS NULL) AS n_joined,
       coalesce(sum(earlier) FILTER (kept), 0) AS kept_before,
       coalesce(sum(later) FILTER (kept), 0) AS kept_after,
       coalesce(sum(earlier) FILTER (NOT kept), 0) AS left_universe,
       coalesce(sum(later) FILTER (NOT kept), 0) AS joined_universe,
       (kept_before / nullif(kept_after, 0) - 1) * 100 AS relative_difference
FROM units
GROUP BY geo_code, from_wave
