-- uses: counted_estimates
WITH centred AS (
    SELECT psu, wave, geo_code, outlettype, string_split(psu_stratum, '-')[1] AS urbanity_code,
           amount,
           median(amount) OVER (
               PARTITION BY outlettype, string_split(psu_stratum, '-')[1]) AS peer_median
    FROM counted_estimates
    WHERE isfinite(universe)
)
SELECT *, median(abs(amount - peer_median)) OVER peers AS peer_mad
FROM centred
WINDOW peers AS (PARTITION BY outlettype, urbanity_code)
QUALIFY count(*) OVER peers >= 10 AND abs(amount - peer_median) > 10 * greatest(peer_mad, 1)
