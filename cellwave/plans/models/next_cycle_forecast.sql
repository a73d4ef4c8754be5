-- uses: past_series
WITH fitted AS (
    SELECT *, regr_slope(y, t) OVER cell AS b, regr_intercept(y, t) OVER cell AS a
    FROM past_series
    WHERE y > 0
    WINDOW cell AS (PARTITION BY row_no)
)
SELECT row_no, cellname, count(*)::INT AS n_points, max(b) AS slope,
       greatest(max(a + 6 * b), 0) AS forecast, sqrt(avg(pow(y - a - b * t, 2))) AS fit_error
FROM fitted
GROUP BY ALL
HAVING count(*) >= 3
