-- uses: flights_with_aircraft
WITH complete AS (
    SELECT * FROM (SELECT * EXCLUDE (aircraft_type_cluster) FROM flights_with_aircraft) WHERE COLUMNS(*) IS NOT NULL
), fitted AS (
    SELECT aircraft_type, count(*) AS n, count(DISTINCT flown_distance) > 1 AND count(DISTINCT tow) > 1 AS varies,
        CASE WHEN varies THEN regr_slope(tow, flown_distance) ELSE 0 END AS slope,
        avg(tow) - slope * avg(flown_distance) AS intercept,
        CASE WHEN varies THEN corr(tow, flown_distance) ^ 2 ELSE 0 END AS r_squared
    FROM complete
    GROUP BY aircraft_type
)
SELECT aircraft_type, coalesce(n, 0) AS fit_count, slope, intercept, r_squared
FROM (SELECT DISTINCT aircraft_type FROM flights WHERE aircraft_type IS NOT NULL)
LEFT JOIN fitted USING (aircraft_type)
