-- uses: clean_flights
WITH lines AS (
    SELECT aircraft_type, avg(tow) AS mean_tow, avg(flown_distance) AS mean_distance,
        CASE WHEN count(DISTINCT flown_distance) > 1 THEN regr_slope(tow, flown_distance) ELSE 0 END AS slope
    FROM clean_flights
    WHERE tow IS NOT NULL AND flown_distance IS NOT NULL
    GROUP BY aircraft_type
), estimated AS (
    SELECT aircraft_type, flown_distance, mean_tow + slope * (flown_distance - mean_distance) AS estimate
    FROM clean_flights
    LEFT JOIN lines USING (aircraft_type)
    WHERE tow IS NULL
)
SELECT aircraft_type, count(*) AS flight_count, count(estimate) AS estimated_count, avg(estimate) AS avg_tow,
    avg(flown_distance) AS avg_dist,
        row_number() OVER (ORDER BY count(*) DESC, aircraft_type NULLS LAST)::INT AS size_rank
FROM estimated
GROUP BY aircraft_type
