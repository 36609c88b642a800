-- uses: clean_flights
SELECT aircraft_type, count(*) AS flight_count, count(DISTINCT [airline]) AS distinct_operators,
    median(flown_distance) AS median_flown_distance,
    min(flown_distance) AS min_flown_distance,
    max(flown_distance) AS max_flown_distance,
    median(flight_duration) / nullif(median(flown_distance), 0) AS median_flown_velocity,
    max(flight_duration / nullif(flown_distance, 0)) AS max_flown_velocity,
    median(tow) AS median_tow,
    quantile_cont(tow, 0.25) AS p25_tow
FROM clean_flights
GROUP BY aircraft_type
