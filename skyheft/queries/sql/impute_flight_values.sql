-- uses: flights_with_aircraft, endpoint_distance, distribution_profile, weather_means
SELECT * REPLACE (CASE WHEN great_circle_distance < 30
    THEN flown_distance ELSE great_circle_distance END AS great_circle_distance)
FROM (
    SELECT flight_id,
        coalesce(flight_duration, median(flight_duration) OVER ()) AS flight_duration,
        coalesce(taxiout_time, median(taxiout_time) OVER ()) AS taxiout_time,
        coalesce(flown_distance, median(flown_distance) OVER ()) AS flown_distance,
        tow,
        coalesce(oew, median(oew) OVER ()) AS oew,
        coalesce(mtow, median(mtow) OVER ()) AS mtow,
        coalesce(range_nm, median(range_nm) OVER ()) AS range_nm,
        coalesce(median_altitude, median(median_altitude) OVER ()) AS median_altitude,
        coalesce(median_groundspeed, median(median_groundspeed) OVER ()) AS median_groundspeed,
        coalesce(avg_humidity, 0) AS avg_humidity,
        coalesce(avg_headwind_tailwind, 0) AS avg_headwind_tailwind,
        coalesce(great_circle_distance, median(great_circle_distance) OVER ()) AS great_circle_distance
    FROM flights_with_aircraft
    LEFT JOIN (
        SELECT * FROM endpoint_distance JOIN distribution_profile USING (flight_id) JOIN weather_means USING (flight_id)
        WHERE count_trajectory_observations >= 2
    ) USING (flight_id)
)
