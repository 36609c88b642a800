-- uses: stacked_cells as cells, repaired_cells, flights_with_aircraft, flights_with_line_estimate
-- uses: airport_distances, collapse_rare_categories
-- The prepared flight table, with the measures that other statements look at.
WITH summaries AS (
    PIVOT repaired_cells ON name IN (
        'count_trajectory_observations', 'total_time_climb_na', 'great_circle_distance', 'median_altitude',
        'p25_altitude', 'p75_altitude', 'median_groundspeed', 'p25_groundspeed', 'p75_groundspeed', 'total_time_ascent',
        'total_time_descent', 'avg_humidity', 'avg_headwind_tailwind', 'max_acceleration', 'climb_distance'
    ) USING max(value) GROUP BY source_date, flight_id, archived
), best AS (
    SELECT * FROM summaries
    QUALIFY row_number() OVER (
        PARTITION BY flight_id ORDER BY count_trajectory_observations DESC NULLS LAST, source_date, archived
    ) = 1
), filled AS (
    SELECT flight_id, flight_date, tow, aircraft_type_cluster,
        coalesce(avg_humidity, 0) AS avg_humidity,
        coalesce(avg_headwind_tailwind, 0) AS avg_headwind_tailwind,
        coalesce(flight_duration, median(flight_duration) OVER ()) AS flight_duration,
        coalesce(taxiout_time, median(taxiout_time) OVER ()) AS taxiout_time,
        coalesce(flown_distance, median(flown_distance) OVER ()) AS flown_distance,
        coalesce(oew, median(oew) OVER ()) AS oew,
        coalesce(mtow, median(mtow) OVER ()) AS mtow,
        coalesce(range_nm, median(range_nm) OVER ()) AS range_nm,
        coalesce(lm_predicted_tow, median(lm_predicted_tow) OVER ()) AS lm_predicted_tow,
        coalesce(lm_predicted_tow_r_squared, median(lm_predicted_tow_r_squared) OVER ()) AS lm_predicted_tow_r_squared,
        coalesce(total_time_climb_na, median(total_time_climb_na) OVER ()) AS total_time_climb_na,
        coalesce(great_circle_distance, median(great_circle_distance) OVER ()) AS great_circle_distance,
        coalesce(median_altitude, median(median_altitude) OVER ()) AS median_altitude,
        coalesce(p25_altitude, median(p25_altitude) OVER ()) AS p25_altitude,
        coalesce(p75_altitude, median(p75_altitude) OVER ()) AS p75_altitude,
        coalesce(median_groundspeed, median(median_groundspeed) OVER ()) AS median_groundspeed,
        coalesce(p25_groundspeed, median(p25_groundspeed) OVER ()) AS p25_groundspeed,
        coalesce(p75_groundspeed, median(p75_groundspeed) OVER ()) AS p75_groundspeed,
        coalesce(total_time_ascent, median(total_time_ascent) OVER ()) AS total_time_ascent,
        coalesce(total_time_descent, median(total_time_descent) OVER ()) AS total_time_descent,
        coalesce(max_acceleration, median(max_acceleration) OVER ()) AS max_acceleration,
        coalesce(climb_distance, median(climb_distance) OVER ()) AS climb_distance
    FROM flights_with_aircraft
    JOIN (SELECT flight_id, lm_predicted_tow, lm_predicted_tow_r_squared FROM flights_with_line_estimate)
        USING (flight_id)
    LEFT JOIN best USING (flight_id)
), repaired AS (
    SELECT * REPLACE (
        CASE WHEN great_circle_distance < 30 THEN flown_distance ELSE great_circle_distance END AS great_circle_distance
    )
    FROM filled
)
SELECT *, 0.539957 * coalesce(airport_km, great_circle_distance) AS great_circle_distance_adep_ades
FROM repaired
JOIN (SELECT * EXCLUDE (adep, ades) FROM airport_distances) USING (flight_id)
JOIN collapse_rare_categories USING (flight_id)
