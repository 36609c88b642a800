-- uses: clean_flights, airport_distances, endpoint_distance
-- Flights with their direct route length, from the airports or else from the track.
SELECT flight_id, flown_distance, adep_ades_elevation_ft_diff,
    0.539957 * coalesce(airport_km,
        CASE WHEN great_circle_distance < 30 THEN flown_distance ELSE great_circle_distance END)
        AS great_circle_distance_adep_ades
FROM clean_flights
JOIN airport_distances USING (flight_id)
LEFT JOIN endpoint_distance USING (flight_id)
