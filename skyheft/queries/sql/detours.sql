-- uses: clean_flights, airport_distances
-- Flights between two different known positions, with their detour ratio.
SELECT flight_id, clean_flights.adep, clean_flights.ades, flown_distance,
    0.539957 * airport_km AS great_circle_distance_adep_ades,
    flown_distance / great_circle_distance_adep_ades AS flown_distance_over_great_circle
FROM clean_flights
JOIN airport_distances USING (flight_id)
WHERE airport_km > 0 AND flown_distance IS NOT NULL
