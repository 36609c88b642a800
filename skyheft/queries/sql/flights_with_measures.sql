-- uses: clean_flights, endpoint_distance, distribution_profile, ascent_profile, descent_profile, weather_means
-- Flights that have a trajectory, with its unrepaired measures.
SELECT *
FROM clean_flights
JOIN endpoint_distance USING (flight_id)
JOIN distribution_profile USING (flight_id)
JOIN ascent_profile USING (flight_id)
JOIN descent_profile USING (flight_id)
JOIN weather_means USING (flight_id)
WHERE count_trajectory_observations >= 2
