-- uses: prepared_flights
SELECT flight_id, adep, country_code_ades, aircraft_type, airline, flight_duration, flown_distance, tow, mtow,
    lm_predicted_tow, lm_predicted_tow_r_squared, total_time_climb_na, great_circle_distance, median_altitude,
    avg_humidity, max_acceleration, climb_distance, aircraft_type_cluster, latitude_adep, elevation_ft_ades,
    great_circle_distance_adep_ades, adep_ades_elevation_ft_diff
FROM prepared_flights
