-- uses: clean_flights, type_weight_lines
SELECT clean_flights.*, intercept + slope * flown_distance AS lm_predicted_tow, r_squared AS lm_predicted_tow_r_squared
FROM clean_flights
LEFT JOIN type_weight_lines USING (aircraft_type)
